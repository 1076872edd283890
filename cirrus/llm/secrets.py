"""Secrets in text: known shapes by pattern, unknown ones by character statistics.

Passwords, access keys and hex digests have recognisable shapes. Other secrets
are long strings whose characters follow each other at random. Two first-order
character Markov models, one of random strings and one of ordinary
identifiers, score each long run of key characters by their log-likelihood
ratio. Both learn from the corpus: strings of the known shapes are random,
runs of letters written like words are ordinary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus.llm.tables import let, materialize, read_corpus, total

# Name, pattern, group that holds the secret, and its least length.
KINDS = (
    ("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = "[A-Za-z0-9+/_=-]{16,}"
ORDINARY = "^[A-Za-z]?[a-z]+([_-][a-z]+)*$"
SPAN = "array<struct<start:long,kind_no:int,kind:string,end:long,value:string>>"
BLOCK = 512
MASK = "[SECRET]"


def _starts(gaps: Column, lengths: Column) -> Column:
    """Start of each match from the text lengths before each match and the matches' own lengths.

    Running sums are taken from totals of whole blocks, so that texts with very many
    matches don't cost the square of their number.
    """

    def within(steps: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
            lambda b: total(F.slice(steps, F.lit(1), b * BLOCK)),
        )

        def start(before: Column) -> Column:
            def at(gap: Column, i: Column) -> Column:
                first = F.floor(i / BLOCK).cast("int")
                return F.get(before, first) + total(F.slice(steps, first * BLOCK + 1, i % BLOCK)) + gap

            return F.transform(F.slice(gaps, F.lit(1), F.size(steps)), at)

        return let(blocks, start)

    steps = F.transform(lengths, lambda n, i: F.get(gaps, i) + n)
    return let(steps, within)


def matches(text: Column, pattern: str, group: int, kind_no: int, kind: str) -> Column:
    """All leftmost non-overlapping matches as spans (code points, end exclusive) with the group's text."""

    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda p: F.length(p).cast("long"))

    def spans(whole: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        gaps = lengths(F.split(text, pattern, -1))
        found = let(gaps, lambda g: _starts(g, lengths(whole)))
        return let(
            F.arrays_zip(found.alias("start"), whole.alias("whole"), values.alias("value")),
            lambda rows: F.transform(
                rows,
                lambda r: F.struct(
                    r["start"].alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(kind).alias("kind"),
                    (r["start"] + F.length(r["whole"])).alias("end"), r["value"].alias("value"),
                ),
            ),
        )

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), let(whole, spans)).otherwise(F.array()).cast(SPAN)


def known_shapes(text: Column) -> Column:
    """Spans of all known shapes, by start and then in the order of ``KINDS``."""

    def long_enough(no: int) -> Column:
        kind, pattern, group, least = KINDS[no]
        return F.filter(matches(text, pattern, group, no, kind), lambda s: F.length(s["value"]) >= least)

    return F.sort_array(F.concat(*[long_enough(no) for no in range(len(KINDS))]))


def scan(text: Column) -> Column:
    """Struct of the spans with a known shape and of the runs long enough to be judged by their characters."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        known_shapes(text).alias("known"), matches(text, RUN, 0, len(KINDS), "random").alias("runs")
    )


def samples(scanned: DataFrame) -> DataFrame:
    """Labelled strings: values with a known shape are random, runs written like words are ordinary."""
    known = scanned.select(F.explode("known.value").alias("value")).select("value", F.lit(True).alias("is_random"))
    runs = scanned.select(F.explode("runs.value").alias("value")).filter(F.col("value").rlike(ORDINARY))
    return known.unionByName(runs.select("value", F.lit(False).alias("is_random")))


def train(labelled: DataFrame, prior: float = 5.0) -> list[float]:
    """Log-likelihood ratios, random against ordinary, for every pair of characters.

    ``labelled`` has ``value`` and ``is_random``. All its pairs are counted; what
    reaches the driver is one count per pair of characters and label. ``prior``
    is added to every count, so without samples every ratio is 0.
    """
    places = F.sequence(F.lit(1), F.length("value") - 1)
    pairs = labelled.filter(F.length("value") > 1).select(
        "is_random", F.explode(F.transform(places, lambda i: F.col("value").substr(i, F.lit(2)))).alias("pair")
    )
    known = pairs.filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in known.groupBy("is_random", "pair").count().collect()}

    def log_shares(is_random: bool, first: str) -> list[float]:
        row = [counts.get((is_random, first + second), 0) + prior for second in ALPHABET]
        return [math.log(n / sum(row)) for n in row]

    return [r - o for a in ALPHABET for r, o in zip(log_shares(True, a), log_shares(False, a))]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of a string's pairs of characters; pairs outside the alphabet count 0."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def place(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), value.substr(i, F.lit(1))) - 1

    def ratio(i: Column) -> Column:
        a, b = place(i), place(i + 1)
        return F.when((a >= 0) & (b >= 0), F.get(table, a * len(ALPHABET) + b)).otherwise(F.lit(0.0))

    places = F.filter(F.sequence(F.lit(0), F.length(value) - 1), lambda i: i > 0)
    return F.aggregate(places, F.lit(0.0).cast("double"), lambda t, i: t + ratio(i))


def uncovered(known: Column, runs: Column) -> Column:
    """The parts of ``runs`` outside all ``known`` spans, by start, in one pass over both."""
    nothing = F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"), F.lit("").alias("value"))

    def add(parts: Column, rest: Column, end: Column) -> Column:
        part = F.struct(
            rest["start"].alias("start"), F.lit(len(KINDS)).alias("kind_no"), F.lit("random").alias("kind"), end.alias("end"),
            F.substring(rest["value"], F.lit(1), (end - rest["start"]).cast("int")).alias("value"),
        )
        return F.when(end > rest["start"], F.concat(parts, F.array(part).cast(SPAN))).otherwise(parts)

    def after(span: Column, start: Column) -> Column:
        value = F.substring(span["value"], (start - span["start"] + 1).cast("int"), F.length(span["value"]))
        return F.struct(start.alias("start"), span["end"].alias("end"), value.alias("value"))

    def step(state: Column, s: Column) -> Column:
        is_run, rest = s["kind_no"] == len(KINDS), state["rest"]
        return F.struct(
            F.when(is_run, state["covered"]).otherwise(F.greatest(state["covered"], s["end"])).alias("covered"),
            F.when(is_run, after(s, F.greatest(s["start"], state["covered"])))
            .otherwise(after(rest, F.greatest(rest["start"], s["end"]))).alias("rest"),
            add(state["parts"], rest, F.when(is_run, rest["end"]).otherwise(F.least(rest["end"], s["start"]))).alias("parts"),
        )

    start = F.struct(F.lit(0).cast("long").alias("covered"), nothing.alias("rest"), F.array().cast(SPAN).alias("parts"))
    return F.aggregate(
        F.sort_array(F.concat(known, runs)), start, step, lambda state: add(state["parts"], state["rest"], state["rest"]["end"])
    )


def add_random(scanned: Column, ratios: list[float], least_ratio: float = 15.0) -> Column:
    """Known spans and, outside them, the runs and parts of runs whose characters look random, by start."""
    parts = F.when(F.size(scanned["known"]) == 0, scanned["runs"]).otherwise(uncovered(scanned["known"], scanned["runs"]))
    unlike_words = F.filter(parts, lambda r: log_ratio(r["value"], ratios) >= least_ratio)
    return F.sort_array(F.concat(scanned["known"], unlike_words))


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; rows and columns stay.

    The column ``length``, if there is one, follows the new text. Null texts stay null.
    """
    scanned = materialize(docs.select(scan(F.col(text)).alias("s")).select("s.*"), "secrets-samples")
    ratios = train(samples(scanned))
    clean = F.col(text)
    for kind, pattern, group, least in KINDS:
        if group:
            head, _, value = pattern.rpartition("(")
            clean = F.regexp_replace(clean, f"({head}){value.removesuffix('+)')}{{{least},}}", f"$1{MASK}")
        else:
            clean = F.regexp_replace(clean, f"(?=\\S{{{least}}}){pattern}", MASK)
    # Longest first, so that no string is broken up by a shorter one inside it.
    found = F.filter(add_random(scan(F.col(text)), ratios), lambda s: s["kind"] == "random")["value"]
    found = F.sort_array(F.array_distinct(F.transform(found, lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))), asc=False)
    clean = F.aggregate(found["v"], clean, lambda t, v: F.replace(t, v, F.lit(MASK)))
    out = docs.withColumn(text, clean)
    return out.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else out


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's secrets: counts per known shape and all spans as ``kind:start:end``."""
    docs = read_corpus(spark, base_dir, "documents")
    scanned = materialize(docs.select("doc_id", scan(F.col("text")).alias("s")), "secrets-scan")
    ratios = train(samples(scanned.select("s.*")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *[count(kind) for kind, *_ in KINDS],
        F.sha2(listed(F.col("s.known")), 256).alias("base_sha256"),
        listed(add_random(F.col("s"), ratios)).alias("spans"),
    )
