"""Quality rules whose limits come from the corpus itself.

Every document is measured once (words, symbols, capitals, repeated lines,
repeated passages and words said twice in a row). Quantile sketches of the measures are kept per language
and source; their quartiles set each group's limits, so a source of tables or
of code is judged by what is usual there and not by one fixed cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus.llm.tables import let, materialize, read_corpus, total

SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


# Share, its part, its whole, and the least spread that its limit allows for.
MEASURES = (
    ("symbol_share", "n_symbols", "word_chars", 0.01),
    ("capital_share", "n_capitals", "word_chars", 0.04),
    ("repeat_share", "n_repeat_words", "n_words", 0.04),
    ("dup_line_share", "n_dup_lines", "n_lines", 0.08),
    ("stutter_share", "n_stutters", "n_words", 0.04),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more.

    Windows are compared by a 64-bit hash. Texts without any equal pair, the
    usual case, stop after one pass over a hash set.
    """

    def covered(starts: Column) -> Column:
        step = F.transform(
            starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1), p + WINDOW) - p).cast("long")
        )
        return total(step)

    def repeated_starts(ranked: Column) -> Column:
        same = F.filter(
            ranked,
            lambda e, k: (F.get(ranked, k + 1)["h"] == e["h"]) | (F.get(ranked, k - 1)["h"] == e["h"]),
        )
        return F.array_sort(F.transform(same, lambda e: e["p"]))

    def search(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, p: F.struct(h.alias("h"), p.alias("p"))))
        found = let(let(ranked, repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + j) for j in range(WINDOW)]))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(let(codes, windows), search))


def measure(text: Column) -> Column:
    """Struct of a text's counts. A null text counts as an empty one.

    Words are runs of characters other than ASCII white space. ``n_lines``
    counts lines with a word; a line is a duplicate if an earlier one is equal.
    ``n_stutters`` counts words equal to the word before them.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def left_of(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    return F.struct(
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).alias("n_repeat_words"),
                F.size(F.filter(w, lambda word, i: word == F.get(w, i - 1))).cast("long").alias("n_stutters"),
            ),
        ).alias("w"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("l"),
        left_of("[^#*$%&|<>]+").alias("n_symbols"),
        left_of("[^A-Z]+").alias("n_capitals"),
    )


def measured(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per row of ``docs``: the row itself as ``doc``, its group and its measures.

    The input row is kept as one struct, so its column names cannot clash.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(lang).alias("lang"),
        F.col(source).alias("source"),
        measure(F.col(text)).alias("m"),
    )
    return rows.select("doc", "lang", "source", "m.w.*", "m.l.*", "m.n_symbols", "m.n_capitals")


def limits(rows: DataFrame, spread: float = 6.0, least_rows: int = 200) -> DataFrame:
    """Upper limit of every measure per language and source, from mergeable quantile sketches.

    A limit lies ``spread`` times the distance between median and upper
    quartile above the median. A group of fewer than ``least_rows`` rows uses
    the merged sketch of its language, and a small language that of the corpus.
    """
    shares = rows.select("lang", "source", *[_ratio(part, whole).alias(n) for n, part, whole, _ in MEASURES])
    names = [n for n, *_ in MEASURES]
    groups = materialize(
        shares.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names]
        ),
        "quality-sketches",
    )

    def merged(by: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*by).agg(
            F.sum("n").alias(f"{prefix}n"), *[F.kll_merge_agg_double(n).alias(f"{prefix}{n}") for n in names]
        )

    def limit(name: str, least_spread: float) -> Column:
        sketch = (
            F.when(F.col("n") >= least_rows, F.col(name))
            .when(F.col("lang_n") >= least_rows, F.col(f"lang_{name}"))
            .otherwise(F.col(f"all_{name}"))
        )
        median, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        empty = F.kll_sketch_get_n_double(sketch) == 0
        reach = F.greatest(upper - median, F.lit(least_spread)) * spread
        return F.when(~empty, median + reach).alias(f"{name}_limit")

    langs = merged(["lang"], "lang_").withColumnRenamed("lang", "of_lang")
    corpus = merged([], "all_").withColumn("one", F.lit(1))
    joined = groups.join(langs, groups["lang"].eqNullSafe(langs["of_lang"])).withColumn("one", F.lit(1)).join(corpus, "one")
    return joined.select("lang", "source", *[limit(n, s) for n, _, _, s in MEASURES])


def judged(rows: DataFrame, group_limits: DataFrame) -> DataFrame:
    """``rows`` with ``base_failed``, the measures over their limit in ``reasons``, and ``kept``."""
    at = group_limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = rows.join(
        at, rows["lang"].eqNullSafe(at["of_lang"]) & rows["source"].eqNullSafe(at["of_source"]), "left"
    )
    over = [F.when(_ratio(part, whole) > F.col(f"{n}_limit"), F.lit(n)) for n, part, whole, _ in MEASURES]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("reasons", F.array_compact(F.array(*over)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("of_lang", "of_source")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged. Measures are taken twice so that no text is shuffled."""
    rows = measured(docs)
    return judged(rows, materialize(limits(rows), "quality-limits")).filter("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    rows = measured(read_corpus(spark, base_dir, "documents").select("doc_id", "text", "lang", "source"))
    rows = materialize(rows.withColumn("doc", F.struct("doc.doc_id")), "quality-measures")
    return judged(rows, materialize(limits(rows), "quality-limits")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "reasons",
    )
