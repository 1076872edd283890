"""Filtering pages by their URL: short hand-written rules, then a large list of blocked URLs.

The list may hold any number of URLs. A blocked Bloom filter, one 64-bit word
per few URLs, rules out nearly all pages with a single lookup; only the
possible hits are joined with the list itself, so the verdict is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.llm.tables import broadcast_up_to, materialize

URLS_PER_WORD = 4
BITS_PER_URL = 4
SIGNS = "#*$%"
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (``allow`` or ``block``) for a host, its subdomains and paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII lower-cased; empty without one."""
    return _lower(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, default port, fragment, final slash or tracking parameters; others sorted.

    Null for a null URL or one without ``://``.
    """
    host = F.regexp_replace(host_of(url), ":(80|443)$", "")
    query = F.regexp_extract(url, "(?s)^[^?#]*\\?([^#]*)", 1)
    wanted = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)"))
    asked = F.array_join(F.sort_array(wanted), "&")
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise(""))
    return F.when(host != "", page)


def junk_page_urls(pages: DataFrame, min_share: float = 0.05, url: str = "url", html: str = "html") -> DataFrame:
    """URLs to block, from pages fetched earlier: those whose source consists of ``SIGNS`` to at least ``min_share``.

    Such pages hold garbled or padded text. Pages without a source are not listed.
    """
    source = F.col(html)
    n_signs = F.length(source) - F.length(F.translate(source, SIGNS, ""))
    return pages.filter((F.length(source) > 0) & (n_signs >= F.lit(min_share) * F.length(source))).select(F.col(url).alias("url"))


def _word(url: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(n_words))


def _bits(url: Column) -> Column:
    code = F.xxhash64(url, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_URL):
        place = F.shiftrightunsigned(code, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(
    pages: DataFrame, blocked: DataFrame, rules: list[Rule], url: str = "url", broadcast_words: int = 4_000_000
) -> DataFrame:
    """``pages`` as one struct column ``page``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``blocked`` lists URLs in a column ``url``. The longest fitting rule decides;
    pages without one are blocked exactly if their canonical URL is listed. A
    page without a usable URL is allowed. The filter is sent to every executor
    while it has at most ``broadcast_words`` words (16 bytes each), and is joined by
    shuffling beyond that.
    """
    fits = []
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        on_host = (F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")
        fits.append(F.when(on_host & F.col("path").startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    fit = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")

    listed = materialize(
        blocked.select(canonical(F.col("url")).alias("listed")).filter("listed is not null").distinct(), "blocked-urls"
    )
    n_words = max(1, -(-listed.count() // URLS_PER_WORD))
    words = listed.groupBy(_word(F.col("listed"), n_words).alias("word")).agg(F.bit_or(_bits(F.col("listed"))).alias("bits"))
    words = broadcast_up_to(materialize(words, "blocked-url-filter"), broadcast_words)

    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
        canonical(F.col(url)).alias("canonical"),
    ).withColumn("fit", fit)
    open_rows = rows.filter("fit is null and canonical is not null")
    probed = open_rows.withColumn("word", _word(F.col("canonical"), n_words)).join(words, "word", "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(_bits(F.col("canonical"))) == _bits(F.col("canonical")), F.lit(False))
    hits = probed.filter(possible).join(listed, F.col("canonical") == F.col("listed"), "left")

    def out(part: DataFrame, rule: Column, verdict: Column) -> DataFrame:
        return part.select("page", "host", "path", rule.alias("rule"), verdict.alias("verdict"))

    none = F.lit(None).cast("string")
    return (
        out(rows.filter("fit is not null or canonical is null"), F.col("fit.rule"), F.coalesce("fit.verdict", F.lit("allow")))
        .unionByName(out(probed.filter(~possible), none, F.lit("allow")))
        .unionByName(out(hits, none, F.when(F.col("listed").isNotNull(), "block").otherwise("allow")))
    )
