"""Dropping lines that many documents share, such as menus, footers and licence notes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus.llm.tables import broadcast_up_to, materialize, read_corpus

SPACE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of ``text``; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """``line`` without ASCII white space at its ends and with A-Z in lower case. Other letters keep their case."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def common_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``line_hash`` and ``n_docs`` of all keys of ``min_chars`` characters or more in at least ``min_docs`` rows.

    Each row of ``docs`` counts a key once, however often it repeats the line, so counts
    are added up before the shuffle and a line that all documents share is no hot key.
    Keys are compared by a 64-bit hash.
    """
    keys = F.filter(F.transform(lines_of(F.col(text)), line_key), lambda key: F.length(key) >= min_chars)
    hashes = docs.select(F.explode(F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))).alias("line_hash"))
    return hashes.groupBy("line_hash").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") >= min_docs)


def drop_common_lines(
    docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1, max_broadcast: int = 2_000_000
) -> DataFrame:
    """One row per row of ``docs``: its other columns as ``doc``, its text without common lines as ``kept``, and how many
    lines it had and lost (``n_lines``, ``n_dropped``).

    A common line goes from every document, its first one included; the others stay as they
    were, joined by line feeds. A text of which nothing is left is empty. Repeated rows are
    documents of their own. The other columns are kept as one struct, so their names cannot
    clash. Up to ``max_broadcast`` common lines (8 bytes each) are sent to all executors;
    beyond that the same join is shuffled.
    """
    common = materialize(common_lines(docs, text, min_docs, min_chars).select("line_hash"), "common-lines")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"),
        F.col(text).alias("text"),
    )
    # The rows are numbered before they are taken apart.
    rows = rows.select("row", "doc", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    first = F.col("at") == 0
    key = line_key(F.col("line"))
    rows = rows.select(
        "row", "at", "line", F.when(first, F.col("doc")).alias("doc"),
        F.when(F.length(key) >= min_chars, F.xxhash64(key)).alias("line_hash"),
    )
    marked = rows.join(broadcast_up_to(common.withColumn("dropped", F.lit(True)), max_broadcast), "line_hash", "left")
    stays = F.when(F.col("dropped").isNull(), F.struct("at", "line"))
    return marked.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.array_join(F.sort_array(F.collect_list(stays))["line"], "\n").alias("kept"),
        F.count("*").alias("n_lines"),
        F.count("dropped").alias("n_dropped"),
    ).drop("row")


def line_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without lines that ten or more of them share, the kept text as a digest."""
    rows = drop_common_lines(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    return rows.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
