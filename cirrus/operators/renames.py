"""Proposing observation columns for logger keys that the field dictionary does not know.

A sensor that was renamed keeps measuring the same thing. An unknown key is
therefore compared with every dictionary key that it could have replaced by the
distribution of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.functions.meteo import finite_or_null
from cirrus.functions.numbers import parse_float
from cirrus.functions.text import py_strip, utf8_or_null
from cirrus.operators.ingest import post_tokens
from cirrus.schemas import FIELD_MAP, LOGGER_KEYS

# Values at this many evenly spaced ranks stand for a key's distribution.
RANKS = 200
SKETCH_ACCURACY = 2000


def _known_keys(body: Column) -> Column:
    """The dictionary keys a message holds, as one bit each in the dictionary's order."""
    bits = F.create_map(*[F.lit(x) for i, key in enumerate(LOGGER_KEYS) for x in (key, 1 << i)])
    pairs = F.filter(F.split(py_strip(utf8_or_null(body)), ",", -1), lambda t: F.size(F.split(t, "=", -1)) == 2)
    return F.aggregate(
        pairs,
        F.lit(0).cast("long"),
        lambda mask, t: mask.bitwiseOR(F.coalesce(F.try_element_at(bits, F.substring_index(t, "=", 1)).cast("long"), F.lit(0).cast("long"))),
    )


def _finite_number(text: Column) -> Column:
    """The finite number a value denotes, else null. Plain decimals, nearly all values, skip the full grammar."""
    other = F.transform(F.array(parse_float(text)), finite_or_null)[0]
    return F.when(text.rlike(r"^-?[0-9]{1,15}(\.[0-9]{1,15})?$"), text.cast("double")).otherwise(other)


def greatest_share_gap(a: Column, b: Column) -> Column:
    """How far two distributions differ at most in their share of values up to any number.

    ``a`` and ``b`` are arrays of ``RANKS`` quantiles. Both are walked together in order of value;
    the gap counts only after the last of equal values.
    """
    steps = F.sort_array(F.concat(
        F.transform(a, lambda x: F.struct(x.alias("x"), F.lit(1).alias("step"))),
        F.transform(b, lambda x: F.struct(x.alias("x"), F.lit(-1).alias("step"))),
    ))
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0).alias("gap"), F.lit(0).alias("most"))

    def walk(state: Column, s: Column) -> Column:
        most = F.when(state["x"] == s["x"], state["most"]).otherwise(F.greatest(state["most"], F.abs(state["gap"])))
        return F.struct(s["x"].alias("x"), (state["gap"] + s["step"]).alias("gap"), most.alias("most"))

    return F.aggregate(steps, start, walk, lambda s: s["most"] / F.lit(float(RANKS)))


def propose_columns(posts: DataFrame, min_values: int = 20, max_shared: float = 0.1, max_distance: float = 0.3) -> DataFrame:
    """One row per unknown key with at least ``min_values`` finite numbers: the column it most likely belongs to.

    Candidates are dictionary keys found in at most ``max_shared`` of the messages
    that hold the unknown key, since a renamed key replaces the old one.
    ``distance`` is the gap to the nearest candidate, null without any, and right to
    about 0.01, as the distributions come from quantile sketches. A column is
    proposed up to ``max_distance``. Keys are compared exactly, so ``" RH"`` is unknown.
    ``posts`` holds each message once.
    """
    tokens = post_tokens(posts.select("payload_id", "body", _known_keys(F.col("body")).alias("known")), keep=("known",)).filter("token_ok")
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    values = (
        tokens.select("raw_key", "column_name", _finite_number(F.col("raw_value")).alias("number"))
        .groupBy("raw_key", "column_name")
        .agg(F.count("number").alias("n_values"), F.percentile_approx("number", ranks, F.lit(SKETCH_ACCURACY)).alias("quantiles"))
    )
    # A key repeated inside one message counts that message once.
    per_message = tokens.filter("column_name is null").groupBy("raw_key", "payload_id").agg(F.first("known").alias("known"))
    shared = [F.count_if(F.col("known").bitwiseAND(F.lit(1 << i)) != 0) for i in range(len(LOGGER_KEYS))]
    held = per_message.groupBy("raw_key").agg(F.count("*").alias("n_messages"), F.array(*shared).alias("shared"))

    unknown = held.join(values.filter((F.col("n_values") >= min_values) & F.col("column_name").isNull()).drop("column_name"), "raw_key")
    keys = F.array(*[F.struct(F.lit(key).alias("key"), F.lit(i).alias("i")) for i, (key, _) in enumerate(FIELD_MAP)])
    free = F.filter(keys, lambda k: F.get("shared", k["i"]) <= F.lit(max_shared) * F.col("n_messages"))
    candidates = unknown.select("raw_key", "n_messages", "quantiles", F.explode_outer(F.transform(free, lambda k: k["key"])).alias("key"))
    known = values.filter("column_name is not null").select(F.col("raw_key").alias("key"), "column_name", F.col("quantiles").alias("known_quantiles"))
    gaps = candidates.join(known, "key", "left").select(
        "raw_key", "n_messages", "column_name", greatest_share_gap(F.col("quantiles"), F.col("known_quantiles")).alias("distance")
    )
    nearest = gaps.groupBy("raw_key", "n_messages").agg(F.min(F.when(F.col("distance").isNotNull(), F.struct("distance", "column_name"))).alias("best"))
    return nearest.select(
        "raw_key",
        "n_messages",
        F.when(F.col("best.distance") <= max_distance, F.col("best.column_name")).alias("proposed_column"),
        F.col("best.distance").alias("distance"),
    )
