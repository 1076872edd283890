"""Per-station time-series primitives that stay parallel under skew.

A station's whole history is never one window partition: one busy station
may hold a third of all rows. Rows are partitioned by (station, UTC day) and
the few facts that cross a day boundary -- the previous day's last row, a
running total carried in from earlier days, the tail of the previous day for
a look-back window -- are computed on a per-day summary (one row per station
and day) and joined back. The summary grows with stations x days, not with
readings, so the heavy work always runs on bounded groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.functions.timecols import MICROS_PER_DAY, utc_day

_DAY = "__day"


def _with_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(_DAY, utc_day(F.col(ts)))


def previous_row(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``order + carry``: the previous row's values.

    Rows are ordered within ``key`` by ``order``; the first row of a key gets
    NULLs. Ties in ``order`` must not occur (end the order with a unique id).
    Work is split by ``bucket``, which must not decrease along the order;
    by default it is the UTC day of the first order column (a timestamp).
    """
    key, order, carry = list(key), list(order), list(carry)
    fields = order + [c for c in carry if c not in order]
    base = df.withColumn(_DAY, bucket if bucket is not None else utc_day(F.col(order[0])))
    w_day = Window.partitionBy(*key, _DAY).orderBy(*order)
    within = base.select(
        "*",
        *[F.lag(c).over(w_day).alias(f"__in_{c}") for c in fields],
        F.row_number().over(w_day).alias("__rn"),
    )
    tails = base.groupBy(*key, _DAY).agg(
        F.max_by(F.struct(*fields), F.struct(*order)).alias("__last")
    )
    w_days = Window.partitionBy(*key).orderBy(_DAY)
    carried = tails.select(*key, _DAY, F.lag("__last").over(w_days).alias("__carry"))
    joined = within.join(carried, [*key, _DAY], "left")
    first = F.col("__rn") == 1
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first, F.col("__carry")[c]).otherwise(F.col(f"__in_{c}")).alias(prefix + c)
            for c in fields
        ],
    )
    return out


def running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` within ``key`` in ``order``.

    The sum is computed per (key, day) and offset by the totals of earlier
    days, taken from a per-day summary.
    """
    key, order = list(key), list(order)
    base = _with_day(df, order[0]).withColumn("__v", value)
    w_day = Window.partitionBy(*key, _DAY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = base.withColumn("__in", F.sum("__v").over(w_day))
    totals = base.groupBy(*key, _DAY).agg(F.sum("__v").alias("__tot"))
    w_days = Window.partitionBy(*key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, _DAY, F.coalesce(F.sum("__tot").over(w_days), F.lit(0)).alias("__off"))
    joined = within.join(offsets, [*key, _DAY], "left")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("__in") + F.col("__off")).alias(out))


def with_lookback_context(df: DataFrame, key: Sequence[str], ts: str, lookback_seconds: int) -> DataFrame:
    """Rows tagged with a (key, day) partition plus copies for the next day's look-back.

    Every row appears once with ``__ctx`` false in its own day. A row whose
    time lies within ``lookback_seconds`` of the next UTC midnight appears a
    second time, with ``__ctx`` true, in the next day. A range window over
    (key, day) then sees every row of the preceding ``lookback_seconds``;
    keep only ``__ctx`` false rows afterwards. ``lookback_seconds`` must not
    exceed a day.
    """
    if lookback_seconds > 86_400:
        raise ValueError("look-back longer than a day")
    base = _with_day(df, ts).withColumn("__ctx", F.lit(False))
    micros_into_day = F.unix_micros(F.col(ts)) - F.unix_date(F.col(_DAY)).cast("long") * F.lit(MICROS_PER_DAY)
    tail = base.filter(micros_into_day >= F.lit(MICROS_PER_DAY - lookback_seconds * 1_000_000)).select(
        *[F.col(c) for c in df.columns],
        F.date_add(F.col(_DAY), 1).alias(_DAY),
        F.lit(True).alias("__ctx"),
    )
    return base.unionByName(tail)


DAY_COLUMN = _DAY


def bucket_prefix_max(
    df: DataFrame,
    key: Sequence[str],
    order_id: str,
    value: str,
    out: str,
    bucket_bits: int = 20,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key with a smaller ``order_id``.

    Ids are split into ranges of ``2**bucket_bits``; the maximum of earlier
    ranges comes from a per-range summary, so no task holds more than one
    range of one key.
    """
    key = list(key)
    base = df.withColumn("__b", F.shiftright(F.col(order_id), bucket_bits))
    w_in = Window.partitionBy(*key, "__b").orderBy(order_id).rowsBetween(Window.unboundedPreceding, -1)
    within = base.withColumn("__in", F.max(value).over(w_in))
    summary = base.groupBy(*key, "__b").agg(F.max(value).alias("__m"))
    w_b = Window.partitionBy(*key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = summary.select(*key, "__b", F.max("__m").over(w_b).alias("__before"))
    joined = within.join(earlier, [*key, "__b"], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("__in", "__before").alias(out))


def lower_median(df: DataFrame, key: Sequence[str], value: str, out: str = "median", accuracy: int = 10_000) -> DataFrame:
    """Exact lower median of ``value`` per ``key`` (the lower middle value for an even count).

    A quantile sketch first brackets the median rank of each group; only
    the rows inside the bracket are ranked, so no task sorts a whole large
    group. Groups whose bracket misses the rank (small groups, heavy ties)
    are ranked in full, which keeps the answer exact.
    """
    key = list(key)
    delta = 4.0 / accuracy
    bounds = df.groupBy(*key).agg(
        F.count(value).alias("__n"),
        F.percentile_approx(value, [0.5 - delta, 0.5 + delta], accuracy).alias("__q"),
    )
    bounds = bounds.select(*key, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
    v = F.col(value)
    counted = df.join(bounds, key).groupBy(*key, "__n", "__lo", "__hi").agg(
        F.count_if(v < F.col("__lo")).alias("__below"),
        F.count_if(v <= F.col("__hi")).alias("__upto"),
    )
    k = F.floor((F.col("__n") + 1) / 2)
    bracket = counted.select(
        *key,
        k.alias("__k"),
        F.when((F.col("__below") < k) & (F.col("__upto") >= k), F.col("__lo")).alias("__lo"),
        F.when((F.col("__below") < k) & (F.col("__upto") >= k), F.col("__hi")).alias("__hi"),
        F.when((F.col("__below") < k) & (F.col("__upto") >= k), F.col("__below")).otherwise(F.lit(0)).alias("__below"),
    )
    inside = df.join(bracket, key).filter(
        F.col("__lo").isNull() | ((v >= F.col("__lo")) & (v <= F.col("__hi")))
    )
    w = Window.partitionBy(*key).orderBy(value)
    ranked = inside.select(*key, value, "__k", "__below", F.row_number().over(w).alias("__r"))
    return ranked.filter(F.col("__below") + F.col("__r") == F.col("__k")).select(*key, F.col(value).alias(out))


def nearest_match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    take: Sequence[str],
) -> DataFrame:
    """As-of join: each left row gets the ``take`` columns of the right row of the
    same key nearest in time; NULLs when the key has no right rows. Of two equally
    near times the earlier one wins, and of right rows at the same time the one
    with the smallest first ``take`` column, which must be a number.

    Both sides are stacked, ordered by time within (key, day) and scanned
    with ``last``/``first`` ignoring nulls; the nearest right row across a
    day boundary comes from per-day first/last summaries. No row pairs are
    formed and no task holds more than one day of one key.
    """
    take = list(take)
    r = right.select(
        F.col(key), F.col(right_ts).alias("__t"), F.lit(0).alias("__side"),
        F.struct(F.col(right_ts).alias("__rt"), *[F.col(c) for c in take]).alias("__r"),
    )
    lcols = [c for c in left.columns if c != key]
    l_ = left.select(
        F.col(key), F.col(left_ts).alias("__t"), F.lit(1).alias("__side"),
        F.lit(None).cast(r.schema["__r"].dataType).alias("__r"),
        F.struct(*[F.col(c) for c in lcols]).alias("__l"),
    )
    stacked = r.withColumn("__l", F.lit(None).cast(l_.schema["__l"].dataType)).unionByName(l_)
    stacked = stacked.withColumn(_DAY, utc_day(F.col("__t")))
    # Both scans look back, the second one in falling order, so each costs one pass.
    # Of right rows at the same time, the one with the smallest first ``take`` column comes last.
    tie = F.col("__r")[take[0]]
    up = [F.col("__t"), F.col("__side"), tie.desc()]
    down = [F.col("__t").desc(), F.col("__side").desc(), tie.desc()]
    w_prev = Window.partitionBy(key, _DAY).orderBy(*up).rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(key, _DAY).orderBy(*down).rowsBetween(Window.unboundedPreceding, 0)
    scanned = stacked.select(
        key, _DAY, "__t", "__side", "__l",
        F.last("__r", ignorenulls=True).over(w_prev).alias("__prev"),
        F.last("__r", ignorenulls=True).over(w_next).alias("__next"),
    ).filter(F.col("__side") == 1)
    days = stacked.filter(F.col("__side") == 0).groupBy(key, _DAY).agg(
        F.min_by("__r", F.struct("__t", tie)).alias("__first"), F.max_by("__r", F.struct("__t", -tie)).alias("__last")
    )
    # Days with left rows but no right rows still need the neighbouring days.
    day_rows = stacked.select(key, _DAY).distinct().join(days, [key, _DAY], "left")
    before = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.desc(_DAY)).rowsBetween(Window.unboundedPreceding, -1)
    carry = day_rows.select(
        key, _DAY,
        F.last("__last", ignorenulls=True).over(before).alias("__cprev"),
        F.last("__first", ignorenulls=True).over(after).alias("__cnext"),
    )
    joined = scanned.join(carry, [key, _DAY], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__cprev"))
    nxt = F.coalesce(F.col("__next"), F.col("__cnext"))
    t = F.unix_micros(F.col("__t"))
    d_prev = t - F.unix_micros(prev["__rt"])
    d_next = F.unix_micros(nxt["__rt"]) - t
    best = F.when(prev.isNull(), nxt).when(nxt.isNull(), prev).when(d_next < d_prev, nxt).otherwise(prev)
    return joined.select(
        key,
        *[F.col("__l")[c].alias(c) for c in lcols],
        *[best[c].alias(c) for c in take],
    )
