"""Count, tumbling, sliding and session windows.

Time windows are aligned to the epoch and half-open; an empty window emits
nothing.  They are grouped aggregates, combined map-side before the shuffle,
so a hot key never collects in one task.  Count windows and sessions depend on
each key's order, so they build on the bucketed prefix scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.prefix import BUCKET, running

US_PER_SECOND = 1_000_000


def _sum64(value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("bigint"))


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    size: int,
    bucket: Column,
    out: str = "total",
) -> DataFrame:
    """Sum every ``size`` consecutive rows of a key; an incomplete tail emits nothing.

    Rows are numbered per key along ``order`` by a bucketed running count;
    ``window_index = (number - 1) div size`` from 0.  With no keys the whole
    input is one sequence.
    """
    keys = list(keys)
    numbered = running(
        df.select(*keys, *order, value), keys, order, bucket, {"_n": ("count", F.lit(1))}
    )
    return (
        numbered.withColumn("window_index", F.floor((F.col("_n") - 1) / size).cast("bigint"))
        .groupBy(*keys, "window_index")
        .agg(_sum64(value).alias(out), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") == size)
        .select(*keys, "window_index", out)
    )


def time_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    slide: str | None = None,
    value: str = "value",
    out: str = "total",
) -> DataFrame:
    """Sum ``value`` per key in tumbling (or sliding) windows of ``time_col``.

    ``size`` and ``slide`` are interval strings such as ``"5 seconds"``.
    Returns ``keys..., window_start, window_end, total`` (64-bit).
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        df.groupBy(*keys, w.alias("_w"))
        .agg(_sum64(value).alias(out))
        .select(
            *keys,
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            out,
        )
    )


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_us: int,
    value: str = "value",
    bucket_us: int = US_PER_SECOND,
    out: str = "total",
) -> DataFrame:
    """Per key, merge rows whose times are at most ``gap_us`` apart into sessions.

    A gap of exactly ``gap_us`` merges.  Returns ``keys..., session_start``
    (first time), ``session_end`` (last time + gap) and the 64-bit sum.

    Rows of a key at the same instant are summed first, so the order below has
    no ties.  The sums are cut into ``(key, time bucket)`` groups.  Inside a bucket a
    ``lag`` finds each row's predecessor; the first row of a bucket takes the
    last time of the key's previous non-empty bucket from a per-bucket summary.
    A row starts a session when its predecessor is missing or too far back,
    and its session is the latest start at or before it: a running max, again
    carried across buckets by the summary.  The final grouped sum is combined
    map-side, so neither a hot key nor a long session lands in one task.
    """
    keys = list(keys)
    t = F.unix_micros(F.col(time_col))
    d = df.where(F.col(time_col).isNotNull()).groupBy(*keys, t.alias("_t")).agg(
        F.sum(F.col(value).cast("bigint")).alias("_v")
    )
    d = d.withColumn(BUCKET, F.floor(F.col("_t") / bucket_us).cast("bigint"))
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy("_t")
    d = d.withColumn("_prev", F.lag("_t").over(in_bucket))

    inner_start = F.when(F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap_us), F.col("_t"))
    summary = d.groupBy(*keys, BUCKET).agg(
        F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"), F.max(inner_start).alias("_inner")
    )
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.withColumn("_prev_bmax", F.lag("_bmax").over(by_bucket))
    first_starts = F.col("_prev_bmax").isNull() | (F.col("_bmin") - F.col("_prev_bmax") > gap_us)
    summary = summary.withColumn(
        "_last_start", F.coalesce(F.col("_inner"), F.when(first_starts, F.col("_bmin")))
    ).withColumn(
        "_carry", F.max("_last_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    )
    carries = summary.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
        F.col(BUCKET).alias("_k_bucket"),
        "_prev_bmax",
        "_carry",
    )
    cond = [d[BUCKET] == carries["_k_bucket"]] + [d[k] == carries[f"_k_{i}"] for i, k in enumerate(keys)]
    j = d.join(carries, cond, "inner")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bmax"))
    starts = F.when(prev.isNull() | (F.col("_t") - prev > gap_us), F.col("_t"))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("_start", F.coalesce(F.max(starts).over(upto), F.col("_carry")))
    return (
        j.groupBy(*keys, "_start")
        .agg(F.max("_t").alias("_last"), F.sum("_v").alias(out))
        .select(
            *keys,
            F.timestamp_micros("_start").alias("session_start"),
            F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
            out,
        )
    )
