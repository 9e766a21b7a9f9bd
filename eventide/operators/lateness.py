"""Watermarks, late records and window completeness on event-time records.

A window ``[start, end)`` *fires* when the watermark reaches ``end - 1`` ms;
a record is *late* once its window has fired.  The watermark is the greatest
event time seen so far minus a fixed delay.  These batch audits apply that
rule to a recorded arrival log, one decision per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import running, time_bucket
from eventide.operators.windows import US_PER_SECOND

_MAX_EPOCH_MS = 9_223_372_036_854_775


def window_start_ms(ts_ms: str | Column, size_ms: int) -> Column:
    """Epoch-aligned start (ms) of the tumbling window holding ``ts_ms``."""
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return (F.floor(t / size_ms) * size_ms).cast("bigint")


def ms_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (NULL beyond the timestamp range)."""
    return F.when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms))


def window_totals_ms(
    records: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    ts_ms: str = "ts_ms",
    value: str = "value",
    slide_ms: int | None = None,
) -> DataFrame:
    """``keys..., _ws`` (window start in ms) and the 64-bit ``total`` per window.

    With ``slide_ms``, a divisor of ``size_ms``, windows overlap and a record counts in each one that holds it.
    """
    step = slide_ms or size_ms
    if size_ms % step:
        raise ValueError("the window size must be a multiple of the slide")
    start = window_start_ms(ts_ms, step)
    if step < size_ms:
        start = F.explode(F.array(*[start - i * step for i in range(size_ms // step)]))
    return records.select(*keys, value, start.alias("_ws")).groupBy(*keys, "_ws").agg(
        F.sum(F.col(value).cast("bigint")).alias("total")
    )


def _with_window_bounds(df: DataFrame, keys: Sequence[str], size_ms: int, extra: list[Column]) -> DataFrame:
    return df.select(
        *keys,
        ms_timestamp(F.col("_ws")).alias("window_start"),
        ms_timestamp(F.col("_ws") + size_ms).alias("window_end"),
        "total",
        *extra,
    )


def mark_closed(
    records: DataFrame,
    keys: Sequence[str],
    size_ms: int = 5000,
    delay_ms: int = 0,
    ts_ms: str = "ts_ms",
    value: str = "value",
) -> DataFrame:
    """Window totals with ``closed``: the window fired under the final watermark.

    The watermark, greatest ``ts_ms`` minus ``delay_ms``, is a scalar subquery,
    computed once and broadcast to the window totals.
    """
    watermark = records.select(F.max(ts_ms) - F.lit(delay_ms)).scalar()
    totals = window_totals_ms(records, keys, size_ms, ts_ms, value)
    closed = (F.col("_ws") + (size_ms - 1)) <= watermark
    return _with_window_bounds(totals, keys, size_ms, [closed.alias("closed")])


def seen_before(records: DataFrame, arrival_order: Sequence[str], ts_ms: str, bucket_us: int) -> DataFrame:
    """Add ``_seen``, the greatest ``ts_ms`` of earlier arrivals (NULL for the first)."""
    order = list(arrival_order)
    return running(
        records, [], order, time_bucket(order[0], bucket_us), {"_seen": ("max", ts_ms)}, inclusive=False
    )


def late_by_delay(
    records: DataFrame,
    keys: Sequence[str],
    delays_s: Sequence[int],
    arrival_order: Sequence[str] = ("arrival_ts", "partition", "offset"),
    size_ms: int = 5000,
    ts_ms: str = "ts_ms",
    value: str = "value",
    bucket_us: int = US_PER_SECOND,
) -> DataFrame:
    """For each watermark delay: all records, the late ones, their sum, and the windows that miss at least one.

    One pass serves every delay. Late records are first counted per key and window, combined map-side.
    """
    delays = sorted(set(delays_s))
    marked = seen_before(records, arrival_order, ts_ms, bucket_us).withColumn("_ws", window_start_ms(ts_ms, size_ms))
    late = [F.col("_ws") + (size_ms - 1) <= F.col("_seen") - F.lit(1000 * d) for d in delays]
    n, total = F.count(F.lit(1)).alias("_n"), F.col(value).cast("bigint")
    windows = marked.groupBy(*keys, "_ws").agg(
        n,
        *[F.count_if(is_late).alias(f"_late_{d}") for d, is_late in zip(delays, late)],
        *[F.sum(F.when(is_late, total)).alias(f"_total_{d}") for d, is_late in zip(delays, late)],
    )
    figures = [
        F.struct(
            F.lit(d).alias("delay_s"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("records"),
            F.coalesce(F.sum(f"_late_{d}"), F.lit(0)).alias("late_records"),
            F.coalesce(F.sum(f"_total_{d}"), F.lit(0)).alias("late_total"),
            F.count_if(F.col(f"_late_{d}") > 0).alias("short_windows"),
        )
        for d in delays
    ]
    return windows.agg(F.array(*figures).alias("_rows")).select(F.inline("_rows"))


def flag_late(
    records: DataFrame,
    arrival_order: Sequence[str] = ("arrival_ts", "partition", "offset"),
    size_ms: int = 5000,
    delay_ms: int = 0,
    ts_ms: str = "ts_ms",
    bucket_us: int = US_PER_SECOND,
    seed_ms: int | None = None,
) -> DataFrame:
    """Add ``_ws`` (window start, ms) and ``late`` to each record in arrival order.

    A record's watermark is the greatest ``ts_ms`` of records strictly earlier
    in ``arrival_order`` minus ``delay_ms``; it is late when its window's last
    millisecond is at or below that watermark.  The prefix maximum runs over
    seconds of the first order column (a timestamp), so no task holds more
    than one second of arrivals and the carry table has one row per second.
    ``seed_ms`` is the greatest event time seen before these records (for a
    stream, before this micro-batch).
    """
    marked = seen_before(records, arrival_order, ts_ms, bucket_us).withColumn("_ws", window_start_ms(ts_ms, size_ms))
    seen = F.col("_seen") if seed_ms is None else F.greatest(F.col("_seen"), F.lit(seed_ms))
    late = F.coalesce(F.col("_ws") + (size_ms - 1) <= seen - F.lit(delay_ms), F.lit(False))
    return marked.withColumn("late", late).drop("_seen")


def window_completeness(
    records: DataFrame,
    keys: Sequence[str],
    size_ms: int = 5000,
    source_partition: str = "partition",
    ts_ms: str = "ts_ms",
    value: str = "value",
    slide_ms: int | None = None,
) -> DataFrame:
    """Window totals with ``complete`` and the source partition that lags most.

    Each source partition's progress is its greatest ``ts_ms``; a window is
    complete when its last millisecond is at or below the smallest progress.
    The per-partition table has one row per source partition, so the two
    scalars come from a tiny aggregate.
    """
    progress = records.groupBy(source_partition).agg(F.max(ts_ms).alias("_p"))
    low = progress.select(F.min("_p")).scalar()
    lagging = progress.select(
        F.min_by(source_partition, F.struct(F.col("_p"), F.col(source_partition)))
    ).scalar()
    totals = window_totals_ms(records, keys, size_ms, ts_ms, value, slide_ms)
    complete = (F.col("_ws") + (size_ms - 1)) <= low
    return _with_window_bounds(
        totals, keys, size_ms, [complete.alias("complete"), lagging.cast("int").alias("lagging_partition")]
    )
