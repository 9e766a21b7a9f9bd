"""Window jobs: count, processing-time and event-time windows, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lateness, windows
from eventide.operators.prefix import seq_bucket, width_for
from eventide.plans import inputs

FIVE_SECONDS_US = 5 * windows.US_PER_SECOND


def key_count_windows(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    """Per key, the sum of every ``size`` consecutive values in ``seq`` order."""
    kv = inputs.key_values(spark, tables).valid
    width = width_for(inputs.table(spark, tables, "pair_lines"), F.col("seq"))
    return windows.count_windows(kv, ["key"], ["seq"], "value", size, seq_bucket("seq", width))


def feed_count_windows(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    """The sum of every ``size`` consecutive numbers of the whole feed."""
    n = inputs.numbers(spark, tables).valid
    width = width_for(inputs.table(spark, tables, "number_lines"), F.col("seq"))
    return windows.count_windows(n, [], ["seq"], "value", size, seq_bucket("seq", width))


def key_arrival_windows(spark: SparkSession, tables: str, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Per key, sums in processing-time (arrival) windows."""
    kv = inputs.key_values(spark, tables).valid
    return windows.time_windows(kv, ["key"], "arrival_ts", size, slide, "value")


def feed_arrival_windows(spark: SparkSession, tables: str, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Sums of the number feed in processing-time windows, no key."""
    n = inputs.numbers(spark, tables).valid
    return windows.time_windows(n, [], "arrival_ts", size, slide, "value")


def key_arrival_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, 10-second arrival windows every 5 seconds."""
    return key_arrival_windows(spark, tables, "10 seconds", "5 seconds")


def feed_arrival_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """The number feed in 10-second arrival windows every 5 seconds."""
    return feed_arrival_windows(spark, tables, "10 seconds", "5 seconds")


def key_arrival_sessions(spark: SparkSession, tables: str, gap_us: int = FIVE_SECONDS_US) -> DataFrame:
    """Per key, sessions of arrivals closed by ``gap_us`` of silence."""
    kv = inputs.key_values(spark, tables).valid
    width = width_for(inputs.table(spark, tables, "pair_lines"), F.unix_micros("arrival_ts"))
    return windows.sessions(kv, ["key"], "arrival_ts", gap_us, "value", bucket_us=width)


def event_time_windows(spark: SparkSession, tables: str, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Per key, sums in event-time windows over every valid record."""
    t = inputs.timed_values(spark, tables, "key", "ts", "value")
    return windows.time_windows(t, ["key"], "ts", size, slide, "value")


def event_time_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, 6-second event-time windows every 2 seconds."""
    return event_time_windows(spark, tables, "6 seconds", "2 seconds")


def event_time_sessions(spark: SparkSession, tables: str, gap_us: int = FIVE_SECONDS_US) -> DataFrame:
    """Per key, event-time sessions merging records up to ``gap_us`` apart.

    Event times lie in the period the records arrived in, so the arrival
    times of the raw lines size the time buckets.
    """
    t = inputs.timed_values(spark, tables, "key", "ts", "value")
    width = width_for(inputs.table(spark, tables, "timed_lines"), F.unix_micros("arrival_ts"))
    return windows.sessions(t, ["key"], "ts", gap_us, "value", bucket_us=width)


def closed_windows(spark: SparkSession, tables: str, delay_ms: int = 0) -> DataFrame:
    """Per key, 5-second window totals marked closed by the final watermark."""
    t = inputs.timed_values(spark, tables, "key", "ts_ms", "value")
    return lateness.mark_closed(t, ["key"], 5000, delay_ms)


def late_records(spark: SparkSession, tables: str, delay_ms: int = 0) -> DataFrame:
    """Every record in arrival order, flagged late when its window had fired."""
    t = inputs.timed_values(spark, tables, "arrival_ts", "ts_ms", "ts")
    return _flagged(spark, tables, t, delay_ms).select("partition", "offset", "ts", "window_start", "late")


def _flagged(spark: SparkSession, tables: str, records: DataFrame, delay_ms: int) -> DataFrame:
    flagged = lateness.flag_late(records, size_ms=5000, delay_ms=delay_ms, bucket_us=_arrival_width(spark, tables))
    return flagged.withColumn("window_start", lateness.ms_timestamp(F.col("_ws")))


def _arrival_width(spark: SparkSession, tables: str) -> int:
    return width_for(inputs.table(spark, tables, "timed_lines"), F.unix_micros("arrival_ts"))


def late_side_output(spark: SparkSession, tables: str, delay_ms: int = 0) -> DataFrame:
    """Only the records the audit marks late, complete enough to be processed again."""
    late = _flagged(spark, tables, inputs.timed_values(spark, tables), delay_ms).where("late")
    return late.select("partition", "offset", "arrival_ts", "ts", "key", "value", "window_start")


def late_by_delay(
    spark: SparkSession, tables: str, delays_s: Sequence[int] = (0, 2, 5, 10, 30, 60, 600, 3600, 86400)
) -> DataFrame:
    """For each watermark delay, how many records come too late and how many window totals are short."""
    t = inputs.timed_values(spark, tables, "arrival_ts", "ts_ms", "key", "value")
    return lateness.late_by_delay(t, ["key"], delays_s, bucket_us=_arrival_width(spark, tables))


def complete_sliding_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, 6-second totals every 2 seconds, marked complete across source partitions."""
    t = inputs.timed_values(spark, tables, "key", "ts_ms", "value")
    return lateness.window_completeness(t, ["key"], 6000, "partition", slide_ms=2000)


def complete_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, 5-second window totals marked complete across source partitions."""
    t = inputs.timed_values(spark, tables, "key", "ts_ms", "value")
    return lateness.window_completeness(t, ["key"], 5000, "partition")
