"""Time windows on streams with Spark's own watermark and state store.

Spark advances one watermark per micro-batch (the greatest event time seen
minus the delay) and drops a row only when its window is already below that
watermark, so a row may still count while a per-record rule would call it
late; ``streaming.batches.LateDropWindows`` applies the per-record rule
instead.  In ``append`` mode a window is emitted once, when the watermark
passes its end; in ``update`` mode its running total is emitted as it changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_totals_stream(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: str,
    slide: str | None = None,
    delay: str = "0 seconds",
    value: str = "value",
) -> DataFrame:
    """Per key and window, the 64-bit sum of ``value``: ``keys..., window_start,
    window_end, total``, with state kept until the watermark passes the window."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        df.withWatermark(time_col, delay)
        .groupBy(*keys, w.alias("_w"))
        .agg(F.sum(F.col(value).cast("bigint")).alias("total"))
        .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "total")
    )
