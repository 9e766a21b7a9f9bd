"""Keyed totals, running aggregates and user functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import keyed
from eventide.operators.prefix import seq_bucket, time_bucket, width_for
from eventide.plans import inputs


def seq_width(spark: SparkSession, tables: str, table: str = "pair_lines") -> int:
    """Bucket width of ``seq`` sized to the table (about 2^20 rows per bucket)."""
    return width_for(inputs.table(spark, tables, table), F.col("seq"))


def key_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Final 64-bit sum of values per exact key."""
    kv = inputs.key_values(spark, tables).valid
    return keyed.totals(kv, ["key"], {"total": F.sum(F.col("value").cast("bigint"))})


def keyed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed key/value records placed so that each key's rows share a partition."""
    kv = inputs.key_values(spark, tables).valid.select("seq", "key", "value")
    return keyed.key_by(kv, ["key"])


def running_totals(spark: SparkSession, tables: str, width: int | None = None) -> DataFrame:
    """Each line's key total so far, in ``seq`` order."""
    width = width or seq_width(spark, tables)
    kv = inputs.key_values(spark, tables).valid
    out = keyed.running_sum(kv, ["key"], ["seq"], "value", seq_bucket("seq", width))
    return out.select("seq", "key", "running_total")


def running_maxima(spark: SparkSession, tables: str, width: int | None = None) -> DataFrame:
    """Each line's key maximum so far, in ``seq`` order."""
    width = width or seq_width(spark, tables)
    kv = inputs.key_values(spark, tables).valid
    out = keyed.running_max(kv, ["key"], ["seq"], "value", seq_bucket("seq", width))
    return out.select("seq", "key", "running_max")


def running_reduced(spark: SparkSession, tables: str, width: int | None = None) -> DataFrame:
    """Each line's running fold of its key's values with a user function (addition)."""
    width = width or seq_width(spark, tables)
    kv = inputs.key_values(spark, tables).valid
    out = keyed.running_reduce(kv, ["key"], ["seq"], "value", np.add, seq_bucket("seq", width))
    return out.select("seq", "key", "reduced")


def running_activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running count per (aid, event_type) in arrival order, carrying the key's first record."""
    geo = inputs.geo_activity(spark, tables, "kafka_ts", "aid", "event_type", "uid", "time", "lng", "lat")
    width_us = width_for(inputs.table(spark, tables, "geo_activity_lines"), F.unix_micros("kafka_ts"))
    out = keyed.running_count_with_first(
        geo.select("partition", "offset", "kafka_ts", "aid", "event_type", "uid", "time", "lng", "lat"),
        ["aid", "event_type"],
        ["kafka_ts", "partition", "offset"],
        ["uid", "time", "lng", "lat"],
        time_bucket("kafka_ts", width_us),
    )
    return out.select("partition", "offset", "aid", "event_type", "count", "uid", "time", "lng", "lat")


def scaled_even_values(spark: SparkSession, tables: str, factor: int = 10) -> DataFrame:
    """A user map and predicate as an Arrow-batched function: keep even values,
    add ``value * factor``."""

    @F.pandas_udf("bigint")
    def scale(v: pd.Series) -> pd.Series:
        return v.astype("int64") * factor

    @F.pandas_udf("boolean")
    def is_even(v: pd.Series) -> pd.Series:
        return v % 2 == 0

    kv = inputs.key_values(spark, tables).valid
    return kv.where(is_even("value")).select("seq", "key", "value", scale("value").alias("scaled"))


@F.udtf(returnType="pos int, ch string", useArrow=True)
class DistinctCharacters:
    """Each character of a line that is no white space, once, with its first position."""

    def eval(self, line: str) -> Iterator[tuple[int, str]]:
        first: dict[str, int] = {}
        for pos, ch in enumerate(line or "", start=1):
            first.setdefault(ch, pos)
        yield from ((pos, ch) for ch, pos in first.items() if not ch.isspace())


def line_characters(spark: SparkSession, tables: str) -> DataFrame:
    """A user one-to-many function as a table function, joined laterally: only the line goes through Python."""
    feed = inputs.table(spark, tables, "feed_lines").select("line_id", "line")
    return feed.lateralJoin(DistinctCharacters(F.col("line").outer())).select("line_id", "pos", "ch")
