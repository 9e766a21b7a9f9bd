"""Turn raw lines into typed records, with rejected lines kept for quarantine.

Every parser is one projection of built-in expressions over the raw table or
stream, so it stays inside whole-stage codegen and needs no Python worker.
A parser returns ``Parsed(valid, rejected)``: the typed records and the raw
lines that failed validation.

Validation follows the producers' line formats:

* topic lines are trimmed of characters up to U+0020 at both ends, then split
  on ``','`` keeping empty fields; fields are not trimmed again and extra
  fields are ignored;
* an integer field is a sign and digits with padding up to U+0020, in range;
* a decimal field is digits with an optional fraction, padding allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import (
    decimal_field,
    int32_field,
    int64_field,
    split_fields,
    trim_control,
)
from eventide.sources.topic import RECORD_KEY, distinct_records

# Bound on |epoch ms| that still fits a microsecond timestamp.
_MAX_EPOCH_MS = 9_223_372_036_854_775

ACTIVITY_COLUMNS = [
    "partition",
    "offset",
    "uid",
    "aid",
    "activity_name",
    "time",
    "event_type",
    "province",
    "lng",
    "lat",
    "count",
]


class Parsed(NamedTuple):
    """``checked``, for topic lines, holds every line's record key and ``ok``: whether the line is valid."""

    valid: DataFrame
    rejected: DataFrame
    checked: DataFrame | None = None


def _field(fields: Column, i: int) -> Column:
    # get() is NULL past the end, where [] would raise under ANSI mode.
    return F.get(fields, i)


def _rows_where(df: DataFrame, ok: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``cols`` where ``ok`` holds, as a zero-or-one generator.

    A plain filter on parsed columns would be pushed below the projection
    that parses them and repeat the split and casts once per reference; a
    generator emits each record at most once from values computed once.
    """
    return df.select(F.inline(F.when(ok, F.array(F.struct(*cols)))))


def _emit(cols: list[Column], names: list[str], keep: list[str] | None) -> list[Column]:
    """The output columns, restricted to ``keep`` (the record key always stays)."""
    if keep is None:
        return cols
    wanted = set(keep) | set(RECORD_KEY)
    return [c for c, n in zip(cols, names) if n in wanted]


def parse_activity(
    records: DataFrame, geo: bool = False, dedupe: bool = False, columns: list[str] | None = None
) -> Parsed:
    """Parse ``uid,aid,time,eventType,province`` (or ``...,lng,lat`` when ``geo``).

    Output rows follow the enriched activity record: ``activity_name`` is
    ``''`` and ``count`` is 1; plain lines carry ``lng = lat = 0.0`` and their
    province text, geo lines carry their coordinates and a NULL province.
    ``kafka_ts`` rides along for ordering.  With ``dedupe`` each
    ``(partition, offset)`` appears once; jobs that need fewer columns project
    first and call ``distinct_records`` themselves, so the exchange is narrow.
    ``columns`` limits the valid output (and so what the scan reads) to the
    named columns plus the record key.
    """
    split = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", "kafka_ts", "value", split_fields(trim_control("value")).alias("_f")
    )
    f = F.col("_f")
    if geo:
        coords = [decimal_field(_field(f, 4)).alias("lng"), decimal_field(_field(f, 5)).alias("lat")]
        province = F.lit(None).cast("string")
        need = 6
    else:
        coords = [F.lit(0.0).alias("lng"), F.lit(0.0).alias("lat")]
        province = _field(f, 4)
        need = 5
    typed = split.select(
        "partition",
        "offset",
        "kafka_ts",
        "value",
        _field(f, 0).alias("uid"),
        _field(f, 1).alias("aid"),
        _field(f, 2).alias("time"),
        int32_field(_field(f, 3)).alias("event_type"),
        province.alias("province"),
        *coords,
        F.size(f).alias("_n"),
    )
    ok = (F.col("_n") >= need) & F.col("event_type").isNotNull() & F.col("lng").isNotNull() & F.col("lat").isNotNull()
    out = [
        F.col("partition"),
        F.col("offset"),
        F.col("kafka_ts"),
        F.col("uid"),
        F.col("aid"),
        F.lit("").alias("activity_name"),
        F.col("time"),
        F.col("event_type"),
        F.col("province"),
        F.col("lng").cast("double").alias("lng"),
        F.col("lat").cast("double").alias("lat"),
        F.lit(1).alias("count"),
    ]
    names = ["partition", "offset", "kafka_ts", "uid", "aid", "activity_name", "time", "event_type", "province", "lng", "lat", "count"]
    valid = _rows_where(typed, ok, _emit(out, names, columns))
    rejected = _rows_where(typed, ~ok, [F.col(c) for c in ("partition", "offset", "kafka_ts", "value")])
    if dedupe:
        valid, rejected = distinct_records(valid), distinct_records(rejected)
    return Parsed(valid, rejected, typed.select(*RECORD_KEY, ok.alias("ok")))


def parse_timed_values(records: DataFrame, dedupe: bool = False, columns: list[str] | None = None) -> Parsed:
    """Parse ``epoch_ms,key,value`` topic lines into event-time records.

    ``ts`` is the instant ``ts_ms`` as a timestamp; times written in seconds
    are kept as they are.  ``key`` is the second field unchanged.  ``columns``
    limits the valid output as in ``parse_activity``.
    """
    split = records.where(F.col("line").isNotNull()).select(
        "partition", "offset", "arrival_ts", "line", split_fields(trim_control("line")).alias("_f")
    )
    f = F.col("_f")
    typed = split.select(
        "partition",
        "offset",
        "arrival_ts",
        "line",
        int64_field(_field(f, 0)).alias("ts_ms"),
        _field(f, 1).alias("key"),
        int32_field(_field(f, 2)).alias("value"),
        F.size(f).alias("_n"),
    )
    ok = (F.col("_n") >= 3) & F.col("ts_ms").isNotNull() & F.col("value").isNotNull()
    ts_ms = F.col("ts_ms")
    out = [
        F.col("partition"),
        F.col("offset"),
        F.col("arrival_ts"),
        ts_ms,
        F.when(ts_ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ts_ms)).alias("ts"),
        F.col("key"),
        F.col("value"),
    ]
    names = ["partition", "offset", "arrival_ts", "ts_ms", "ts", "key", "value"]
    valid = _rows_where(typed, ok, _emit(out, names, columns))
    rejected = _rows_where(typed, ~ok, [F.col(c) for c in ("partition", "offset", "arrival_ts", "line")])
    if dedupe:
        valid, rejected = distinct_records(valid), distinct_records(rejected)
    return Parsed(valid, rejected, typed.select(*RECORD_KEY, ok.alias("ok")))


def parse_key_values(lines: DataFrame) -> Parsed:
    """Parse ``key,value`` feed lines without trimming (``'k, 3'`` is ``(k, 3)``)."""
    split = lines.select("seq", "arrival_ts", "line", split_fields("line").alias("_f"))
    f = F.col("_f")
    typed = split.select(
        "seq",
        "arrival_ts",
        "line",
        _field(f, 0).alias("key"),
        int32_field(_field(f, 1)).alias("value"),
        F.size(f).alias("_n"),
    )
    ok = (F.col("_n") >= 2) & F.col("value").isNotNull()
    valid = _rows_where(typed, ok, [F.col(c) for c in ("seq", "arrival_ts", "key", "value")])
    rejected = _rows_where(typed, ~ok, [F.col(c) for c in ("seq", "arrival_ts", "line")])
    return Parsed(valid, rejected)


def parse_numbers(lines: DataFrame) -> Parsed:
    """Parse one padded 32-bit integer per line."""
    typed = lines.select("seq", "arrival_ts", "line", int32_field("line").alias("value"))
    ok = F.col("value").isNotNull()
    valid = _rows_where(typed, ok, [F.col(c) for c in ("seq", "arrival_ts", "value")])
    rejected = _rows_where(typed, ~ok, [F.col(c) for c in ("seq", "arrival_ts", "line")])
    return Parsed(valid, rejected)


def quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected lines, with their record coordinates, to a Parquet folder."""
    rejected.write.mode(mode).parquet(path)


__all__ = [
    "ACTIVITY_COLUMNS",
    "Parsed",
    "RECORD_KEY",
    "parse_activity",
    "parse_key_values",
    "parse_numbers",
    "parse_timed_values",
    "quarantine",
]
