"""Typed records from the landed tables, shared by the jobs.

Topic records are projected to the columns a job needs, plus the record key,
before copies are dropped, so the dedupe exchange carries only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.ingest import (
    Parsed,
    parse_activity,
    parse_key_values,
    parse_numbers,
    parse_timed_values,
)
from eventide.session import read_table
from eventide.sources.topic import distinct_records


def _keep(cols: tuple[str, ...]) -> list[str] | None:
    return list(cols) if cols else None


def geo_activity(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    """Geo activity topic records, parsed; each (partition, offset) once.

    With ``cols`` only those columns (and the record key) are parsed, kept
    and shuffled.
    """
    return distinct_records(geo_activity_parsed(spark, tables, _keep(cols)).valid)


def geo_activity_parsed(spark: SparkSession, tables: str, columns: list[str] | None = None) -> Parsed:
    """Geo activity lines parsed, copies not yet dropped."""
    return parse_activity(read_table(spark, tables, "geo_activity_lines"), geo=True, columns=columns)


def activity(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    """Activity topic records with province text, parsed; each record once."""
    raw = read_table(spark, tables, "activity_lines")
    return distinct_records(parse_activity(raw, columns=_keep(cols)).valid)


def timed_values(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    """``epoch_ms,key,value`` topic records, parsed; each record once."""
    raw = read_table(spark, tables, "timed_lines")
    return distinct_records(parse_timed_values(raw, columns=_keep(cols)).valid)


def key_values(spark: SparkSession, tables: str) -> Parsed:
    """``key,value`` feed lines, parsed."""
    return parse_key_values(read_table(spark, tables, "pair_lines"))


def numbers(spark: SparkSession, tables: str) -> Parsed:
    """One-integer feed lines, parsed."""
    return parse_numbers(read_table(spark, tables, "number_lines"))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)
