"""Ingestion jobs: landed topics and feeds to typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.json import province_from_response
from eventide.operators.ingest import ACTIVITY_COLUMNS, Parsed, parse_activity, parse_timed_values, quarantine
from eventide.plans import inputs
from eventide.session import scratch_path
from eventide.sources.topic import distinct_records, topic_records


def landed_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The geo activity topic as text records, each (partition, offset) once, tombstones skipped."""
    raw = inputs.table(spark, tables, "geo_activity_lines")
    return topic_records(raw).select("partition", "offset", "kafka_ts", "value")


def _set_aside(spark: SparkSession, parsed: Parsed, path: str | None) -> DataFrame:
    """Write rejected lines to `path` (by default a new folder in the shared one), each topic record once.

    Returns the valid records. Together they are all lines that are not NULL.
    """
    topic = "partition" in parsed.valid.columns
    valid, rejected = (distinct_records(t) if topic else t for t in (parsed.valid, parsed.rejected))
    quarantine(rejected, path or scratch_path(spark, "rejected"))
    return valid


def activity_records(spark: SparkSession, tables: str, rejected: str | None = None) -> DataFrame:
    """Activity lines as typed activity records (province text, no coordinates); malformed ones go to quarantine."""
    parsed = parse_activity(inputs.table(spark, tables, "activity_lines"))
    return _set_aside(spark, parsed._replace(valid=parsed.valid.select(*ACTIVITY_COLUMNS)), rejected)


def geo_activity_records(spark: SparkSession, tables: str, rejected: str | None = None) -> DataFrame:
    """Geo activity lines as typed activity records with coordinates; malformed ones go to quarantine."""
    parsed = inputs.geo_activity_parsed(spark, tables)
    return _set_aside(spark, parsed._replace(valid=parsed.valid.select(*ACTIVITY_COLUMNS)), rejected)


def rejected_geo_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine of the geo activity topic: each malformed record once,
    with its coordinates in the topic and its text unchanged."""
    rejected = inputs.geo_activity_parsed(spark, tables).rejected
    return distinct_records(rejected).select("partition", "offset", "kafka_ts", "value")


def rejected_activity_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine of the activity topic: each malformed record once, its text unchanged."""
    rejected = parse_activity(inputs.table(spark, tables, "activity_lines")).rejected
    return distinct_records(rejected).select("partition", "offset", "kafka_ts", "value")


def rejected_value_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One quarantine for the timed, key-value and number feeds: each malformed line once, with feed and position."""
    timed = distinct_records(parse_timed_values(inputs.table(spark, tables, "timed_lines")).rejected)
    out = timed.select(
        F.lit("timed_lines").alias("feed"), "partition", F.col("offset").alias("position"), "arrival_ts", "line"
    )
    feeds = {"pair_lines": inputs.key_values(spark, tables), "number_lines": inputs.numbers(spark, tables)}
    for feed, parsed in feeds.items():
        none = F.lit(None).cast("int").alias("partition")
        lines = parsed.rejected.select(F.lit(feed).alias("feed"), none, F.col("seq").alias("position"), "arrival_ts", "line")
        out = out.unionByName(lines)
    return out


def timed_records(spark: SparkSession, tables: str, rejected: str | None = None) -> DataFrame:
    """``epoch_ms,key,value`` lines as event-time records; malformed ones go to quarantine."""
    return _set_aside(spark, parse_timed_values(inputs.table(spark, tables, "timed_lines")), rejected)


def key_value_records(spark: SparkSession, tables: str, rejected: str | None = None) -> DataFrame:
    """``key,value`` lines as keyed integers; malformed ones go to quarantine."""
    return _set_aside(spark, inputs.key_values(spark, tables), rejected)


def number_records(spark: SparkSession, tables: str, rejected: str | None = None) -> DataFrame:
    """One-integer lines as integers; malformed ones go to quarantine."""
    return _set_aside(spark, inputs.numbers(spark, tables), rejected)


def response_provinces(spark: SparkSession, tables: str) -> DataFrame:
    """The province read from each logged reverse-geocoder response."""
    r = inputs.table(spark, tables, "geo_responses")
    return r.select("request_id", province_from_response("status", "body").alias("province"))


def doubled_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid number doubled (64-bit) and paired with one."""
    n = inputs.numbers(spark, tables).valid
    return n.select(
        "seq", "value", (F.col("value").cast("bigint") * 2).alias("doubled"), F.lit(1).alias("one")
    )


def even_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Valid numbers divisible by two (negatives and zero included)."""
    n = inputs.numbers(spark, tables).valid
    return n.where(F.col("value") % 2 == 0).select("seq", "value")
