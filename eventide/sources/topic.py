"""Message-topic records: a live Kafka stream or a landed copy of one.

Both give the same columns, ``partition int, offset bigint, kafka_ts
timestamp, value string``, so every parser downstream serves either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["partition", "offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """Each landed record once.

    An at-least-once consumer lands some blocks twice, and the copies agree
    on every column, so a whole-row ``distinct`` keeps exactly one; the
    projection must keep the record key (``partition, offset``) so that two
    different records never merge.  ``distinct`` is a hash aggregate combined
    map-side, and the record key is near-unique, so no key is hot.  Project to
    the needed columns first so the exchange carries only those.
    """
    missing = [k for k in RECORD_KEY if k not in df.columns]
    if missing:
        raise ValueError(f"the record key {missing} must be kept to drop copies")
    return df.distinct()


def topic_records(landed: DataFrame, value_col: str = "value") -> DataFrame:
    """Each landed topic record once, tombstones (NULL values) skipped."""
    return distinct_records(landed.where(F.col(value_col).isNotNull()))


def kafka_records(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    group: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """A topic as a stream of text records with the landed-table columns.

    Starts at the earliest offset when the query has no checkpoint and resumes
    from its checkpoint afterwards; ``group`` becomes the consumer group id
    prefix.  Each (partition, offset) is read once per checkpointed query.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if group:
        reader = reader.option("groupIdPrefix", group)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return decode_kafka(reader.load())


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows to ``partition, offset, kafka_ts, value`` (UTF-8 text)."""
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )
