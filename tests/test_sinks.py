"""Sinks: exact round trips, idempotent upserts and hash entries."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F
from tests.support import collect_set

ODD_TEXT = ["a,b", 'say "hi"', "  padded  ", "", "tab\there", "crlf\r", "北京", "🙂", "x" * 5000]


def store_rows(spark):
    return spark.createDataFrame(
        [("A1", 1, 5, "2026-03-01 00:00:00"), ("A2", 1, 7, "2026-03-01 00:00:00"), ("zz", 3, 1, "2026-03-01 00:00:00")],
        "aid string, event_type int, count bigint, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))


UPDATES = "aid string, event_type int, count bigint"


class FileHash:
    """A stand-in hash store for the test: each set field is appended to a file."""

    def __init__(self, folder):
        self.fh = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w", encoding="utf-8")

    def hset(self, name, mapping):
        for k, v in mapping.items():
            self.fh.write(json.dumps([name, k, v]) + "\n")

    def close(self):
        self.fh.close()


def test_kafka_rows_decode_to_landed_columns(spark):
    from datetime import datetime, timezone

    from eventide.sources.topic import decode_kafka

    # made-up broker rows in the Kafka source's schema
    rows = [(b"k", "u1,A1,t,1,2,3".encode(), "acts", 2, 41, datetime(2026, 3, 2, tzinfo=timezone.utc), 0),
            (None, None, "acts", 0, 7, datetime(2026, 3, 2, tzinfo=timezone.utc), 0)]
    raw = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    got = [tuple(r) for r in decode_kafka(raw).orderBy("partition").collect()]
    assert [g[:2] + (g[3],) for g in got] == [(0, 7, None), (2, 41, "u1,A1,t,1,2,3")]
    assert decode_kafka(raw).columns == ["partition", "offset", "kafka_ts", "value"]


def test_number_range_includes_both_ends(spark):
    from eventide.sources.collection import number_range

    assert [r["id"] for r in number_range(spark, -2, 3, 2).collect()] == [-2, -1, 0, 1, 2, 3]
