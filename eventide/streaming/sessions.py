"""Event-time sessions over a stream, where late records still join open sessions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import lateness
from eventide.operators.windows import US_PER_SECOND
from eventide.streaming.batches import SEEN_STATE, BatchState

SESSIONS = "key string, first bigint, last bigint, total bigint"


def _put_together(rows: Iterable[tuple], gap: int) -> Iterator[tuple]:
    """Sessions ``(key, first, last, total)`` of rows ``(key, island, watermark, first, last, total)`` in arrival order."""
    place, sessions = None, []
    for key, island, watermark, first, last, total in rows:
        if (key, island) != place:
            yield from ((place[0], *s) for s in sessions)
            place, sessions = (key, island), []
        closed = [s for s in sessions if s[1] + gap - 1 <= watermark]
        yield from ((key, *s) for s in closed)
        sessions = [s for s in sessions if s not in closed]
        near = [s for s in sessions if first - gap <= s[1] and last + gap >= s[0]]
        if near or last + gap - 1 > watermark:
            joined = [*near, (first, last, total)]
            sessions = [s for s in sessions if s not in near]
            sessions.append((min(s[0] for s in joined), max(s[1] for s in joined), sum(s[2] for s in joined)))
    yield from ((place[0], *s) for s in sessions)


class EventSessions:
    """A function for batches of timed records (``partition, offset, arrival_ts, ts_ms, key, value``).

    Records are taken in order of arrival.  The watermark before a record is the greatest ``ts_ms`` of all earlier ones
    minus ``delay_ms``.  A session whose last record lies a whole gap behind it closes for good.  A record joins all
    open sessions of its key with a record at most ``gap_ms`` away, which makes them one; without any it opens a session,
    or is dropped if that would be closed already.  Closed sessions are written once, in a folder per batch; open ones
    and the greatest ``ts_ms`` are kept for the next batch.  ``flush()`` writes the open ones when the input has ended.

    A key's records are cut where more than a gap of event time holds none, so a frequent key is spread over many tasks
    unless it never pauses.  Each part is read through in order of arrival, and only its open sessions are held.
    """

    def __init__(self, spark: SparkSession, state: str, out: str, gap_ms: int = 5000, delay_ms: int = 0, bucket_us: int = US_PER_SECOND):
        self.spark, self.out, self.gap, self.delay, self.bucket_us = spark, out.rstrip("/"), gap_ms, delay_ms, bucket_us
        self.sessions = BatchState(spark, f"{state}/sessions", SESSIONS)
        self.seen = BatchState(spark, f"{state}/seen", SEEN_STATE)
        self.sessions.start()
        self.seen.start()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.seen.before(batch_id).first()
        before = before["seen"] if before else None
        order = ("arrival_ts", "partition", "offset")
        seen = F.greatest(F.col("_seen"), F.lit(before).cast("bigint"))
        marked = lateness.seen_before(batch, order, "ts_ms", self.bucket_us).select(
            "key", (seen - self.delay).alias("watermark"), F.col("ts_ms").alias("first"), F.col("ts_ms").alias("last"),
            F.col("value").cast("bigint").alias("total"), F.struct(*order).alias("at"),
        )
        # Sessions from earlier batches come first. Missing watermarks lie below all others.
        rows = marked.unionByName(self.sessions.before(batch_id), allowMissingColumns=True)
        parts = self._islands(rows.withColumn("watermark", F.coalesce("watermark", F.lit(-(2**63)))))
        columns = ["key", "island", "watermark", "first", "last", "total"]
        gap = self.gap

        def read_through(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = (row for frame in frames for row in zip(*[frame[c].tolist() for c in columns], strict=True))
            for found in batched(_put_together(rows, gap), 10_000):
                yield pd.DataFrame(found, columns=["key", "first", "last", "total"])

        placed = parts.repartition("key", "island").sortWithinPartitions("key", "island", F.asc_nulls_first("at"))
        sessions = placed.select(*columns).mapInPandas(read_through, SESSIONS)
        latest = F.greatest(batch.agg(F.max("ts_ms")).scalar(), F.lit(before).cast("bigint"))
        sessions = sessions.withColumn("closed", F.coalesce(F.col("last") + gap - 1 <= latest - self.delay, F.lit(False))).persist()
        try:
            self._write(sessions.where("closed"), f"batch={batch_id}")
            self.sessions.save(sessions.where("NOT closed").drop("closed"), batch_id)
            self.seen.save(self.spark.range(1).select(latest.alias("seen")), batch_id)
        finally:
            sessions.unpersist()

    def flush(self) -> None:
        """Write every session still open (the input has ended)."""
        self._write(self.sessions.latest(), "batch=final")

    def _islands(self, rows: DataFrame) -> DataFrame:
        """Add ``island``: rows of a key in different ones are more than a gap apart."""
        width = self.gap + 1
        slot = F.floor(F.col("first") / width).cast("bigint")
        slots = rows.select("key", F.explode(F.sequence(slot, F.floor(F.col("last") / width).cast("bigint"))).alias("slot")).distinct()
        by_time = Window.partitionBy("key").orderBy("slot")
        apart = F.coalesce(F.col("slot") - F.lag("slot").over(by_time) > 1, F.lit(True)).cast("int")
        numbered = slots.withColumn("_apart", apart).withColumn("island", F.sum("_apart").over(by_time)).drop("_apart")
        return rows.withColumn("slot", slot).join(numbered, ["key", "slot"]).drop("slot")

    def _write(self, sessions: DataFrame, name: str) -> None:
        sessions.select(
            "key",
            lateness.ms_timestamp(F.col("first")).alias("session_start"),
            lateness.ms_timestamp(F.col("last") + self.gap).alias("session_end"),
            "total",
        ).write.mode("overwrite").parquet(f"{self.out}/{name}")
