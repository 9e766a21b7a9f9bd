"""Streaming jobs over watched folders of landed files.

Every job takes the folder it watches, the folder it writes and a checkpoint
folder.  With ``available_now`` a run consumes every file present and stops;
the next run resumes from the checkpoint, so files are neither repeated nor
skipped.  Order-sensitive jobs assume files land in arrival order (the file
source takes them by modification time).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.render import tuple_line
from eventide.functions.text import split_tokens
from eventide.operators import enrich
from eventide.operators.ingest import ACTIVITY_COLUMNS, parse_activity, parse_key_values, parse_numbers, parse_timed_values
from eventide.sinks.tables import LoggedTable
from eventide.sources.files import stream_lines
from eventide.streaming import stateful
from eventide.streaming.batches import COARSE_KEY, FeedCountWindows, LateDropWindows, LiveTotals, each_count, live_activity_counts
from eventide.streaming.offsets import each_record_once
from eventide.streaming.sessions import EventSessions

TOPIC_SCHEMA = "offset bigint, partition int, kafka_ts timestamp, value string"
TIMED_SCHEMA = "offset bigint, partition int, arrival_ts timestamp, line string"
FEED_SCHEMA = "seq bigint, arrival_ts timestamp, line string"


def _landed(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


def copy_text_stream(spark: SparkSession, src: str, out: str, checkpoint: str, max_bytes: int = 1 << 30) -> None:
    """Copy a folder of ``source=<name>`` text files, line by line, into Parquet rows ``source, line``.

    Batches are limited by size: each has a fixed cost, which many small files would otherwise pay one by one.
    """
    lines = stream_lines(spark, src, {"source": "string"}, max_bytes_per_trigger=max_bytes)
    q = (
        lines.select("source", "line")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    _finish(q)


def follow_lines(spark: SparkSession, src: str, out: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Consume every line file now present in a watched folder into Parquet ``line`` rows."""
    q = (
        stream_lines(spark, src, None, max_files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    _finish(q)


def rolling_word_counts(
    spark: SparkSession,
    src: str,
    out: str,
    state: str,
    checkpoint: str,
    prefix: str | None = None,
    max_files: int | None = 1,
) -> None:
    """Rolling counts of space-separated words from a folder of text files.

    Each word occurrence emits ``(word, count so far)``.  Each batch is written
    once as Parquet rows and as ``(word,count)`` lines, in folders named after
    the batch id.
    """
    words = stream_lines(spark, src, None, max_files).select(F.explode(split_tokens("line", " ")).alias("word"))
    if prefix is not None:
        words = words.where(F.col("word").startswith(prefix))
    totals = LiveTotals(spark, f"{state}/words", ["word"])

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = each_count(totals.add(batch, batch_id), ["word"])
        counts.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        counts.select(tuple_line("word", "count").alias("line")).write.mode("overwrite").text(
            f"{out}/lines/batch={batch_id}"
        )

    q = words.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _finish(q)


def running_max_lines(spark: SparkSession, src: str, out: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Running maximum per key of ``key,value`` feed files, one row per valid line."""
    kv = parse_key_values(_landed(spark, src, FEED_SCHEMA, max_files)).valid
    q = (
        stateful.running_max_stream(kv)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    _finish(q)


def count_window_lines(spark: SparkSession, src: str, out: str, checkpoint: str, size: int = 5, max_files: int | None = 1) -> None:
    """Count windows of ``size`` per key over ``key,value`` feed files."""
    kv = parse_key_values(_landed(spark, src, FEED_SCHEMA, max_files)).valid
    q = (
        stateful.count_windows_stream(kv, size)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )
    _finish(q)


def consume_topic(
    spark: SparkSession,
    records: DataFrame,
    handle: Callable[[DataFrame, int], None],
    state: str,
    checkpoint: str,
) -> None:
    """Pass every topic record that is there now to ``handle``, each (partition, offset) once.

    ``records`` is a stream from ``landed_topic_stream`` or a message broker.  The first run starts at the earliest
    record; the next one goes on where the last one stopped.  Records may land in any order and more than once.
    """
    once = each_record_once(spark, handle, f"{state}/offsets")
    q = records.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _finish(q)


def landed_topic_stream(spark: SparkSession, src: str, max_files: int | None = None, schema: str = TOPIC_SCHEMA) -> DataFrame:
    """A watched folder of landed topic records."""
    return _landed(spark, src, schema, max_files)


def topic_table(spark: SparkSession, records: DataFrame, out: str, state: str, checkpoint: str) -> None:
    """Copy a topic's records into a table, one folder per batch (rewritten on replay), without tombstones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("value").isNotNull()).select("partition", "offset", "kafka_ts", "value")
        kept.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    consume_topic(spark, records, write, state, checkpoint)


def live_totals(
    spark: SparkSession, src: str, table: LoggedTable, state: str, checkpoint: str, max_files: int | None = 1
) -> None:
    """Totals per (aid, event_type), kept current in ``table`` as geo activity records arrive.

    Each batch upserts the totals of the keys in it, as the table version named after the batch.
    """
    totals = LiveTotals(spark, f"{state}/totals", COARSE_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(totals.add(parse_activity(batch, geo=True).valid, batch_id), version=batch_id + 1)

    consume_topic(spark, landed_topic_stream(spark, src, max_files), write, state, checkpoint)


def event_windows_dropping_late(
    spark: SparkSession, src: str, out: str, state: str, checkpoint: str, delay_ms: int = 0, max_files: int | None = 1
) -> LateDropWindows:
    """5-second event-time windows over landed timed files, late records dropped.

    Returns the batch function, whose ``flush()`` emits the windows left open
    when the input has ended.
    """
    fn = LateDropWindows(spark, state, out, 5000, delay_ms)
    records = landed_topic_stream(spark, src, max_files, TIMED_SCHEMA)
    consume_topic(spark, records, lambda batch, i: fn(parse_timed_values(batch).valid, i), state, checkpoint)
    return fn


def event_sessions(
    spark: SparkSession, src: str, out: str, state: str, checkpoint: str, delay_ms: int = 0, max_files: int | None = 1
) -> EventSessions:
    """Event-time sessions (gap of 5 seconds) over landed timed files; late records join sessions that are still open.

    Returns the batch function, whose ``flush()`` writes the sessions left open when the input has ended.
    """
    fn = EventSessions(spark, state, out, 5000, delay_ms)
    records = landed_topic_stream(spark, src, max_files, TIMED_SCHEMA)
    consume_topic(spark, records, lambda batch, i: fn(parse_timed_values(batch).valid, i), state, checkpoint)
    return fn


def feed_count_windows(
    spark: SparkSession, src: str, out: str, state: str, checkpoint: str, size: int = 5, max_files: int | None = 1
) -> None:
    """Count windows over all numbers of a feed, whose files land in order of ``seq``."""
    fn = FeedCountWindows(spark, state, out, size)
    numbers = parse_numbers(_landed(spark, src, FEED_SCHEMA, max_files)).valid
    q = numbers.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _finish(q)


def live_counts_two_stores(
    spark: SparkSession,
    src: str,
    boxes: DataFrame,
    table: LoggedTable,
    write_hash,
    state: str,
    checkpoint: str,
    max_files: int | None = 1,
) -> None:
    """One read of landed geo lines feeding the count table and the province hash.

    Records get their province from the boxes ('' on a miss) through a join on grid cells.
    """
    count = live_activity_counts(spark, state, table, write_hash)

    def write(batch: DataFrame, batch_id: int) -> None:
        recs = parse_activity(batch, geo=True, columns=["aid", "event_type", "lng", "lat"]).valid
        count(enrich.locate(recs, boxes, default="").select("aid", "event_type", "province"), batch_id)

    consume_topic(spark, landed_topic_stream(spark, src, max_files), write, state, checkpoint)


def enriched_activity(
    spark: SparkSession,
    src: str,
    out: str,
    quarantine: str,
    state: str,
    checkpoint: str,
    dim: DataFrame | None = None,
    boxes: DataFrame | None = None,
    max_files: int | None = None,
) -> None:
    """Landed activity lines to enriched records, with rejected lines quarantined.

    With ``dim`` the lines are ``uid,aid,time,eventType,province`` records named
    by the newest dimension row of their aid; with ``boxes`` they are geo lines
    given the province of their point ('' on a miss).  Copies of a record are
    dropped.  Each micro-batch is written once to
    ``out/batch=<id>`` and ``quarantine/batch=<id>`` (rewritten on replay), and
    the dimension is read again for every batch, so renamed activities show up
    without a restart.
    """
    geo = boxes is not None
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_activity(batch, geo=geo)
        recs = parsed.valid.select(*ACTIVITY_COLUMNS)
        if geo:
            recs = enrich.locate(recs, boxes, default="")
        elif dim is not None:
            recs = enrich.lookup(recs, dim, "aid", "aid", "name", "activity_name", order="id", default="")
        recs.select(*ACTIVITY_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        parsed.rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    consume_topic(spark, landed_topic_stream(spark, src, max_files), write, state, checkpoint)


def processing_sessions(
    spark: SparkSession, src: str, out: str, checkpoint: str, gap_ms: int = 5000, trigger: str = "1 second"
) -> StreamingQuery:
    """Start per-key sessions over ``key,value`` feed files on the wall clock.

    Arrival is stamped with the batch's processing time; a key's session is
    emitted once it has been silent for ``gap_ms``.  Returns the running query.
    """
    raw = spark.readStream.schema(FEED_SCHEMA).parquet(src).withColumn("arrival_ts", F.current_timestamp())
    kv = parse_key_values(raw).valid
    return (
        stateful.processing_sessions_stream(kv, gap_ms)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(processingTime=trigger)
        .start(out)
    )
