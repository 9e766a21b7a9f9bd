"""Streams equal their batch forms across batch cuts, restarts and replays."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.operators.keyed import running_max
from eventide.operators.prefix import seq_bucket
from eventide.operators.ingest import parse_key_values
from eventide.plans import streams
from eventide.session import read_table, scratch_path
from eventide.streaming.sessions import EventSessions
from tests.support import collect_set

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def pair_lines(spark, n=120):
    # made-up key,value feed with dirt and a hot key
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{i % 7}"
        line = f"{key},{(i * 37) % 19 - 4}" if i % 10 else "bad line"
        rows.append((i, T0 + timedelta(seconds=i), line))
    return spark.createDataFrame(rows, "seq bigint, arrival_ts timestamp, line string")


def land(df, root, cuts, i):
    lo, hi = cuts[i], cuts[i + 1]
    df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).write.parquet(f"{root}/c{i:04d}")


def test_running_max_and_count_windows_survive_restarts(spark):
    lines = pair_lines(spark)
    base = scratch_path(spark, "stream-test")
    cuts = [0, 7, 50, 51, 120]
    for i in range(len(cuts) - 1):
        land(lines, f"{base}/src", cuts, i)
        streams.running_max_lines(spark, f"{base}/src/c*/part-*", f"{base}/max", f"{base}/ck1", None)
        streams.count_window_lines(spark, f"{base}/src/c*/part-*", f"{base}/cw", f"{base}/ck2", 5, None)
    kv = parse_key_values(lines).valid
    expected_max = running_max(kv, ["key"], ["seq"], "value", seq_bucket("seq", 16)).select("seq", "key", "running_max")
    assert collect_set(spark.read.parquet(f"{base}/max").select("seq", "key", "running_max")) == collect_set(expected_max)
    expected_cw = windows.count_windows(kv, ["key"], ["seq"], "value", 5, seq_bucket("seq", 16))
    assert collect_set(spark.read.parquet(f"{base}/cw").select("key", "window_index", "total")) == collect_set(expected_cw)


def test_rolling_word_counts_survive_restarts(spark):
    base = scratch_path(spark, "words-test")
    texts = [["a b a", "", "hb ha"], ["a a  b", "h"], ["Hb hb,"]]
    for i, chunk in enumerate(texts):
        spark.createDataFrame([(t,) for t in chunk], "value string").coalesce(1).write.text(f"{base}/src/c{i:04d}")
        streams.rolling_word_counts(spark, f"{base}/src/c*/part-*", f"{base}/out", f"{base}/state", f"{base}/ck", None, None)
    got = Counter(tuple(r) for r in spark.read.parquet(f"{base}/out/rows").select("word", "count").collect())
    words = [w for chunk in texts for t in chunk for w in (t.rstrip(" ").split(" ") if t.rstrip(" ") or t == "" else [])]
    expected = Counter()
    seen = Counter()
    for w in words:
        seen[w] += 1
        expected[(w, seen[w])] += 1
    assert got == expected


def timed(spark, trace):
    rows = [(i, 0, T0 + timedelta(seconds=i), ms, f"k{ms % 2}", 1) for i, ms in enumerate(trace)]
    return spark.createDataFrame(rows, "offset bigint, partition int, arrival_ts timestamp, ts_ms bigint, key string, value int")


def test_native_windowed_totals_emit_closed_windows_once(spark):
    from eventide.streaming.windows import windowed_totals_stream

    lines = pair_lines(spark, 90)
    base = scratch_path(spark, "native-windows")
    for i, (lo, hi) in enumerate([(0, 30), (30, 60), (60, 90)]):
        lines.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(f"{base}/src/c{i:04d}")
    raw = spark.readStream.schema("seq bigint, arrival_ts timestamp, line string").option("maxFilesPerTrigger", "1").parquet(f"{base}/src/c*/part-*")
    totals = windowed_totals_stream(parse_key_values(raw).valid, ["key"], "arrival_ts", "10 seconds")
    q = totals.writeStream.format("parquet").option("checkpointLocation", f"{base}/ck").outputMode("append").trigger(availableNow=True).start(f"{base}/out")
    q.awaitTermination()
    got = collect_set(spark.read.parquet(f"{base}/out"))
    batch = collect_set(windows.time_windows(parse_key_values(lines).valid, ["key"], "arrival_ts", "10 seconds", None, "value"))
    # rows arrive in time order, so nothing is late: every emitted window is final
    assert got and all(got[row] == batch[row] for row in got)


def test_running_sum_stream_and_unkeyed_count_windows(spark):
    from eventide.streaming import stateful

    lines = pair_lines(spark)
    base = scratch_path(spark, "running-stream")
    # one file per chunk, landed in seq order: the stream's input arrives in order
    for i, (lo, hi) in enumerate([(0, 40), (40, 120)]):
        lines.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(f"{base}/src/c{i:04d}")
    raw = spark.readStream.schema("seq bigint, arrival_ts timestamp, line string").option("maxFilesPerTrigger", "1").parquet(f"{base}/src/c*/part-*")
    kv = parse_key_values(raw).valid
    q1 = stateful.running_stream(kv, kind="sum", out="running_total", out_type="bigint").writeStream.format("parquet").option("checkpointLocation", f"{base}/ck1").trigger(availableNow=True).start(f"{base}/sum")
    q2 = stateful.count_windows_stream(kv, 5, None).writeStream.format("parquet").option("checkpointLocation", f"{base}/ck2").trigger(availableNow=True).start(f"{base}/cw")
    q1.awaitTermination()
    q2.awaitTermination()
    batch_kv = parse_key_values(lines).valid
    from eventide.operators.keyed import running_sum

    expected = running_sum(batch_kv, ["key"], ["seq"], "value", seq_bucket("seq", 8)).select("seq", "key", "running_total")
    assert collect_set(spark.read.parquet(f"{base}/sum").select("seq", "key", "running_total")) == collect_set(expected)
    expected_cw = windows.count_windows(batch_kv, [], ["seq"], "value", 5, seq_bucket("seq", 8))
    assert collect_set(spark.read.parquet(f"{base}/cw")) == collect_set(expected_cw)


def test_topic_table_resumes_and_balances(spark, sf001):
    landed = read_table(spark, sf001, "geo_activity_lines")
    base = scratch_path(spark, "topic-test")
    for i, rest in enumerate([2, 0, 1, 2]):
        landed.where(F.pmod(F.floor(F.col("offset") / 7), F.lit(3)) == rest).write.parquet(f"{base}/src/c{i:04d}")
        records = streams.landed_topic_stream(spark, f"{base}/src/c*/part-*")
        streams.topic_table(spark, records, f"{base}/out", f"{base}/state", f"{base}/ck")
    got = spark.read.parquet(f"{base}/out").drop("batch")
    assert collect_set(got) == collect_set(landed.where("value IS NOT NULL").distinct().select(*got.columns))


def plain_sessions(log, gap, delay):
    """Sessions of records ``(ts_ms, key, value)``, one record after another."""
    still_open, closed, seen = [], [], None
    for ms, key, value in log:
        mark = None if seen is None else seen - delay
        if mark is not None:
            closed += [s for s in still_open if s[2] + gap - 1 <= mark]
            still_open = [s for s in still_open if s[2] + gap - 1 > mark]
        near = [s for s in still_open if s[0] == key and s[1] - gap <= ms <= s[2] + gap]
        if near or mark is None or ms + gap - 1 > mark:
            parts = [*near, (key, ms, ms, value)]
            still_open = [s for s in still_open if s not in near]
            still_open.append((key, min(s[1] for s in parts), max(s[2] for s in parts), sum(s[3] for s in parts)))
        seen = ms if seen is None else max(seen, ms)
    return Counter((key, first, last + gap, total) for key, first, last, total in closed + still_open)


@pytest.mark.parametrize("delay", [0, 4_000, 10**9])
def test_event_sessions_are_joined_by_late_records_in_any_batches(spark, delay):
    rng = random.Random(delay)
    # Made-up records: mostly rising times with pauses, some late by seconds or minutes.
    log = [(1_000_000 + 900 * i + 9_000 * (i // 25) - rng.choice([0, 0, 1_500, 6_000, 90_000]), rng.choice("aab"), i) for i in range(200)]
    rows = [(i, 0, T0 + timedelta(seconds=i // 3), *record) for i, record in enumerate(log)]
    df = spark.createDataFrame(rows, "offset bigint, partition int, arrival_ts timestamp, ts_ms bigint, key string, value int")
    base = scratch_path(spark, "sessions-test")
    for i, (start, stop) in enumerate([(0, 71), (71, 71), (71, 74), (74, 200)]):
        fn = EventSessions(spark, f"{base}/state", f"{base}/out", 5_000, delay, bucket_us=7_000_000)
        for _ in range(1 + i % 2):
            fn(df.where(F.col("offset").between(start, stop - 1)), i)
    fn.flush()
    found = spark.read.parquet(f"{base}/out").select("key", F.unix_millis("session_start"), F.unix_millis("session_end"), "total")
    assert collect_set(found) == plain_sessions(log, 5_000, delay)
    if delay > 10**8:
        whole = windows.sessions(df.withColumn("ts", F.timestamp_millis("ts_ms")), ["key"], "ts", 5_000_000)
        assert collect_set(found) == collect_set(whole.select("key", F.unix_millis("session_start"), F.unix_millis("session_end"), "total"))


def test_small_text_files_are_copied_in_few_batches(spark):
    base = scratch_path(spark, "text-copy")
    lines = spark.range(60).select(F.format_string("feed/%d.txt", F.col("id") % 12).alias("source"), F.col("id").cast("string").alias("value"))
    lines.repartition("source").write.partitionBy("source").text(f"{base}/src")
    streams.copy_text_stream(spark, f"{base}/src", f"{base}/out", f"{base}/ckpt")
    copied = spark.read.parquet(f"{base}/out").select("source", "line")
    assert Counter(map(tuple, copied.collect())) == Counter(map(tuple, lines.collect()))
    assert spark.read.text(f"{base}/ckpt/commits").select(F.input_file_name()).distinct().count() == 1
