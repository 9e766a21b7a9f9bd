"""Windows, lateness and completeness on random event logs, against plain loops over the same events."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness, windows
from eventide.operators.prefix import seq_bucket

MIDNIGHT = datetime(2026, 5, 17, tzinfo=timezone.utc)
BASE = int(MIDNIGHT.timestamp()) * 1000


class Event(NamedTuple):
    partition: int
    offset: int
    arrival_ts: datetime
    ts_ms: int
    key: str
    value: int


@pytest.fixture(scope="module")
def log() -> list[Event]:
    """A made-up log in order of arrival. Some events are minutes late, some fall on the edges of windows."""
    rng = random.Random(77)
    events = []
    for i in range(240):
        ms = BASE + 700 * i + rng.choice([0, -300, -2_600, -9_000, -61_000])
        ms -= ms % 2_000 * (rng.random() < 0.3) + (rng.random() < 0.1)
        events.append(Event(rng.choice([0, 0, 4, 9]), i, MIDNIGHT + timedelta(seconds=i // 2), ms, rng.choice("ppqrs"), rng.randint(-3, 9)))
    return sorted(events, key=lambda e: (e.arrival_ts, e.partition, e.offset))


@pytest.fixture(scope="module")
def frame(spark, log):
    schema = "partition int, offset bigint, arrival_ts timestamp, ts_ms bigint, key string, value int"
    return spark.createDataFrame(log, schema).repartition(5).withColumn("ts", F.timestamp_millis("ts_ms")).cache()


def plain_totals(log: list[Event], size: int, slide: int) -> dict[tuple[str, int], int]:
    """Totals per key and window start, from every window that holds an event."""
    totals: dict[tuple[str, int], int] = defaultdict(int)
    for e in log:
        start = e.ts_ms - e.ts_ms % slide
        while start > e.ts_ms - size:
            totals[e.key, start] += e.value
            start -= slide
    return dict(totals)


def test_count_windows_are_full_groups_in_each_keys_order(spark):
    rows = [(seq, "odd" if seq % 3 else "even", seq * seq % 17 - 4) for seq in range(100, 163)]
    df = spark.createDataFrame(rows, "seq bigint, key string, value int").repartition(5)
    expected = {}
    for key in ("odd", "even"):
        own = [value for _, k, value in rows if k == key]
        expected |= {(key, i): sum(own[5 * i : 5 * i + 5]) for i in range(len(own) // 5)}
    for width in (1, 7, 1000):
        out = windows.count_windows(df, ["key"], ["seq"], "value", 5, seq_bucket("seq", width)).collect()
        assert {(r["key"], r["window_index"]): r["total"] for r in out} == expected
        assert len(out) == len(expected)


def test_sessions_with_many_rows_at_the_same_instant(spark):
    # Per key: 20 equal instants, 5 s later one more (same session), 5.000001 s later a new session of 20.
    times = [0] * 20 + [5_000_000] + [10_000_001] * 20
    df = spark.range(300).selectExpr("cast(id as string) key").crossJoin(
        spark.createDataFrame([(t,) for t in times], "us bigint").selectExpr("timestamp_micros(us) ts", "1 value")
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in ("-1", before):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            for bucket_us in (1_000_000, 7_000_000, 100_000_000):
                out = windows.sessions(df, ["key"], "ts", 5_000_000, bucket_us=bucket_us)
                assert Counter(r["total"] for r in out.collect()) == {21: 300, 20: 300}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_incomplete_count_windows_are_left_out(spark):
    numbers = [n * n - 50 for n in range(14)]
    df = spark.createDataFrame(list(enumerate(numbers, 900)), "seq bigint, value int")
    found = windows.count_windows(df, [], ["seq"], "value", 6, seq_bucket("seq", 4)).collect()
    assert {r["window_index"]: r["total"] for r in found} == {0: sum(numbers[:6]), 1: sum(numbers[6:12])}
    assert windows.count_windows(df.limit(5), [], ["seq"], "value", 6, seq_bucket("seq", 4)).count() == 0


@pytest.mark.parametrize(("size", "slide"), [(5, None), (6, 2), (10, 5)])
def test_time_windows_hold_their_events(frame, log, size, slide):
    found = windows.time_windows(frame, ["key"], "ts", f"{size} seconds", slide and f"{slide} seconds", "value").collect()
    expected = plain_totals(log, 1000 * size, 1000 * (slide or size))
    assert {(r["key"], int(r["window_start"].timestamp() * 1000)): r["total"] for r in found} == expected
    assert {r["window_end"] - r["window_start"] for r in found} == {timedelta(seconds=size)}
    together = windows.time_windows(frame, [], "ts", f"{size} seconds", slide and f"{slide} seconds", "value").collect()
    sums = Counter()
    for (_, start), total in expected.items():
        sums[start] += total
    assert {int(r["window_start"].timestamp() * 1000): r["total"] for r in together} == dict(sums)


@pytest.mark.parametrize("delay", [0, 3_500])
def test_windows_close_when_the_watermark_reaches_their_end(frame, log, delay):
    found = lateness.mark_closed(frame, ["key"], 5000, delay).collect()
    watermark = max(e.ts_ms for e in log) - delay
    expected = {(k, s): (total, s + 4999 <= watermark) for (k, s), total in plain_totals(log, 5000, 5000).items()}
    assert {(r["key"], int(r["window_start"].timestamp() * 1000)): (r["total"], r["closed"]) for r in found} == expected
    assert {r["closed"] for r in found} == {True, False}


@pytest.mark.parametrize("delay", [0, 3_500])
def test_events_are_late_once_their_window_has_closed(frame, log, delay):
    late, seen = set(), None
    for e in log:
        if seen is not None and e.ts_ms - e.ts_ms % 5000 + 4999 <= seen - delay:
            late.add(e.offset)
        seen = e.ts_ms if seen is None else max(seen, e.ts_ms)
    flagged = lateness.flag_late(frame, ("arrival_ts", "partition", "offset"), 5000, delay, bucket_us=13_000_000)
    assert {r["offset"] for r in flagged.where("late").collect()} == late
    assert 0 < len(late) < len(log)


def test_windows_are_complete_when_every_partition_has_passed_them(frame, log):
    progress = {p: max(e.ts_ms for e in log if e.partition == p) for p in (0, 4, 9)}
    slowest = min(progress, key=lambda p: (progress[p], p))
    found = lateness.window_completeness(frame, ["key"], 5000, "partition").collect()
    expected = {(k, s): (t, s + 4999 <= progress[slowest], slowest) for (k, s), t in plain_totals(log, 5000, 5000).items()}
    figures = {(r["key"], int(r["window_start"].timestamp() * 1000)): (r["total"], r["complete"], r["lagging_partition"]) for r in found}
    assert figures == expected


def test_sessions_end_after_more_than_the_gap(spark):
    # Made-up visits of one user: exactly three seconds apart, then one microsecond more.
    at = [0, 3_000_000, 6_000_000, 9_000_001, 12_000_001]
    df = spark.createDataFrame([("u", t, 10**i) for i, t in enumerate(at)], "key string, us bigint, value int")
    found = windows.sessions(df.selectExpr("key", "timestamp_micros(us) ts", "value"), ["key"], "ts", 3_000_000, bucket_us=2_000_000)
    assert sorted(r["total"] for r in found.collect()) == [111, 11_000]
