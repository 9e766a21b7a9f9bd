"""Bucketed running aggregates against a brute-force pandas computation.

The inputs mix a hot key holding a third of the rows, keys with one row,
NULL values and buckets far smaller than a key, so every carry path runs.
"""

from __future__ import annotations

import operator
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import keyed, windows
from eventide.operators.prefix import running, seq_bucket


def make_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 30)}"
        value = None if rnd.random() < 0.03 else rnd.choice([rnd.randint(-50, 50), 2147483647])
        rows.append((seq * 3 + rnd.randint(0, 2), key, value))
    return rows


@pytest.fixture(scope="module")
def frame(spark):
    rows = make_rows()
    return rows, spark.createDataFrame(rows, "seq bigint, key string, value int")


def brute(rows, fn):
    pdf = pd.DataFrame(rows, columns=["seq", "key", "value"]).sort_values("seq")
    out = {}
    for key, g in pdf.groupby("key"):
        acc = None
        for seq, v in zip(g["seq"], g["value"]):
            acc = fn(acc, None if pd.isna(v) else int(v))
            out[seq] = acc
    return out


def _sum(acc, v):
    if v is None:
        return acc
    return v if acc is None else acc + v


def _max(acc, v):
    if v is None:
        return acc
    return v if acc is None else max(acc, v)


@pytest.mark.parametrize("width", [1, 5, 64, 10_000])
def test_running_sum_and_max_match_brute_force(frame, width):
    rows, df = frame
    out = running(
        df, ["key"], ["seq"], seq_bucket("seq", width),
        {"s": ("sum", F.col("value").cast("bigint")), "m": ("max", "value"), "c": ("count", "value")},
    )
    got = {r["seq"]: (r["s"], r["m"], r["c"]) for r in out.collect()}
    sums, maxes = brute(rows, _sum), brute(rows, _max)
    counts = brute(rows, lambda a, v: (a or 0) + (v is not None))
    assert got == {s: (sums[s], maxes[s], counts[s]) for s in sums}


def test_running_total_does_not_wrap_at_32_bits(spark):
    df = spark.createDataFrame([(1, "k", 2147483647), (2, "k", 1)], "seq bigint, key string, value int")
    out = keyed.running_sum(df, ["key"], ["seq"], "value", seq_bucket("seq", 1))
    assert [r["running_total"] for r in out.orderBy("seq").collect()] == [2147483647, 2147483648]


def test_exclusive_running_max(frame):
    rows, df = frame
    out = running(df, ["key"], ["seq"], seq_bucket("seq", 7), {"m": ("max", "value")}, inclusive=False)
    inclusive = brute(rows, _max)
    by_key = {}
    expected = {}
    for seq, key, _ in sorted(rows):
        expected[seq] = by_key.get(key)
        by_key[key] = inclusive[seq]
    assert {r["seq"]: r["m"] for r in out.collect()} == expected


def test_first_record_is_carried(frame):
    rows, df = frame
    out = running(df, ["key"], ["seq"], seq_bucket("seq", 4), {"f": ("first", F.struct("seq", "value"))})
    first = {}
    for seq, key, value in sorted(rows):
        first.setdefault(key, (seq, value))
    keys = {seq: key for seq, key, _ in rows}
    assert {r["seq"]: tuple(r["f"]) for r in out.collect()} == {s: first[keys[s]] for s in keys}


@pytest.mark.parametrize("fn", [np.add, operator.add])
def test_running_reduce_equals_running_sum(spark, fn):
    rows = [(s, k, v if v is not None else 0) for s, k, v in make_rows(200, seed=3)]
    df = spark.createDataFrame(rows, "seq bigint, key string, value int")
    out = keyed.running_reduce(df, ["key"], ["seq"], "value", fn, seq_bucket("seq", 9))
    assert {r["seq"]: r["reduced"] for r in out.collect()} == brute(rows, _sum)


@pytest.mark.parametrize("fn", [np.add, operator.add])
def test_running_reduce_is_exact_beyond_the_integers_of_floats(spark, fn):
    df = spark.createDataFrame([(0, "k", 2**53)] + [(i, "k", 1) for i in range(1, 12)], "seq bigint, key string, value bigint")
    out = keyed.running_reduce(df, ["key"], ["seq"], "value", fn, seq_bucket("seq", 3))
    assert {r["seq"]: r["reduced"] for r in out.collect()} == {i: 2**53 + i for i in range(12)}


def test_count_windows_match_brute_force(frame):
    rows, df = frame
    out = windows.count_windows(df.fillna(0, ["value"]), ["key"], ["seq"], "value", 5, seq_bucket("seq", 6))
    expected = {}
    pdf = pd.DataFrame(rows, columns=["seq", "key", "value"]).fillna(0).sort_values("seq")
    for key, g in pdf.groupby("key"):
        vals = [int(v) for v in g["value"]]
        for w in range(len(vals) // 5):
            expected[(key, w)] = sum(vals[w * 5:(w + 1) * 5])
    assert {(r["key"], r["window_index"]): r["total"] for r in out.collect()} == expected


@pytest.mark.parametrize("bucket_us", [1_000, 3_000_000, 10**12])
def test_sessions_match_brute_force(spark, bucket_us):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 8)}"
        rows.append((key, rnd.randint(0, 120_000) * 1000, rnd.randint(1, 9)))
    rows += [("edge", 0, 1), ("edge", 5_000_000, 1), ("edge", 10_000_001, 1)]
    df = spark.createDataFrame(rows, "key string, t bigint, value int").withColumn("ts", F.timestamp_micros("t"))
    out = windows.sessions(df, ["key"], "ts", 5_000_000, "value", bucket_us=bucket_us)
    got = sorted((r["key"], r["session_start"], r["session_end"], r["total"]) for r in out.collect())
    expected = []
    pdf = pd.DataFrame(rows, columns=["key", "t", "value"]).sort_values(["key", "t"])
    for key, g in pdf.groupby("key"):
        start = last = None
        total = 0
        for t, v in zip(g["t"], g["value"]):
            if last is not None and t - last > 5_000_000:
                expected.append((key, start, last + 5_000_000, total))
                start, total = None, 0
            start = t if start is None else start
            last, total = t, total + int(v)
        expected.append((key, start, last + 5_000_000, total))
    to_ts = lambda us: pd.Timestamp(us, unit="us").to_pydatetime()
    assert got == sorted((k, to_ts(s), to_ts(e), t) for k, s, e, t in expected)


def test_width_for_aims_at_target_rows(spark):
    from eventide.operators.prefix import width_for

    df = spark.range(0, 10_000).withColumnRenamed("id", "seq")
    assert width_for(df, F.col("seq"), target_rows=100) == 100
    assert width_for(df, F.col("seq"), target_rows=1 << 20) >= 10_000
    empty = spark.createDataFrame([], "seq bigint")
    assert width_for(empty, F.col("seq")) == 1


def test_width_for_is_not_stretched_by_outliers(spark):
    from eventide.operators.prefix import width_for

    rows = spark.range(0, 10_000).union(spark.range(10**12, 10**12 + 1)).withColumnRenamed("id", "seq")
    width = width_for(rows, F.col("seq"), target_rows=100)
    assert rows.groupBy(F.floor(F.col("seq") / width)).count().where("count > 110").count() == 0
    same = spark.range(500).select(F.lit(7).alias("seq"))
    assert width_for(same, F.col("seq"), target_rows=100) == 1


def test_key_by_places_each_key_in_one_partition_and_keeps_the_rows(spark):
    df = spark.createDataFrame(make_rows(), "seq bigint, key string, value int").repartition(7)
    placed = keyed.key_by(df, ["key"], 5)
    where = placed.select("key", F.spark_partition_id().alias("at")).distinct().collect()
    assert len(where) == len({r["key"] for r in where}) > 5
    assert len({r["at"] for r in where}) > 1
    assert sorted(r["seq"] for r in placed.collect()) == sorted(r["seq"] for r in df.collect())
