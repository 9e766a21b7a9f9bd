"""Keyed aggregates: final totals, running values and user reductions.

Two forms serve each aggregate.  *Totals* give the latest value per key
(``groupBy``).  *Running* gives one output per input row, the key's value so
far in a given order; it is computed with the bucketed prefix scan of
``eventide.operators.prefix`` so that a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.prefix import BUCKET, running


def totals(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Final aggregate per key, e.g. ``{"total": F.sum("value")}``."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def key_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Place all rows of a key in the same partition, rows unchanged."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def running_sum(df, keys, order, value, bucket, out="running_total") -> DataFrame:
    """One row per input with the key's sum so far (64-bit)."""
    v = F.col(value).cast("bigint") if isinstance(value, str) else value.cast("bigint")
    return running(df, keys, order, bucket, {out: ("sum", v)})


def running_max(df, keys, order, value, bucket, out="running_max") -> DataFrame:
    """One row per input with the key's greatest value so far."""
    return running(df, keys, order, bucket, {out: ("max", value)})


def running_count_with_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    bucket: Column,
    out: str = "count",
) -> DataFrame:
    """Running count per key; ``carried`` fields take the key's first record's values."""
    first = F.struct(*[F.col(c) for c in carried])
    base = df.withColumn("_carry_src", first).drop(*carried)
    res = running(base, keys, order, bucket, {out: ("count", F.lit(1)), "_first": ("first", "_carry_src")})
    return res.select(
        *[c for c in res.columns if c not in ("_carry_src", "_first")],
        *[F.col(f"_first.{c}").alias(c) for c in carried],
    ).withColumn(out, F.col(out).cast("bigint"))


def running_reduce(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    fn: Callable,
    bucket: Column,
    out: str = "reduced",
    out_type: str = "bigint",
) -> DataFrame:
    """Running fold of a user function, seeded by each key's first value.

    ``fn(a, b)`` must be associative (addition, max, string concatenation...).
    Each ``(key, bucket)`` is folded in Python with Arrow batches, each key's
    bucket results are folded into carries, and ``fn(carry, local)`` finishes
    every row.  A NumPy ufunc folds with ``ufunc.accumulate``; other functions
    element by element.  Groups are bounded by the bucket, never a whole key.
    """
    keys, order = list(keys), list(order)
    d = df.select(*keys, *order, value, bucket.alias(BUCKET))
    arrow_type = T.DataType.fromDDL(out_type)
    in_fields = [f for f in d.schema.fields]
    local_schema = T.StructType(in_fields + [T.StructField("_local", arrow_type)])

    def fold(values: np.ndarray) -> list:
        if isinstance(fn, np.ufunc):
            return list(fn.accumulate(values))
        return list(accumulate(values, fn))

    def local_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        vals = pdf[value].to_numpy(dtype=np.int64) if out_type == "bigint" else pdf[value].to_numpy()
        pdf["_local"] = fold(vals)
        return pdf

    local = d.groupBy(*keys, BUCKET).applyInPandas(local_fold, local_schema)
    last = F.max_by("_local", F.struct(*[F.col(c) for c in order]))
    bucket_totals = local.groupBy(*keys, BUCKET).agg(last.alias("_btotal"))
    carry_schema = T.StructType(
        [f for f in d.schema.fields if f.name in keys]
        + [T.StructField(BUCKET, T.LongType()), T.StructField("_carry", arrow_type)]
    )

    def carry_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET, kind="stable")
        vals = pdf["_btotal"].to_numpy(dtype=np.int64) if out_type == "bigint" else pdf["_btotal"].to_numpy()
        folded = fold(vals)
        pdf["_carry"] = pd.array([None] + folded[:-1], dtype="Int64" if out_type == "bigint" else object)
        return pdf[[*keys, BUCKET, "_carry"]]

    carries = bucket_totals.groupBy(*keys).applyInPandas(carry_fold, carry_schema)

    # The first bucket has no carry.  A NULL would turn 64-bit integers into floats on their way to Python, so its rows
    # pass their own value instead, with a flag.
    @F.pandas_udf(arrow_type)
    def combine(carried: pd.Series, carry: pd.Series, loc: pd.Series) -> pd.Series:
        if isinstance(fn, np.ufunc):
            return pd.Series(np.where(carried, fn(carry.to_numpy(), loc.to_numpy()), loc.to_numpy()))
        return pd.Series([fn(a, b) if c else b for c, a, b in zip(carried, carry, loc, strict=True)], dtype=loc.dtype)

    joined = local.join(carries, [*keys, BUCKET], "inner")
    return joined.select(
        *keys, *order, value, combine(F.col("_carry").isNotNull(), F.coalesce("_carry", "_local"), F.col("_local")).alias(out)
    )
