"""Running (prefix) aggregates that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in
one task, so a key holding a third of the data becomes a third of the job on
one core.  Here each key's rows are cut into *buckets*, consecutive ranges of
the order (for example ranges of ``seq`` or seconds of a timestamp):

1. inside each ``(key, bucket)`` a window computes the running value;
2. a grouped aggregate reduces each ``(key, bucket)`` to one row (map-side
   combined), and a window over those small rows gives each bucket the
   *carry* of all earlier buckets of its key;
3. an equi-join on ``(key, bucket)`` adds the carry back, and the two combine.

The fact rows are shuffled once, on ``(key, bucket)``; both the join and the
second window reuse that partitioning.  A bucket bounds the rows one task must
sort, and the carry table has one row per non-empty bucket.  The bucket
expression must be non-decreasing along the order within a key, and neither
the key columns nor the bucket may be NULL (such rows find no carry).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
_KINDS = {"sum", "count", "max", "min", "first"}


# Rows per bucket (over all keys) that an adaptive width aims at: one bucket is
# one sort in one task, and the carry table has about rows / TARGET_ROWS rows
# per key.
TARGET_ROWS = 1 << 20


def width_for(raw: DataFrame, order_value: Column, target_rows: int = TARGET_ROWS, minimum: int = 1) -> int:
    """A bucket width for ``order_value`` (an integer) giving about
    ``target_rows`` rows per bucket across all keys.

    One aggregate over a single column of the raw table measures the density
    between the 1st and 99th percentile, so a few outliers don't stretch the
    buckets; they get buckets of their own.  Copies and invalid lines only make
    it slightly pessimistic.  Small inputs get one bucket or few; at 10^12 rows
    the buckets stay near a million rows.
    """
    middle = F.percentile_approx(order_value, [0.01, 0.99])
    lo, hi, n, ends = raw.select(F.min(order_value), F.max(order_value), F.count(order_value), middle).first()
    if not n:
        return minimum
    span = int(ends[1]) - int(ends[0])
    if not span:  # Nearly all rows share one value, which no width divides.
        return max(minimum, -(-(int(hi) - int(lo) + 1) * target_rows // n))
    return max(minimum, -(-span * target_rows * 100 // (98 * n)))


def seq_bucket(col: str, width: int) -> Column:
    """Bucket of an integer order column: ``floor(col / width)``."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def time_bucket(col: str, width_us: int) -> Column:
    """Bucket of a timestamp order column in units of ``width_us`` microseconds."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_us)).cast("bigint")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    aggs: dict[str, tuple[str, Column | str]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates over ``order`` within ``keys``.

    ``aggs`` maps an output name to ``(kind, value)``, kind one of ``sum``,
    ``count``, ``max``, ``min`` or ``first`` (the value of the key's first
    row; inclusive frames only).  With ``inclusive`` the frame ends at the
    current row, otherwise just before it (NULL when nothing precedes).
    ``keys`` may be empty for one global order; the carry window then runs
    over the bucket table alone.
    """
    keys, order = list(keys), list(order)
    for name, (kind, _) in aggs.items():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r} for {name!r}")
        if kind == "first" and not inclusive:
            raise ValueError("'first' needs an inclusive frame")
    values = {n: (k, F.col(v) if isinstance(v, str) else v) for n, (k, v) in aggs.items()}

    d = df.withColumn(BUCKET, bucket)
    upper = Window.currentRow if inclusive else -1
    local_w = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    local_cols = []
    summary_aggs = []
    order_key = F.struct(*[F.col(c) for c in order])
    for name, (kind, v) in values.items():
        if kind == "sum":
            local_cols.append(F.sum(v).over(local_w).alias(f"_l_{name}"))
            summary_aggs.append(F.sum(v).alias(f"_b_{name}"))
        elif kind == "count":
            local_cols.append(F.count(v).over(local_w).alias(f"_l_{name}"))
            summary_aggs.append(F.count(v).alias(f"_b_{name}"))
        elif kind == "max":
            local_cols.append(F.max(v).over(local_w).alias(f"_l_{name}"))
            summary_aggs.append(F.max(v).alias(f"_b_{name}"))
        elif kind == "min":
            local_cols.append(F.min(v).over(local_w).alias(f"_l_{name}"))
            summary_aggs.append(F.min(v).alias(f"_b_{name}"))
        else:
            summary_aggs.append(F.min_by(v, order_key).alias(f"_b_{name}"))
    local = d.select("*", *local_cols)

    summary = d.groupBy(*keys, BUCKET).agg(*summary_aggs)
    carry_w = Window.partitionBy(*keys).orderBy(BUCKET)
    before = carry_w.rowsBetween(Window.unboundedPreceding, -1)
    whole = carry_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = []
    for name, (kind, _) in values.items():
        b = F.col(f"_b_{name}")
        if kind in ("sum", "count"):
            c = F.sum(b).over(before)
        elif kind == "max":
            c = F.max(b).over(before)
        elif kind == "min":
            c = F.min(b).over(before)
        else:
            c = F.first(b).over(whole)
        carry_cols.append(c.alias(f"_c_{name}"))
    renamed = [F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)]
    carries = summary.select(*renamed, F.col(BUCKET).alias("_k_bucket"), *carry_cols)

    cond = [local[BUCKET] == carries["_k_bucket"]] + [
        local[k] == carries[f"_k_{i}"] for i, k in enumerate(keys)
    ]
    joined = local.join(carries, cond, "inner")

    out = []
    for name, (kind, _) in values.items():
        lc, cc = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            v = F.when(cc.isNull(), lc).when(lc.isNull(), cc).otherwise(cc + lc)
        elif kind == "count":
            v = F.coalesce(cc, F.lit(0)) + lc
        elif kind == "max":
            v = F.greatest(cc, lc)
        elif kind == "min":
            v = F.least(cc, lc)
        else:
            v = cc
        out.append(v.alias(name))
    return joined.select(*[F.col(c) for c in df.columns], *out)
