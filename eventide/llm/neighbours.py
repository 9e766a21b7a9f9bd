"""Approximate nearest neighbours with a permutation index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.session import read_table

PIVOTS = 128
#: A vector is listed in the files of this many nearest pivots; a query reads the files of that many.
LISTED, READ = 8, 40
#: Of the candidates in a block, those with the closest permutations are compared exactly: this share, and this many.
CLOSEST, AT_LEAST = 0.3, 1_000
#: Vectors and queries that meet in one task.
VECTORS, QUERIES = 20_000, 1_000


class PermutationIndex:
    """Vectors by the order of their nearest pivots, with a file per pivot that lists the vectors near it."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.vectors, self.pivots = vectors, pivots
        # One more dimension makes all vectors equally long, so that the nearest one has the largest inner product.
        missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.places = self._places(np.column_stack([vectors, missing]))
        vector, pivot = np.nonzero(self.places < LISTED)
        order = np.argsort(pivot, kind="stable")
        self.files = np.split(vector[order], np.cumsum(np.bincount(pivot, minlength=len(pivots)))[:-1])

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        """Place of each pivot in the vectors' orders, nearest first."""
        order = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")
        places = np.empty(order.shape, np.int16)
        np.put_along_axis(places, order, np.arange(len(self.pivots), dtype=np.int16)[None], axis=1)
        return places

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and inner products of the `k` nearest vectors found."""
        places = self._places(np.append(query, 0.0)[None])[0]
        listed = np.zeros(len(self.vectors), bool)
        for pivot in np.flatnonzero(places < READ):
            listed[self.files[pivot]] = True
        found = np.flatnonzero(listed)
        footrule = np.abs(self.places[found] - places).sum(axis=1, dtype=np.int16)
        closest = found[np.argsort(footrule, kind="stable")[: max(AT_LEAST, int(CLOSEST * len(self.vectors)))]]
        products = (self.vectors[closest] * query).sum(axis=1)
        best = np.argsort(-products, kind="stable")[:k]
        return closest[best], products[best]


def _spread(vectors: np.ndarray) -> np.ndarray:
    """Up to `PIVOTS` of the vectors, none of which points almost the same way as another."""
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    chosen: list[int] = []
    for i in range(len(vectors)):
        if len(chosen) < PIVOTS and (directions[chosen] @ directions[i] < 0.9).all():
            chosen.append(i)
    return vectors[chosen]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product for each row of `queries`, without the query's own id.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the
    smaller id. Rows with a NULL id take no part, nor do vectors that are NULL, zero, hold NULL or non-finite numbers,
    or have another length than most. Rows that repeat an id are separate
    vectors.

    Vectors and queries are dealt into blocks, and each pair of blocks is searched through an index of its own. All
    indexes share the pivots, a sample of `PIVOTS` vectors.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = stored(vectors.select("vec_id", numbers.alias("v")).where("vec_id IS NOT NULL").where(finite), "vectors")
    asked = queries.select("vec_id", numbers.alias("v")).where("vec_id IS NOT NULL").where(finite)
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = length["n"] if length else 0
    usable, asked = (t.where(F.size("v") == n) for t in (usable, asked))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = usable.agg(F.count("*"), F.sqrt(F.max(square))).first()
    sample = usable.select("v").orderBy(F.xxhash64("v"), F.xxhash64("vec_id")).limit(4 * PIVOTS).toPandas()["v"]
    pivots = _spread(np.array(sample.tolist(), float).reshape(len(sample), n))
    pivots = np.column_stack([pivots, np.sqrt(np.maximum((longest or 0.0) ** 2 - (pivots**2).sum(axis=1), 0))])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own, wanted = rows[~rows["asked"]].sort_values("vec_id"), rows[rows["asked"]]
        found = []
        if len(own) and len(wanted):
            # Equal vectors are indexed once, so that many copies don't crowd out others; k + 1 ids of each suffice.
            distinct, copy_of = np.unique(np.array(own["v"].tolist(), float), axis=0, return_inverse=True)
            order = np.argsort(copy_of, kind="stable")
            ids, starts = own["vec_id"].to_numpy()[order], np.searchsorted(copy_of[order], np.arange(len(distinct) + 1))
            index = PermutationIndex(distinct, pivots, longest)
            for query, vector in zip(wanted["vec_id"], wanted["v"], strict=True):
                near = [
                    (-score, int(i))
                    for at, score in zip(*index.search(np.asarray(vector, float), k + 1), strict=True)
                    for i in ids[starts[at] : min(starts[at] + k + 1, starts[at + 1])]
                    if i != query
                ]
                found += [(query, i, -score) for score, i in sorted(near)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    blocks, parts = 1 + total // VECTORS, 1 + asked.count() // QUERIES

    def dealt(table: DataFrame, into: int, others: int, own: str, other: str, flag: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(into)).alias(own)
        return table.select(block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(flag).alias("asked"), "vec_id", "v")

    pairs = dealt(usable, blocks, parts, "block", "part", False).unionByName(dealt(asked, parts, blocks, "part", "block", True))
    found = pairs.groupBy("block", "part").applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
