"""Hard negatives for training embeddings: rows of another label that are almost as close as a row of the same one."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.llm.spans import small
from eventide.session import read_table

#: Vectors that one index holds, vectors of similar length in a bucket, and coordinates whose ranges are intersected.
BLOCK, BUCKET, FOCUS = 20_000, 2_048, 4
#: Allowance for rounding in ranges of directions; products are exact.
SLACK = 1e-9


class LengthBuckets:
    """Integer vectors, longest first, in buckets with a sorted list of directions for each coordinate."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        self.vectors, self.ids, self.labels, lengths = vectors[order], ids[order], labels[order], lengths[order]
        if len(lengths) and lengths[0] < 2**26:
            self.vectors = self.vectors.astype(float)  # Faster, and still exact: every sum stays below 2**53.
        self.buckets = []
        for start in range(0, len(order), BUCKET):
            inside = slice(start, start + BUCKET)
            directions = self.vectors[inside] / np.maximum(lengths[inside], 1)[:, None]
            rows = np.argsort(directions, axis=0)
            self.buckets.append((start, lengths[start], rows, np.take_along_axis(directions, rows, axis=0)))

    def feasible(self, query: np.ndarray, least: Callable[[], int]) -> Iterator[np.ndarray | slice]:
        """Per bucket, the rows whose product with `query` may reach `least()`, which is asked before each bucket."""
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
        for start, longest, rows, directions in self.buckets:
            bound = least()
            if bound <= 0:
                yield slice(start, start + len(rows))
                continue
            cosine = bound / (length * longest) if length * longest else np.inf
            if cosine > 1 + SLACK:
                return  # All later buckets are shorter.
            wide = np.arccos(min(cosine, 1.0))
            met = np.zeros(len(rows), np.int8)
            for at in focus:
                angle = np.arccos(np.clip(query[at] / length, -1, 1))
                low, high = np.cos(min(angle + wide, np.pi)) - SLACK, np.cos(max(angle - wide, 0)) + SLACK
                first, last = np.searchsorted(directions[:, at], [low, high + SLACK])
                met[rows[first:last, at]] += 1
            yield start + np.flatnonzero(met == len(focus))

    def best(
        self, query: np.ndarray, ranges: list[tuple[int, int]], k: int, own: int | None = None, other_than: int | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Products and ids of the `k` best rows in each range of products (least, greatest).

        Smaller ids come first among equal products. The row with the id `own` and those labelled `other_than` don't count.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ranges]

        def least() -> int:
            return min(int(s[-1]) if len(s) == k else low for (s, _), (low, _) in zip(found, ranges, strict=True))

        for rows in self.feasible(query, least):
            products, ids, labels = self.vectors[rows] @ query.astype(self.vectors.dtype), self.ids[rows], self.labels[rows]
            counts = (ids != own) & (labels != other_than)
            for i, (low, high) in enumerate(ranges):
                near = np.flatnonzero(counts & (products >= low) & (products <= high))
                if len(near) > k:
                    near = near[products[near] >= np.partition(products[near], -k)[-k]]
                scores = np.append(found[i][0], products[near].astype(np.int64))
                both = np.append(found[i][1], ids[near])
                order = np.lexsort((both, -scores))[:k]
                found[i] = scores[order], both[order]
        return found


def _in_blocks(
    rows: DataFrame, anchors: DataFrame, answer: Callable[[LengthBuckets, tuple], Iterable[tuple]], schema: str
) -> DataFrame:
    """`answer` for every anchor and every index of the rows with its `block`.

    Each block's rows come before its anchors, so that a task holds one index and reads through the anchors.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, index = None, [], None
        for frame in frames:
            found: list[tuple] = []
            for (key, asks), part in frame.groupby(["block", "asks"]):
                if key != block:
                    block, held, index = key, [], None
                if not asks:
                    held.append(part)
                elif held or index:
                    if index is None:
                        own = pd.concat(held)
                        vectors = np.array(own["v"].tolist(), np.int64)
                        index, held = LengthBuckets(vectors, own["vec_id"].to_numpy(), own["label"].to_numpy()), []
                    for anchor in part.itertuples(index=False):
                        found += answer(index, anchor)
            yield pd.DataFrame(found, columns=names)

    columns = ["block", "asks", "vec_id", "label", "v", "positives"]
    own = rows.withColumns({"asks": F.lit(False), "positives": F.lit(None).cast("array<bigint>")})
    both = own.select(*columns).union(anchors.withColumn("asks", F.lit(True)).select(*columns))
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(run, schema)


def _first(df: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
    block: int = BLOCK,
) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels in a range.

    Both tables have `vec_id`, `embedding` and `label`. Components are rounded down to whole 1/`scale`, so that products
    are exact integers. An anchor's positives are the `positives` other rows of its label with the largest products. A
    row of another label is a hard negative for a positive if its product is from `low` to `high` percent of the
    positive's; the first `negatives` are returned as `anchor_id`, `positive_id`, `rank` from 1, `negative_id`,
    `positive_score` and `negative_score`. Ties go to the smaller id. Positives with a negative product have none.

    Rows with a NULL id or label, or a vector that is NULL, holds NULL or non-finite numbers, is so long that products
    leave 64 bits, or has another number of components than most, take no part. Rows that repeat an id are rows of their
    own, but never partners of that id; of anchors that repeat one, one is used. Other columns are ignored.

    Vectors are dealt into blocks of about `block`, a hot label over several, and the anchors visit the blocks.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e15))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)

    def usable(df: DataFrame) -> DataFrame:
        given = df.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
        cast = [F.col(c).cast("bigint") for c in ("vec_id", "label")]
        return given.select(*cast, whole.alias("v")).where(square < 2.0**62)

    rows, asked = stored(usable(vectors), "vectors"), usable(anchors)
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows, asked = (t.where(F.size("v") == (size["n"] if size else 0)) for t in (rows, asked))
    asked = stored(asked.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("_a")).select("vec_id", "_a.*"), "anchors")

    def dealt(into: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id", "v"), into).cast("int")

    def visits(into: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), into.cast("int") - 1))

    # The blocks of a label, for its own anchors.
    labels = stored(rows.groupBy("label").agg(F.ceil(F.count("*") / block).alias("blocks")), "labels")
    own = rows.join(small(labels), "label").withColumn("part", dealt(F.col("blocks")))
    asking = asked.join(small(labels), "label").select("*", visits(F.col("blocks")).alias("part"))
    key = F.concat_ws("/", "label", "part")

    def closest(index: LengthBuckets, a: tuple) -> Iterable[tuple]:
        scores, ids = index.best(a.v, [(-(2**63), 2**63 - 1)], positives, own=a.vec_id)[0]
        return zip(repeat(a.vec_id), scores.tolist(), ids.tolist())

    close = _in_blocks(
        own.withColumn("block", key),
        asking.withColumns({"block": key, "positives": F.lit(None).cast("array<bigint>")}),
        closest,
        "anchor_id bigint, positive_score bigint, positive_id bigint",
    )
    close = stored(_first(close, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")

    # The blocks of all rows, for every anchor.
    blocks = F.lit(max(1, -(-rows.count() // block)))
    scores = close.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positives"))
    asking = asked.join(scores, asked["vec_id"] == scores["anchor_id"]).select("*", visits(blocks).alias("block"))

    def below(index: LengthBuckets, a: tuple) -> Iterable[tuple]:
        # Percentages of the products, rounded inwards.
        ranges = [(-(-int(s) * low // 100), int(s) * high // 100) for s in a.positives]
        for positive, (scores, ids) in zip(a.positives, index.best(a.v, ranges, negatives, other_than=a.label), strict=True):
            yield from zip(repeat(a.vec_id), repeat(positive), scores.tolist(), ids.tolist())

    schema = "anchor_id bigint, positive_score bigint, negative_score bigint, negative_id bigint"
    found = _in_blocks(rows.withColumn("block", dealt(blocks)), asking, below, schema)
    found = _first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return close.join(found, ["anchor_id", "positive_score"]).select(*columns)


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the table `embeddings`."""
    vectors = read_table(spark, tables, "embeddings")
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
