"""Near-duplicate documents by word shingles: MinHash tables with combined keys, then exact comparison."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.frames import stored, text_batches
from eventide.llm.spans import small
from eventide.llm.words import mixed, word_hashes
from eventide.session import read_table

#: MinHash values in each half of a key, and halves in each of the two collections. Every half of one is combined with
#: every half of the other: 196 keys from 84 values. Two sets with a similarity of 0.85 share none of their keys with a
#: probability of 3 in a million.
VALUES, HALVES = 3, 14
#: Shingles that one task compares at once; a document counts as `LEAST` at least.
BLOCK, LEAST = 1_000_000, 300


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of `width` words; a shorter text is one run, without words none."""
    words, counts = word_hashes(texts)
    sets, end = [], 0
    for count in counts.tolist():
        own, end = words[end : end + count], end + count
        runs = max(1, count - width + 1) if count else 0
        joined = np.full(runs, count if count < width else 0, np.uint64)
        for i in range(min(width, count)):
            joined = mixed(joined * np.uint64(3) + own[i : i + runs])
        sets.append(np.unique(joined))
    return sets


def key_halves(sets: list[np.ndarray]) -> np.ndarray:
    """Two collections of `HALVES` hashes per non-empty set, each over `VALUES` MinHash values."""
    factors = np.random.default_rng(3).integers(0, 2**63, 2 * HALVES * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    smallest = np.stack([np.minimum.reduceat(hashes * f, starts) for f in factors], axis=1)
    halves = np.tile(np.arange(2 * HALVES, dtype=np.uint64), (len(sets), 1))
    for i in range(VALUES):
        halves = mixed(halves * np.uint64(3) + smallest[:, i :: VALUES])
    return halves.view(np.int64)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Size, 128-bit hash and key halves of each document's shingle set."""

    def sign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames):
            sets = shingle_sets(rows["text"].tolist(), width)
            digests = np.frombuffer(b"".join(xxhash.xxh128_digest(s) for s in sets), np.int64).reshape(-1, 2)
            full = [i for i, s in enumerate(sets) if len(s)]
            halves: list[list[int]] = [[] for _ in sets]
            for i, row in zip(full, key_halves([sets[i] for i in full]).tolist() if full else [], strict=True):
                halves[i] = row
            yield pd.DataFrame(
                {"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets], "high": digests[:, 0], "low": digests[:, 1], "halves": halves}
            )

    schema = "doc_id bigint, n_shingles bigint, high bigint, low bigint, halves array<bigint>"
    return docs.select("doc_id", "text").mapInPandas(sign, schema)


def _candidates(sets: DataFrame) -> DataFrame:
    """Links between documents that share a key, one per document and key: to the smallest id with that key.

    Only halves that several documents have can be part of a shared key, so most documents form no keys at all.
    """
    halves = sets.select("doc_id", F.posexplode("halves").alias("at", "half"))
    repeated = stored(halves.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    shared = halves.join(small(repeated), "half").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("at") < HALVES, F.col("half"))).alias("first"),
        F.collect_list(F.when(F.col("at") >= HALVES, F.col("half"))).alias("second"),
    )
    keys = shared.select("doc_id", "second", F.explode("first").alias("x")).select(
        "doc_id", "x", F.explode("second").alias("y")
    )
    keys = stored(keys, "shared-keys")
    lowest = stored(keys.groupBy("x", "y").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "lowest-ids")
    return keys.join(lowest, ["x", "y"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _links(ids: np.ndarray, sets: list[np.ndarray], percent: int, left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all sets with a similarity of at least `percent`, without those that close a circle.

    With `left`, only pairs of a marked and an unmarked set are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 1024):
        a, b = np.searchsorted(column, [start, start + 1024])
        has = np.zeros((len(sets), min(1024, int(common.sum()) - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T

    def linked(at: int) -> np.ndarray:
        both = shared[at].astype(np.float64)
        near = 100 * both >= percent * (sizes[at] + sizes - both)
        return near if left is None else near & (left != left[at])

    found, waiting = [], np.ones(len(sets), bool)
    while waiting.any():
        front = [int(waiting.argmax())]
        waiting[front] = False
        while front:
            at = front.pop()
            new = np.flatnonzero(linked(at) & waiting)
            waiting[new] = False
            front += new.tolist()
            found += [(int(ids[at]), int(i)) for i in ids[new]]
    return found


def _compared(members: DataFrame, percent: int) -> DataFrame:
    """Exact links inside each `part` of the rows with the same `task`. Rows: task, part, query, doc_id, shingles."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for at in rows.groupby("part").indices.values():
            if len(at) > 1:
                query = rows["query"].to_numpy()[at]
                mixed_part = query.any()
                sets = [np.asarray(rows["shingles"].iat[i]).view(np.uint64) for i in at]
                found += _links(rows["doc_id"].to_numpy()[at], sets, percent, query if mixed_part else None)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return members.groupBy("task").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least `percent` / 100 of their sets of word shingles.

    Returns a row for each row of `docs`: `doc_id`, `n_shingles`, `component_id` (the smallest id reachable through
    links) and `kept`, which marks that id. Texts that are NULL or without words have no shingles and stay alone, as do
    rows with a NULL id. Equal sets, however many, are compared as one.

    1. Documents that share a MinHash key form candidate groups.
    2. Each group is dealt into blocks, whose documents are compared with each other on full sets.
    3. If blocks leave a group in several components, all documents outside the largest one are compared with the
       whole group, block by block. So no link is lost, and no list of pairs is made.
    """
    signed = stored(_signatures(docs, width), "shingle-sets")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        usable.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.min("n_shingles").alias("n")), "set-classes"
    )
    only = usable.join(classes, ["high", "low"]).where("doc_id = first").dropDuplicates(["high", "low"])
    groups = components(_candidates(only.select("doc_id", "halves")))
    grouped = stored(groups.join(only.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "candidate-groups")
    links = _verified(docs, grouped, width, percent)
    roots = components(links).withColumnRenamed("node", "first")
    found = signed.join(classes.select("high", "low", "first"), ["high", "low"], "left").join(roots, "first", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "first", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _verified(docs: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links between the documents (`node`) of each candidate group (`root`)."""

    def shingles(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames):
            sets = shingle_sets(rows["text"].tolist(), width)
            yield rows.drop(columns="text").assign(shingles=[s.view(np.int64) for s in sets])

    weight = F.greatest("n_shingles", F.lit(LEAST))
    sizes = grouped.groupBy("root").agg(F.sum(weight).alias("size"), F.ceil(F.sum(weight) / BLOCK).alias("blocks"))
    tasks = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK
    dealt = stored(grouped.join(sizes, "root").select(
        F.col("node").alias("doc_id"), "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    ), "dealt-groups")
    texts = docs.select("doc_id", "text").join(small(dealt), "doc_id")
    sets = stored(texts.mapInPandas(shingles, "doc_id bigint, root bigint, blocks bigint, block bigint, shingles array<bigint>"), "member-sets")
    alone = F.col("blocks") == 1
    part = F.struct("root", "block")
    first = sets.select(
        F.when(alone, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.xxhash64("root", "block")).alias("task"),
        F.xxhash64(part).alias("part"), F.lit(False).alias("query"), "doc_id", "shingles",
    )
    links = stored(_compared(first, percent), "links-in-blocks")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links

    now = large.join(components(links).select(F.col("node").alias("doc_id"), F.col("root").alias("own")), "doc_id", "left")
    now = now.withColumn("own", F.coalesce("own", "doc_id"))
    main = now.groupBy("root", "own").count().groupBy("root").agg(F.max_by("own", F.struct("count", "own")).alias("main"))
    outside = stored(now.join(main, "root").where("own <> main").select("doc_id"), "outside-main")
    rest = sets.where("blocks > 1").join(small(outside.withColumn("outside", F.lit(True))), "doc_id", "left")
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    member = rest.select("*", F.explode(others).alias("with")).select(F.xxhash64("root", "block", "with").alias("task"), F.lit(False).alias("query"), "doc_id", "shingles")
    query = rest.where("outside").select("*", F.explode(others).alias("with")).select(F.xxhash64("root", "with", "block").alias("task"), F.lit(True).alias("query"), "doc_id", "shingles")
    again = query.select("task").distinct()
    both = member.join(again, "task", "left_semi").union(query).withColumn("part", F.lit(0).cast("bigint"))
    return links.union(_compared(both, percent))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct three-word runs."""
    return near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)
