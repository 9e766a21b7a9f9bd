"""Removal of multi-line passages that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.frames import stored, text_batches
from eventide.llm.spans import SMALL_ROWS, join_by_document, keyed, small, without_spans
from eventide.llm.words import mixed
from eventide.session import read_table

_RANGE = "_id bigint, _hash bigint, start bigint, stop bigint"
_FIRST = ["first_id", "first_hash", "first_start"]


def line_pairs(docs: DataFrame) -> DataFrame:
    """Character range and 128-bit hash of each two neighbouring lines, by document.

    A range ends after a line feed; that of a text's last line counts as if there were one.
    """

    def pairs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_batches(frames):
            owners, found = [], []
            for i, text in enumerate(rows["text"]):
                lines = text.split("\n")
                if len(lines) < 2:
                    continue
                hashes = np.frombuffer(b"".join(xxhash.xxh128_digest(line) for line in lines), np.uint64).reshape(-1, 2)
                stops = np.cumsum([0, *(len(line) + 1 for line in lines)])
                both = (mixed(hashes[:-1]) + hashes[1:]).view(np.int64)
                owners += [i] * len(both)
                found.append(np.column_stack([stops[:-2], stops[2:], both]))
            if found:
                columns = pd.DataFrame(np.concatenate(found), columns=["start", "stop", "high", "low"])
                yield pd.concat([rows[["_id", "_hash"]].iloc[owners].reset_index(drop=True), columns], axis=1)

    return keyed(docs).select("_id", "_hash", "text").mapInPandas(pairs, f"{_RANGE}, high bigint, low bigint")


def _passages(pairs: DataFrame) -> DataFrame:
    """Join neighbouring pairs of a document whose first places are neighbours too: each whole passage in common."""
    lists = pairs.groupBy("_id", "_hash", "first_id", "first_hash", (F.col("start") - F.col("first_start")).alias("shift"))

    def extend(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for *key, shift, found in frame.itertuples(index=False):
                ranges = np.array(sorted((p["start"], p["stop"]) for p in found))
                for run in np.split(ranges, np.flatnonzero(ranges[1:, 0] >= ranges[:-1, 1]) + 1):
                    out.append((*key, int(run[0, 0]) - shift, int(run[0, 0]), int(run[-1, 1])))
            yield pd.DataFrame(out, columns=["_id", "_hash", *_FIRST, "start", "stop"])

    ranges = lists.agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    return ranges.mapInPandas(extend, f"{_RANGE}, first_id bigint, first_hash bigint, first_start bigint")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Ranges of all lines in passages of two or more that stand at an earlier place too, after comparing their bytes.

    Places are ordered by document id. Each pair of lines is looked up at its first place only, and the pairs are then
    joined to whole passages, so a passage in a third of all documents stays linear. Only passages that repeat have
    their text shuffled.
    """
    pairs = stored(line_pairs(docs), "line-pairs")
    place = F.struct("_id", "_hash", "start")
    first = pairs.groupBy("high", "low").agg(F.count("*").alias("places"), F.min(place).alias("first"))
    repeated = stored(first.where("places > 1").drop("places"), "repeated-pairs")
    later = pairs.join(small(repeated), ["high", "low"]).where(place != F.col("first"))
    firsts = [F.col(f"first.{name}").alias(alias) for name, alias in zip(("_id", "_hash", "start"), _FIRST, strict=True)]
    passages = stored(_passages(later.select("_id", "_hash", "start", "stop", *firsts)), "repeated-passages")

    size = F.col("stop") - F.col("start")
    originals = passages.select(*_FIRST, size.alias("size")).distinct()
    originals = originals.selectExpr("first_id AS _id", "first_hash AS _hash", "first_start AS start", "*", "true AS is_first")
    copies = passages.select("_id", "_hash", "start", *_FIRST, size.alias("size"), F.lit(False).alias("is_first"))
    places = F.collect_list(F.struct("start", *_FIRST, "size", "is_first")).alias("places")
    wanted = stored(originals.unionByName(copies).groupBy("_id", "_hash").agg(places), "passage-places")
    texts = join_by_document(keyed(docs).select("_id", "_hash", "text"), small(wanted, SMALL_ROWS // 10), "inner")

    def bodies(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, key, text, found in frame.itertuples(index=False):
                rows = [(doc, key, *p.values(), text[p["start"] : p["start"] + p["size"] - 1]) for p in found]
                yield pd.DataFrame(rows, columns=["_id", "_hash", "start", *_FIRST, "size", "is_first", "body"])

    schema = "_id bigint, _hash bigint, start bigint, first_id bigint, first_hash bigint, first_start bigint, size bigint"
    body = stored(texts.mapInPandas(bodies, f"{schema}, is_first boolean, body string"), "passage-bodies")
    key = F.struct(*_FIRST, "size").alias("key")
    originals = body.where("is_first").select(key, F.col("body").alias("original")).dropDuplicates(["key"])
    same = body.where("NOT is_first").withColumn("key", key).join(stored(originals, "first-passages"), "key").where("body = original")
    return _merged(same.select("_id", "_hash", "start", (F.col("start") + F.col("size")).alias("stop")).distinct())


def _merged(spans: DataFrame) -> DataFrame:
    """Join ranges of a document that touch or overlap. None may lie inside another."""
    order = Window.partitionBy("_id", "_hash").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("stop").over(order), F.lit(True)).cast("int")
    runs = spans.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
    return runs.groupBy("_id", "_hash", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove passages of two or more lines that stand at an earlier place too, keeping the first of each.

    All columns and rows of `docs` stay; `text` loses the passages and `n_spans` counts the ranges cut. Other lines, and
    texts that are NULL or empty, are left as they are. Rows that repeat an id with the same text count as one document.
    """
    return without_spans(docs, repeated_chunks(docs))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the multi-line passages that an earlier document has already."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return without_repeated_chunks(docs).select("doc_id", F.col("n_spans").alias("n_removed"), "text")
