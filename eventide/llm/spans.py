"""Removing spans from texts, and a key for documents whose ids repeat or are NULL."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a lookup with a few short columns that a join may broadcast.
SMALL_ROWS = 1_000_000


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a table of narrow rows for broadcast if a count proves it small; otherwise the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def keyed(df: DataFrame) -> DataFrame:
    """Add `_id` and `_hash`: together they name a document by its id, which may be NULL, and its text."""
    return df.withColumns({"_id": F.col("doc_id"), "_hash": F.xxhash64("text")})


def join_by_document(df: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join a keyed table with another one's columns by `_id` and `_hash`; NULL ids match each other."""
    other = found.withColumnsRenamed({"_id": "_other_id", "_hash": "_other_hash"})
    same = df["_id"].eqNullSafe(other["_other_id"]) & (df["_hash"] == other["_other_hash"])
    joined = df.join(other, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop("_other_id", "_other_hash")


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Cut character ranges out of the column `text`.

    `spans` holds `_id`, `_hash`, `start` and `stop`, without overlaps. All other columns and rows of `docs` stay; a
    new column `n_spans` counts the ranges cut from each row.
    """
    lists = spans.groupBy("_id", "_hash").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))
    joined = join_by_document(keyed(docs), small(lists, SMALL_ROWS // 10), "left").drop("_id", "_hash")

    @F.pandas_udf("string")
    def cut(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lists in frames:
            yield pd.Series([_rest(t, found) for t, found in zip(texts, lists, strict=True)], dtype=object)

    whole = joined.where("_spans IS NULL").drop("_spans").withColumn("n_spans", F.lit(0))
    trimmed = joined.where("_spans IS NOT NULL").withColumns({"text": cut("text", "_spans"), "n_spans": F.size("_spans")})
    return whole.unionByName(trimmed.drop("_spans"))


def _rest(text: str, spans: Iterable[dict]) -> str:
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : span["start"]])
        at = span["stop"]
    return "".join([*kept, text[at:]])
