"""Finding benchmark passages in training documents, with DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.llm.spans import join_by_document, keyed, small
from eventide.session import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _no_texts() -> Column:
    return F.array().cast("array<string>")


def normalised(text: str = "text") -> Column:
    """Words of a text, separated by single spaces: runs of digits, letters and non-ASCII characters.

    Only A to Z are lower-cased. NULL gives an empty string.
    """
    words = F.regexp_replace(F.col(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.coalesce(F.trim(F.translate(words, _UPPER, _LOWER)), F.lit(""))


def _n_words(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.translate(words, " ", "")) + 1).cast("bigint")


def _ngrams(words: Column, n: Column | int) -> Column:
    """All runs of `n` words of an array."""
    last = F.size(words) - n + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(last >= 1, runs).otherwise(_no_texts())


def benchmark_windows(items: DataFrame, length: int = 10) -> DataFrame:
    """Distinct windows of `length` words with the items that hold them; a shorter item is one window."""
    words = F.split(normalised(), " ")
    full = items.where(normalised() != "").select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
    windows = full.select("item", F.least(F.size("words"), F.lit(length)).alias("n"), "words")
    windows = windows.select("item", "n", F.explode(_ngrams(F.col("words"), F.col("n"))).alias("window"))
    return windows.groupBy("window", "n").agg(F.collect_set("item").alias("items"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Benchmark windows in each document: `_id`, `_hash`, `n_words`, `n_hit` words inside any of them, and `items`.

    A window of n words covers a whole block of (n + 1) // 2 words, however the document is cut into such blocks. So
    the first scan looks up one block in several words, and only documents with a known block are searched in full.
    Rows that repeat an id with the same text give one row. NULL texts and items have no words.
    """
    windows = stored(benchmark_windows(items, length), "benchmark-windows")
    sizes = [r["size"] for r in windows.select(F.expr("(n + 1) div 2").cast("int").alias("size")).distinct().collect()]
    blocks = [F.regexp_extract_all("words", F.lit(f"(?:[^ ]++ ){{{n - 1}}}[^ ]++"), F.lit(0)) for n in sorted(sizes)]
    scanned = keyed(docs).select("_id", "_hash", normalised().alias("words")).select(
        "_id", "_hash", _n_words(F.col("words")).alias("n_words"), F.concat(_no_texts(), *blocks).alias("blocks")
    )
    block_words = F.expr("(n + 1) div 2").cast("int")
    known = windows.select(F.explode(_ngrams(F.split("window", " "), block_words)).alias("block")).distinct()
    looked_up = scanned.select("_id", "_hash", "n_words", F.explode_outer("blocks").alias("block")).join(
        small(known.withColumn("known", F.lit(True))), "block", "left"
    )
    seen = looked_up.groupBy("_id", "_hash").agg(F.max("n_words").alias("n_words"), F.max("known").alias("known"))
    seen = stored(seen, "scanned-documents")

    suspects = join_by_document(keyed(docs).select("_id", "_hash", "text"), small(seen.where("known").select("_id", "_hash")), "left_semi")
    suspects = suspects.select("_id", "_hash", F.split(normalised(), " ").alias("words"))
    lengths = [r["n"] for r in windows.select("n").distinct().collect()]
    grams = [suspects.select("_id", "_hash", F.lit(n).alias("n"), F.posexplode(_ngrams(F.col("words"), n)).alias("at", "window")) for n in lengths]
    if not grams:
        return seen.select("_id", "_hash", "n_words", F.lit(0).cast("bigint").alias("n_hit"), _no_texts().alias("items"))
    hits = reduce(DataFrame.unionByName, grams).join(small(windows), ["window", "n"])
    places = F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("n") - 1))))
    found = hits.groupBy("_id", "_hash").agg(
        F.size(places).cast("bigint").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    joined = join_by_document(seen.drop("known"), found, "left")
    return joined.select(
        "_id", "_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", _no_texts()).alias("items")
    )


def without_contaminated(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    found = contamination(docs, items, length).where("n_hit > 0").select("_id", "_hash")
    return join_by_document(keyed(docs), small(stored(found, "contaminated")), "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many of its words stand in a 10-word benchmark passage, and of how many items."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        F.col("_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
