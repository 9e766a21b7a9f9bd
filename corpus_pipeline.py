"""From raw documents to packed training sequences, in stages that can each be run and inspected alone."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import without_contaminated
from eventide.llm.frames import stored
from eventide.llm.languages import UNKNOWN, LanguageModel, with_languages
from eventide.llm.line_chunks import without_repeated_chunks
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.spans import small
from eventide.session import read_table


def in_some_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject texts without a language: NULL texts and those without a letter. A NULL `lang` is filled in."""
    found = with_languages(docs, LanguageModel.fit(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut multi-line passages that an earlier document has, and drop documents of which nothing is left."""
    cut = without_repeated_chunks(docs).where("n_spans = 0 OR trim(text) <> ''")
    n_chars = F.when(F.col("n_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(small(stored(dropped, "near-duplicates")), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_contaminated(docs, read_table(spark, tables, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_some_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table `documents`. Each stage's result is written, and the next one reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
