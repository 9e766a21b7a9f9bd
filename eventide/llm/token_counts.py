"""Token counts of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import PieceMemory, load_bpe, token_numbers
from eventide.llm.frames import from_texts
from eventide.session import read_table


def token_counts(df: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each `text`, and whether it has more than `limit` tokens, by `doc_id`.

    Each batch's new pre-tokens are merged together as ragged arrays: one step merges the lowest-rank pair of every
    sequence at once. A special string inside a text counts as one token. Rows map one to one, so repeated rows and
    NULL ids stay; a NULL text counts as empty. Other columns are not read.
    """

    def counter() -> Callable[[list[str]], pd.DataFrame]:
        sizes = PieceMemory(load_bpe(vocabulary), token_numbers)
        return lambda texts: pd.DataFrame({"n_tokens": [sum(n) for n in sizes(texts)]}, dtype="int64")

    counted = df.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), from_texts(counter, "n_tokens bigint").alias("found"))
    return counted.select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, marking those over 512 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, tables, "documents"), vocabulary)
