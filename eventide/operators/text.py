"""Tokenizing and counting words.

Tokens are produced with ``posexplode`` over built-in split expressions, and
counts with a grouped ``count``; Spark combines counts map-side before the
shuffle, so a very frequent word costs one row per task, not one per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import WORD, ascii_words, split_tokens


def tokenize(lines: DataFrame, id_col: str, line_col: str = "line", sep: str = ",") -> DataFrame:
    """One row per separator-delimited token: ``id, pos`` (1-based), ``token``.

    Case and punctuation are kept; see ``split_tokens`` for empty tokens.
    """
    return lines.select(
        id_col, F.posexplode(split_tokens(line_col, sep)).alias("pos", "token")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def words(lines: DataFrame, id_col: str, line_col: str = "line", pattern: str = WORD) -> DataFrame:
    """One row per lower-cased ASCII word: ``id, pos`` (1-based among words), ``word``."""
    return lines.select(
        id_col, F.posexplode(ascii_words(line_col, pattern)).alias("pos", "word")
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "word")


def token_stream(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Tokens of each line as a single ``word`` column (no position)."""
    return lines.select(F.explode(split_tokens(line_col, sep)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """``word, count`` over separator-delimited tokens, words kept exactly."""
    return (
        token_stream(lines, line_col, sep)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_normalized(lines: DataFrame, line_col: str = "line", pattern: str = WORD) -> DataFrame:
    """``word, count`` over lower-cased ASCII words."""
    return (
        lines.select(F.explode(ascii_words(line_col, pattern)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
