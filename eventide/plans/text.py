"""Word jobs over the feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.render import tuple_line
from eventide.operators import text
from eventide.plans import inputs


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.table(spark, tables, "feed_lines")


def delimiter_tokens(spark: SparkSession, tables: str, sep: str = ",") -> DataFrame:
    """Each feed line's separator-delimited tokens with their positions."""
    return text.tokenize(feed(spark, tables), "line_id", "line", sep)


def word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Each feed line's lower-cased ASCII words with their positions."""
    return text.words(feed(spark, tables), "line_id", "line")


def normalized_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each lower-cased ASCII word over all feed lines."""
    return text.word_count_normalized(feed(spark, tables), "line")


def prefixed_tokens(spark: SparkSession, tables: str, prefix: str = "h") -> DataFrame:
    """Space-separated tokens that start with ``prefix`` (case-sensitive)."""
    tokens = text.tokenize(feed(spark, tables), "line_id", "line", " ")
    return tokens.where(F.col("token").startswith(prefix))


def printed_word_counts(spark: SparkSession, tables: str, label: str | None = None) -> DataFrame:
    """Comma-word counts rendered as ``(word,count)`` print lines."""
    counts = text.word_count(feed(spark, tables), "line", ",")
    return counts.select(tuple_line("word", "count", label=label).alias("line"))
