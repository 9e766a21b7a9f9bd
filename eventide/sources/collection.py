"""Small inline tables written in code, such as a code-to-label table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labels for the activity event codes, as given by the caller of the label job.
EVENT_LABELS = [(1, "view"), (2, "click"), (3, "signup"), (4, "purchase"), (5, "error")]


def code_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """An inline table; its size is fixed by the code, so it is safe to broadcast."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def attach_labels(
    facts: DataFrame, codes: DataFrame, fact_code: str, code: str = "code", label: str = "label"
) -> DataFrame:
    """Add ``label`` for each fact's code (NULL when no code matches).

    Codes must be unique, so a fact never gains rows.
    """
    c = codes.select(F.col(code).alias("_code"), F.col(label).alias("_label"))
    joined = facts.join(c, facts[fact_code] == F.col("_code"), "left")
    return joined.select(*[facts[x] for x in facts.columns], F.col("_label").alias(label))


def number_range(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo`` to ``hi``, both included, as column ``id``, generated in
    parallel by the executors (nothing passes through the driver)."""
    return spark.range(lo, hi + 1, numPartitions=partitions)
