"""Helpers shared by the corpus operators: bounded batches of texts and tables kept in the shared folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path

#: Characters of text that one step in a Python worker holds decoded into arrays; a longer text is a step of its own.
BATCH_CHARS = 250_000

#: Rows that travel to a Python worker at once while a table is stored. Spark's default of 10,000 long texts fills
#: buffers of many megabytes in the executor's JVM and in each worker.
FRAME_ROWS = 1_000


def give_back_memory() -> None:
    """Return freed memory to the system.

    Arrow and the C library keep it otherwise, and Spark keeps Python workers for later tasks, so several idle ones
    would fill an executor's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:  # Only glibc has it.
        trim(0)


def text_batches(frames: Iterable[pd.DataFrame], chars: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into slices of about `chars` characters. NULL texts become empty ones."""
    for frame in frames:
        frame, rows = frame.reset_index(drop=True), None
        frame["text"] = frame["text"].fillna("")
        part = frame["text"].str.len().cumsum() // chars
        for _, rows in frame.groupby(part, sort=False):
            yield rows.reset_index(drop=True)
        del frame, part, rows
        give_back_memory()


def from_texts(make: Callable[[], Callable[[list[str]], pd.DataFrame]], schema: str, chars: int = BATCH_CHARS) -> Column:
    """A struct of `schema` for each value of the column `text`, computed for many texts at once.

    `make` is called once per task and gives the function that turns texts into rows. NULL texts are empty ones. The
    other columns of the table stay in Spark.
    """

    @F.pandas_udf(schema)
    def compute(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = make()
        for texts in columns:
            parts = [function(rows["text"].tolist()) for rows in text_batches([texts.to_frame("text")], chars)]
            yield pd.concat(parts, ignore_index=True) if parts else function([])

    # Spark may copy a deterministic expression into a filter and so compute it twice, in twice as many Python workers.
    return compute.asNondeterministic()(F.col("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: later steps survive the loss of executors without computing the table again. Python steps of
    the table get frames of up to `FRAME_ROWS` rows.
    """
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, rows = scratch_path(spark, name), spark.conf.get(setting)
    if not 0 < int(rows) <= FRAME_ROWS:
        spark.conf.set(setting, str(FRAME_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, rows)
    return spark.read.schema(df.schema).parquet(path)
