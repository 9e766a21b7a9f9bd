"""Line files: batch scans and file streams, one row per line.

Lines are split on ``\\n`` only, so a ``\\r`` that a producer left at the end
of a line is kept as data.  Folders laid out as ``source=<name>/...`` carry the
source name as a column through partition discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, partition_columns: dict[str, str] | None = None) -> DataFrame:
    """A folder of UTF-8 text files as ``line`` rows.

    ``partition_columns`` (name -> SQL type) declares ``name=value`` folders
    with their types, so a source name that looks like a date or a number
    stays text instead of being inferred.
    """
    reader = spark.read.option("lineSep", "\n")
    if partition_columns:
        schema = "value string" + "".join(f", {n} {t}" for n, t in partition_columns.items())
        reader = reader.schema(schema)
    return reader.text(path).withColumnRenamed("value", "line")


def stream_lines(
    spark: SparkSession,
    path: str,
    partition_columns: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A watched folder of text files as a stream of ``line`` rows.

    New files are picked up as they appear; the query's checkpoint records
    which files were consumed, so a restart neither repeats nor skips one.
    ``partition_columns`` (name -> SQL type) declares ``name=value`` folders.
    A batch is limited by its number of files or by their size in bytes, not by both.
    """
    schema = "value string" + "".join(f", {n} {t}" for n, t in (partition_columns or {}).items())
    reader = spark.readStream.schema(schema).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.text(path).withColumnRenamed("value", "line")
