"""SQL tables over JDBC: one parallel scan instead of one query per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dimension(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` ranges of an integer column.

    Without ``bounds`` the column's min and max are read first with a pushed
    down aggregate query.  The split only spreads the read; every row is read
    exactly once whatever the bounds.
    """
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        b = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        if b is None or b["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(b["lo"]), int(b["hi"]))
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
