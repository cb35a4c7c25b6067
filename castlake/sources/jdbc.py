"""Relational sources read through Spark's JDBC reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """Read a table (or a ``(SELECT ...) t`` subquery) in parallel slices.

    With ``partition_column`` and bounds, Spark issues ``partitions`` range
    queries at once; filters and column choices written after the read are
    pushed into the SQL it sends.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()
