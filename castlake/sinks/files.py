"""Writers for date-partitioned tables, dimension versions and reports.

All writes go through Spark's file commit protocol: a task that dies is
retried and only committed task output becomes visible, so a lost executor
never leaves half a day behind.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Rows per output file; bounds file size when one task writes a big day.
MAX_RECORDS_PER_FILE = 5_000_000


def write_days(df: DataFrame, path: str, date_col: str | list[str] = "date",
               fmt: str = "parquet") -> None:
    """Replace the date partitions that ``df`` has rows for; leave all others alone.

    Dynamic partition overwrite makes a re-run of a day idempotent and lets a
    backfill replace exactly its own days. A day whose new result is empty
    has no partition in ``df`` and keeps its stored rows. ``date_col`` may be
    a list, e.g. ``["fact", "date"]`` for a table shared by several loaders.
    """
    cols = [date_col] if isinstance(date_col, str) else list(date_col)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*cols)
     .format(fmt)
     .save(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def replace_days(df: DataFrame, path: str, start: dt.date, end: dt.date | None = None,
                 within: str = "") -> None:
    """Replace all stored days from ``start`` to ``end``: also those ``df`` has no rows for.

    ``within`` names a partition above the date, such as ``fact=plays``. Its column must not
    be in ``df``. The days of ``df`` are counted before it is written, so keep it if it is
    costly to compute.
    """
    spark, folder = df.sparkSession, f"{path}/{within}".rstrip("/")
    stale: set[dt.date] = set()
    if path_exists(spark, folder):
        fs, hadoop_path = _file_system(spark, folder)
        names = [x.getPath().getName() for x in fs.listStatus(hadoop_path)]
        stored = {dt.date.fromisoformat(n[5:]) for n in names if re.fullmatch(r"date=\d{4}-\d\d-\d\d", n)}
        stale = {d for d in stored if d >= start and (end is None or d <= end)}
        stale -= {r["date"] for r in df.select("date").distinct().collect()} if stale else set()
    write_days(df, folder)
    nothing = spark.createDataFrame([], df.drop("date").schema)
    for day in sorted(stale):
        nothing.write.mode("overwrite").parquet(f"{folder}/date={day}")


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to an undated table."""
    df.write.mode("append").format(fmt).save(path)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of a dimension under ``path``; return its folder.

    A dimension that is merged with its own previous contents cannot
    overwrite the files it is reading, so every merge lands in a new
    ``version=<n>`` folder and readers take the highest version.
    """
    version = f"v{int(time.time() * 1000):015d}{uuid.uuid4().hex[:6]}"
    folder = f"{path.rstrip('/')}/version={version}"
    df.write.mode("error").parquet(folder)
    return folder


def read_latest_version(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest finished version of a dimension written by ``write_version``.

    With a ``schema``, a dimension that has no version yet is an empty table.
    """
    folders = []
    if path_exists(spark, path):
        fs, hadoop_path = _file_system(spark, path)
        folders = [str(x.getPath()) for x in fs.listStatus(hadoop_path)
                   if path_exists(spark, f"{x.getPath()}/_SUCCESS")]
    if not folders and schema:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(max(folders) if folders else path)


def _empty_pages(df: DataFrame, path: str, pages: list[str], column: str, fmt: str) -> None:
    """Replace what is stored for any of ``pages`` with nothing, before new rows are written."""
    spark = df.sparkSession
    if path_exists(spark, path):
        fs, hadoop_path = _file_system(spark, path)
        nothing = spark.createDataFrame([], df.drop(column).schema)
        for folder in fs.listStatus(hadoop_path):
            if unquote(folder.getPath().getName()) in {f"{column}={page}" for page in pages}:
                nothing.write.mode("overwrite").format(fmt).save(folder.getPath().toString())


def write_reports(tables: dict[str, DataFrame], root: str, label: str, pages: list[str],
                  partition_col: str = "focus", fmt: str = "parquet") -> dict[str, str]:
    """Write named report tables under ``root/label/<name>``, one folder per focus page.

    Tables with a ``focus`` column are partitioned by it so every focus
    page's output is kept separately. A re-run replaces the ``pages`` it was asked for, also
    those that have no rows any more, and leaves all others alone.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{label}/{name}"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        if partition_col in df.columns:
            writer = writer.partitionBy(partition_col)
            _empty_pages(df, path, pages, partition_col, fmt)
        writer.save(path)
        paths[name] = path
    return paths
