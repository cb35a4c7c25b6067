"""App log folders laid out as ``<root>/YYYY/MM/DD/<file>.log``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from castlake.sinks.files import path_exists


def day_folders(root: str, start: dt.date, end: dt.date) -> list[str]:
    """The dated folders of ``start..end``; reading only these prunes every other day."""
    days = (end - start).days + 1
    return [f"{root.rstrip('/')}/{(start + dt.timedelta(days=i)).strftime('%Y/%m/%d')}"
            for i in range(days)]


def scan_logs(spark: SparkSession, root: str, start: dt.date | None = None,
              end: dt.date | None = None) -> DataFrame:
    """Every line of every file under the dated folders, as ``(log_path, line_no, value)``.

    Files are read in place, recursively, with the file path below the root from the
    reader's metadata. Lines end at a line feed only. Line numbers restart at 1 in each file: a text file
    is split into byte ranges only when large, and the numbering window is
    partitioned by file, so no step sees more than one file's lines. A day
    without a folder has no lines. Without days, everything below the root is read.
    """
    paths = [p for p in (day_folders(root, start, end) if start else [root]) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "log_path string, line_no long, value string")
    # A path is kept from below the root on, whose own name may look like a day.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getRawPath() + "/"
    path = F.col("_metadata.file_path")
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
             .text(paths)
             .select(F.substring(path, F.locate(folder, path) + len(folder), F.length(path)).alias("log_path"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("pos"), "value"))
    order = Window.partitionBy("log_path").orderBy("block", "pos")
    return lines.select("log_path", F.row_number().over(order).cast("long").alias("line_no"),
                        "value")
