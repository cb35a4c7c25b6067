"""Exact duplicates of texts, found against a persistent index of text digests.

The index is a table with one row for each known text, bucketed and sorted by digest. New
documents are reduced to one row for each digest, sort-merge joined with the index, which
needs no shuffle of its own, and appended where it lacks them. Everything here is
DataFrame code; texts are read once and never shuffled unless they are asked for.
"""

from __future__ import annotations

import os
from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.session import new_run_folder

INDEX_COLUMNS = "digest string, doc_id long, batch string"


def normalised(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the normalised text in UTF-8, in lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


class DigestIndex:
    """A stored table of text digests with the document and batch that brought each.

    ``folder`` must be one that all executors reach. The number of buckets is part of the
    stored layout: open an index with the number it was created with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.name = f"text_digests_{md5(folder.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({INDEX_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{folder}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add_missing(self, texts: DataFrame) -> None:
        """Append the rows whose digest the index lacks. Repeating the call adds nothing."""
        fresh = texts.join(self.rows().hint("merge"), "digest", "left_anti")
        fresh.select("digest", "doc_id", "batch").repartition(self.buckets, "digest") \
            .write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def _grouped(docs: DataFrame, index: DigestIndex, batch: str, doc_id: str, text: str,
             columns: list[Column]) -> tuple[DataFrame, DataFrame]:
    """The documents numbered by ``row``, and one row for each text with the one that stays."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "exact-dedup")
    digests = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                          text_digest(F.col(text)).alias("digest"),
                          F.monotonically_increasing_id().alias("row"), *columns)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema(df.schema).parquet(os.path.join(folder, name))

    digests = stored(digests, "digests")                     # fixes the row numbers
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    # Stored, as Spark would otherwise join every document with the index before grouping.
    texts = stored(digests.groupBy("digest").agg(F.min(order).alias("first"),
                                                 F.count("*").alias("group_size")), "texts")
    index.add_missing(texts.select("digest", "first.doc_id", F.lit(batch).alias("batch")))
    known = index.rows().select("digest", F.col("doc_id").alias("keep_id"),
                                (F.col("batch") == batch).alias("new"))
    groups = texts.join(known.hint("merge"), "digest").select(
        "digest", "keep_id", "group_size",
        F.when(F.col("new"), F.col("first.row")).alias("kept_row"))
    return digests, stored(groups, "groups")                 # Spark can then split a hot digest


def mark_duplicates(docs: DataFrame, index: DigestIndex, batch: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Mark which documents stay, and add their texts to the index.

    Returns one row for each input row: doc_id, keep_id (document that stays for this text),
    group_size (rows of this batch with the text), kept and text_sha256.

    Of equal texts in the batch the smallest doc_id stays, null ids last; of repeated rows
    with that id exactly one. Texts that an earlier batch brought are dropped, and keep_id
    names the earlier document. Run again with the same ``batch`` name after a failure, it
    gives the same answer. Null texts count as empty; an empty table gives no rows.
    """
    digests, groups = _grouped(docs, index, batch, doc_id, text, [])
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, index: DigestIndex, batch: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The documents that ``mark_duplicates`` keeps, with all their columns.

    They are found by row number, so that many copies of one text don't meet in one task.
    """
    digests, groups = _grouped(docs, index, batch, doc_id, text, [F.struct("*").alias("document")])
    kept = groups.select(F.col("kept_row").alias("row")).where("row is not null")
    return digests.join(kept, "row", "left_semi").select("document.*")
