"""Stages of a corpus pipeline. Each works on all documents that the one before it kept.

``docs`` has the columns of the table ``documents``: doc_id, text, lang, source and n_chars.
All stages but the last return the same columns; further columns pass through them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import exact_dedup, jaccard_join, packing, repeated_text, toxicity
from castlake.session import new_run_folder

# A document is dropped if it is at least this likely to be toxic. Higher than the mark for
# reporting, since a clean document lost here is lost for good.
TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the table ``labels`` does not find toxic."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels), column="toxicity_score")
    return scored.where(F.col("toxicity_score") < TOXIC_FROM).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, up to white space: the one with the smallest id."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.DigestIndex(spark, new_run_folder(spark, "digest-index"), buckets)
    return exact_dedup.drop_duplicates(docs, index, "corpus")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by a similarity of
    0.8 on five-word shingles. Documents without words stay."""
    groups = jaccard_join.similar_groups(docs, words=5, percent=80)
    dropped = groups.where("n_shingles > 0 and doc_id <> component_id").select("doc_id", "text_key").distinct()
    folder = new_run_folder(spark, "near-duplicates")
    dropped.write.parquet(folder)              # the join then knows how few they are
    dropped = spark.read.schema(dropped.schema).parquet(folder)
    key = F.coalesce(F.xxhash64(docs["text"]), F.lit(0))
    return docs.join(dropped, (docs["doc_id"] == dropped["doc_id"]) & (key == dropped["text_key"]), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes and more that occur anywhere else.

    Characters that a passage covers in part stay whole. A document keeps its row even if
    nothing of its text is left, and a null text stays null.
    """
    rows = docs.select(F.struct("*").dropFields("text").alias("document"), "text")
    cut = repeated_text.cut_repeated_text(rows, whole_characters=True)
    cut = cut.select("document", F.when(F.col("text").isNotNull(), F.col("kept").cast("string")).alias("text"))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[(own[c] if c in own else F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids and places in sequences of 1024."""
    return packing.pack(docs)
