"""The operators applied to whole tables of a folder, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import (byte_bpe, exact_dedup, html_text, jaccard_join, license_scan, nearest,
                           packing, ranked_search, repeated_text, sharding, token_counts, toxicity)
from castlake.session import new_run_folder

# Documents whose id has this remainder are held out from training.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, false)"
TOXIC_FROM = 0.3
TOKEN_LIMIT = 4096
SHARDS = 24


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, sf_dir, "labels").where(f"not {HELD_OUT}"))
    return toxicity.score(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays for its text. Starts from an empty index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.DigestIndex(spark, new_run_folder(spark, "digest-index"), buckets)
    return exact_dedup.mark_duplicates(_table(spark, sf_dir, "documents"), index, "documents")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs).select("doc_id", "ids"))
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is covered by 200-byte passages found elsewhere too."""
    docs = repeated_text.cut_repeated_text(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"),
                       (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of a model."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page."""
    pages = html_text.extract_main_text(_table(spark, sf_dir, "pages"), html_text.default_model())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector."""
    return nearest.nearest(_table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 on four-word shingles."""
    groups = jaccard_join.similar_groups(_table(spark, sf_dir, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards of equal row counts, equal texts together where they fit."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, sf_dir, "documents").select(
        F.monotonically_increasing_id().alias("node"), "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("key"))
    folder = new_run_folder(spark, "document-shards")
    rows.write.parquet(folder)                     # fixes the row numbers
    rows = spark.read.schema(rows.schema).parquet(folder)
    placed = sharding.assign_shards(rows, rows, SHARDS)
    return rows.join(placed, "node").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    index = ranked_search.build_index(_table(spark, sf_dir, "documents"), new_run_folder(spark, "search-index"))
    return ranked_search.search(spark, index, _table(spark, sf_dir, "benchmark"))


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements of every document: places of the base phrases, and all labels."""
    found = license_scan.find_licenses(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("findings", lambda x: x["base"])
    kept = F.filter("findings", lambda x: x["base"] | x["kept"])
    starts = F.transform(base, lambda x: x["first_word"])

    def labels(findings):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["label"]))), ",")

    strength = F.array_max(F.transform(kept, lambda x: license_scan.weight(x["priority"])))
    return found.select("document.doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(kept).alias("labels"),
                        F.coalesce(strength, F.lit(0.0)).alias("score"))
