"""Prepare a corpus for training: filter, deduplicate and pack the table ``documents``.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run`` writes every
stage's result to the shared folder and reads it back for the next one, so a lost executor
costs no more than part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from castlake.llm import stages
from castlake.session import new_run_folder

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("drop exact duplicates", stages.drop_exact_duplicates),
    ("keep one of each group of near duplicates", stages.drop_near_duplicates),
    ("cut repeated passages", stages.cut_repeated_passages),
    ("pack into sequences", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir`` that are fit for training."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
