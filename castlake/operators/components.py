"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.session import new_run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose columns a and b have one type,
    long or string.

    ``component`` is the smallest node that can be reached. Alternates two steps that keep
    components whole: every node hangs its larger neighbours, then its smaller ones, on the
    smallest node it sees. The edges end as stars after a number of turns that grows with
    the logarithm of the size. Each turn is written to the shared folder and read back.
    """
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "components")
    schema = f"a {dict(edges.dtypes)['a']}, b {dict(edges.dtypes)['a']}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.schema(schema).parquet(os.path.join(folder, name))

    # Each edge as (larger, smaller).
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(),
                   "edges-0")
    turn, state = 0, None
    while True:
        print_of_edges = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if print_of_edges == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state, turn = print_of_edges, turn + 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = stored(hung.distinct(), f"large-{turn}")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        small = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(lowest.select("a", "low")).distinct(), f"edges-{turn}")
