"""Find licence statements in texts by ordered signature rules.

A text is reduced to its words. Only words that a rule hangs on are looked at further: each
comes with the few words around it, is joined with the rules for that word, and a rule's
pattern is tried if the word that gates it is near. Of overlapping findings, one that lies
within a better or an earlier one is dropped. All of it is built from DataFrame functions.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.llm.license_rules import WEIGHTS, Rule, rules
from castlake.session import new_run_folder

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words that a pattern can span.
LONGEST = 20
_SCHEMA = ("array<struct<anchor:string,lead:int,gate:string,pattern:string,label:string,"
           "priority:int,base:boolean,rule:int>>")


def rule_table(spark: SparkSession, known: list[Rule]) -> DataFrame:
    """The rules as a table of one row each, numbered in their order."""
    rows = [r._asdict() | {"pattern": f"^(?i:{r.pattern})(?= |$)", "rule": i} for i, r in enumerate(known)]
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), _SCHEMA)))


def find_licenses(docs: DataFrame, text: str = "text", known: list[Rule] | None = None) -> DataFrame:
    """Licence statements of every document, read from its whole text.

    Returns all input columns as the struct ``document`` without the text, and n_words and
    ``findings``: an array of (first_word, last_word, label, priority, base, kept), ordered by
    place, where words count from 0 and ``kept`` is false for a finding within a better one.

    Null and empty texts have no words and no findings. Repeated rows each get their own. A
    text's words are held in memory at once, some 60 bytes for each.
    """
    spark = docs.sparkSession
    known = rules() if known is None else known
    folder = new_run_folder(spark, "license-scan")
    most = max((r.lead for r in known), default=0)
    anchors = sorted({r.anchor for r in known})

    words = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("document"),
                        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    # No anchor has a k, the one letter that a character beyond ASCII turns into in lower case.
    places = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(anchors), i)))

    def around(at):
        first = F.greatest(at - most, F.lit(0))
        return F.struct(at.alias("at"), F.lower(F.col("words")[at]).alias("anchor"), (at - first).alias("before"),
                        F.slice("words", first + 1, most + LONGEST).alias("near"))

    rows = words.select(F.monotonically_increasing_id().alias("row"), "document",
                        F.size("words").cast("long").alias("n_words"), F.transform(places, around).alias("places"))
    rows.write.parquet(os.path.join(folder, "places"))          # fixes the row numbers
    rows = spark.read.schema(rows.schema).parquet(os.path.join(folder, "places"))

    near = rows.select("row", F.inline("places")).withColumn("around", F.lower(F.array_join("near", " ")))
    tried = near.join(F.broadcast(rule_table(spark, known)), "anchor") \
        .where((F.col("before") >= F.col("lead")) & F.col("around").contains(F.col("gate"))) \
        .withColumn("start", F.col("before") - F.col("lead")) \
        .withColumn("part", F.array_join(F.slice("near", F.col("start") + 1, LONGEST), " ")) \
        .withColumn("match", F.expr("regexp_extract(part, pattern, 0)")).where("match <> ''")
    first = (F.col("at") - F.col("lead")).cast("long")
    found = tried.select("row", first.alias("first_word"),
                         (first + F.size(F.split("match", " ")) - 1).alias("last_word"),
                         "label", "priority", "base", "rule")

    # Findings before this one start no later; one of them that ends no sooner contains it.
    earlier = Window.partitionBy("row").orderBy("first_word", F.desc("last_word"), "priority", "rule") \
        .rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.when(F.col("priority") == p, F.max(F.when(F.col("priority") <= p, F.col("last_word"))).over(earlier))
             for p in WEIGHTS]
    found = found.withColumn("kept", F.coalesce(F.coalesce(*reach) < F.col("last_word"), F.lit(True)))
    findings = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "first_word", "last_word", "label", "priority", "base", "kept"))).alias("findings"))
    return rows.select("row", "document", "n_words").join(findings, "row", "left").select(
        "document", "n_words", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType))
        .alias("findings"))


def weight(priority: Column) -> Column:
    """How much a finding says about the licence of its document, from 0 to 1."""
    return F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair])[priority]
