"""How likely each user is to come back, learnt from what earlier users did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.plans.engagement import MEASURES

FEATURES = ["active", "silence", "age", *MEASURES]


def user_features(engagement: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per identified user active in ``start..end``, what they did, as shares of that time.

    A model learnt on one length of time can so be used on another.
    """
    days = (end - start).days + 1
    last = F.lit(end).cast("date")
    seen = engagement.where((F.col("uuid") != "") & F.col("date").between(start, end))
    return seen.groupBy("uuid").agg(
        (F.count_distinct("date") / days).alias("active"), (F.date_diff(last, F.max("date")) / days).alias("silence"),
        (F.date_diff(last, F.min("date")) / days).alias("age"),
        *[F.log1p(F.greatest(F.sum(m), F.lit(0)) / days).alias(m) for m in MEASURES])


def fit_returns(engagement: DataFrame, start: dt.date, split: dt.date, end: dt.date, path: str) -> None:
    """Learn from the users of ``start..split`` which of them are active after it, up to ``end``.

    The fitted model is written to ``path``. Without any such user no model is written.
    """
    later = engagement.where((F.col("date") > F.lit(split)) & (F.col("date") <= F.lit(end))).select("uuid").distinct()
    rows = user_features(engagement, start, split).join(later.withColumn("back", F.lit(1.0)), "uuid", "left") \
        .fillna(0.0, ["back"]).persist()
    if not rows.isEmpty():
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LogisticRegression(labelCol="back", regParam=0.01)])
        model.fit(rows).save(path)
    rows.unpersist()


def return_scores(engagement: DataFrame, start: dt.date, end: dt.date, path: str | None) -> DataFrame:
    """Score the users of ``start..end`` with a stored model, or all alike if there is none."""
    features = user_features(engagement, start, end)
    if path is None:
        return features.select("uuid", F.lit(0.5).alias("score"))
    scored = PipelineModel.load(path).transform(features)
    return scored.select("uuid", vector_to_array("probability")[1].alias("score"))
