"""Ratings attributed to the requests they judge.

A rating judges the latest request of its session and feature that isn't later than
itself. Both logs are sorted together by session, feature and time over many tasks. Each
task finds the latest request among its own rows, and the last request before a task's
first row is carried over from a small table with one row per task and session. So one
busy session is spread over as many tasks as its rows fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwire.session import shared_root

KEY = ["session_id", "feature"]
RATINGS = ["usability_rating", "accuracy_rating", "would_recommend"]


def attribute_feedback(feedback: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row per feedback row: its id and ratings, and the judged request's id, model and latency.

    Sessions and features are compared exactly. Of requests at the same time the greatest
    id is the latest. Without such a request its columns are NULL, as for feedback that has
    no session, feature or time.
    """
    shared_root(feedback.sparkSession)
    requests = interactions.dropna(subset=[*KEY, "timestamp"]).select(
        *KEY, "timestamp", F.struct("timestamp", "id", "model_name", "latency_ms").alias("request"))
    ratings = feedback.select(*KEY, "timestamp", F.struct("id", *RATINGS).alias("rating"))
    order = ["timestamp", "is_rating"]
    placed = (requests.unionByName(ratings, allowMissingColumns=True).withColumn("is_rating", F.col("rating").isNotNull())
              .repartitionByRange(*KEY, *order).withColumn("part", F.spark_partition_id()).checkpoint())

    so_far = Window.partitionBy(*KEY, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*KEY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy(*KEY, "part").agg(F.max("request").alias("newest"))
               .select(*KEY, "part", F.max("newest").over(earlier).alias("carried")).where("carried is not null"))
    judged = placed.withColumn("request", F.max("request").over(so_far)).where("is_rating").join(carried, [*KEY, "part"], "left")
    return judged.withColumn("request", F.coalesce("request", "carried")).select(
        F.col("rating.id").alias("id"), F.col("request.id").alias("request_id"), "request.model_name", "request.latency_ms",
        *[f"rating.{c}" for c in RATINGS])


def ratings_by_model(attributed: DataFrame) -> DataFrame:
    """Per model: number of feedback rows, mean ratings and recommend rate; a NULL model has those without a known one."""
    return attributed.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("usability_rating").alias("avg_usability"),
        F.avg("accuracy_rating").alias("avg_accuracy"), F.avg("would_recommend").alias("recommend_rate"))
