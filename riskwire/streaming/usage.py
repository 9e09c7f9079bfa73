"""Usage metrics kept current as interaction and feedback rows arrive.

Hourly counts keep one row per hour as state, which stays small without a watermark, so
a row of any age counts in its own hour. The KPI summary stacks both logs into one stream and keeps a single global aggregate
(sums and counts) as state. Each trigger upserts the changed rows into a versioned
result table; replaying a micro-batch after a failure writes the same values, so
restarts neither lose nor double count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.functions.dates import truncate_to_hour
from riskwire.functions.numeric import nan_to_null
from riskwire.sources.tables import SnapshotTable
from riskwire.streaming.common import start

HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.TimestampNTZType()),
                              T.StructField("requests", T.LongType())])
SUMMARY_SCHEMA = T.StructType([T.StructField(c, t) for c, t in (
    ("requests", T.LongType()), ("avg_latency_ms", T.DoubleType()), ("success_rate", T.DoubleType()),
    ("avg_usability", T.DoubleType()), ("avg_accuracy", T.DoubleType()), ("recommend_rate", T.DoubleType()))])


def hourly_requests_stream(spark: SparkSession, interactions: DataFrame, table: SnapshotTable,
                           checkpoint: str, trigger: dict | None = None):
    """Start the hourly count stream; returns the running query."""
    counts = (interactions.where(F.col("timestamp").isNotNull())
              .groupBy(truncate_to_hour("timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("requests")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("hour", "requests")
        stored = table.read()
        table.commit(stored.join(changed.select("hour"), "hour", "left_anti").unionByName(changed))

    return start(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(upsert), trigger)


def summary_stream(spark: SparkSession, interactions: DataFrame, feedback: DataFrame, table: SnapshotTable,
                   checkpoint: str, trigger: dict | None = None):
    """Start the one-row KPI summary stream over both logs; returns the running query."""
    null_d = F.lit(None).cast("double")
    i = interactions.select(F.lit(1).alias("_req"), nan_to_null(F.col("latency_ms")).alias("_lat"),
                            F.col("success").cast("double").alias("_ok"),
                            null_d.alias("_use"), null_d.alias("_acc"), null_d.alias("_rec"))
    f = feedback.select(F.lit(0).alias("_req"), null_d.alias("_lat"), null_d.alias("_ok"),
                        F.col("usability_rating").cast("double").alias("_use"),
                        F.col("accuracy_rating").cast("double").alias("_acc"),
                        F.col("would_recommend").cast("double").alias("_rec"))
    state = i.unionByName(f).agg(
        F.sum("_req").alias("requests"), F.sum("_lat").alias("lat_sum"), F.count("_lat").alias("lat_n"),
        F.sum("_ok").alias("ok_sum"), F.count("_ok").alias("ok_n"),
        F.sum("_use").alias("use_sum"), F.count("_use").alias("use_n"),
        F.sum("_acc").alias("acc_sum"), F.count("_acc").alias("acc_n"),
        F.sum("_rec").alias("rec_sum"), F.count("_rec").alias("rec_n"))

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    def publish(batch: DataFrame, batch_id: int) -> None:
        req = F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
        none = req == 0
        row = batch.select(req.alias("requests"),
                           F.when(none, 0.0).otherwise(mean("lat_sum", "lat_n")).alias("avg_latency_ms"),
                           F.when(none, 0.0).otherwise(mean("ok_sum", "ok_n")).alias("success_rate"),
                           mean("use_sum", "use_n").alias("avg_usability"),
                           mean("acc_sum", "acc_n").alias("avg_accuracy"),
                           mean("rec_sum", "rec_n").alias("recommend_rate"))
        table.commit(row)

    return start(state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                 .foreachBatch(publish), trigger)
