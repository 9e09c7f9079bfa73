"""Usage analytics over the interaction and feedback logs.

Every report is a hash aggregate with map-side partial aggregation, so only one
row per group and partition crosses the network; none groups by session, so the
hot session of the log does not concentrate work in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwire.functions.dates import truncate_to_hour
from riskwire.functions.numeric import nan_to_null
from riskwire.operators.ordering import rolling_mean


def metric_summary(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row: requests, mean latency, success rate, mean ratings, recommend rate.

    Both logs are stacked into one input and reduced by a single global aggregate,
    so each log is scanned once and no join is needed. Without interactions the
    request measures are 0; without feedback the rating measures are NULL.
    """
    null_d = F.lit(None).cast("double")
    i = interactions.select(F.lit(1).alias("_req"), nan_to_null(F.col("latency_ms")).alias("_lat"),
                            F.col("success").cast("double").alias("_ok"),
                            null_d.alias("_use"), null_d.alias("_acc"), null_d.alias("_rec"))
    f = feedback.select(F.lit(0).alias("_req"), null_d.alias("_lat"), null_d.alias("_ok"),
                        F.col("usability_rating").cast("double").alias("_use"),
                        F.col("accuracy_rating").cast("double").alias("_acc"),
                        F.col("would_recommend").cast("double").alias("_rec"))
    agg = i.unionByName(f).agg(F.sum("_req").cast("bigint").alias("requests"),
                               F.avg("_lat").alias("_lat"), F.avg("_ok").alias("_ok"),
                               F.avg("_use").alias("avg_usability"), F.avg("_acc").alias("avg_accuracy"),
                               F.avg("_rec").alias("recommend_rate"))
    none = F.coalesce(F.col("requests"), F.lit(0)) == 0
    return agg.select(F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      F.when(none, 0.0).otherwise(F.col("_lat")).alias("avg_latency_ms"),
                      F.when(none, 0.0).otherwise(F.col("_ok")).alias("success_rate"),
                      "avg_usability", "avg_accuracy", "recommend_rate")


def hourly_requests(interactions: DataFrame) -> DataFrame:
    """Requests per clock hour; hours without requests are absent."""
    return (interactions.where(F.col("timestamp").isNotNull())
            .groupBy(truncate_to_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests")))


def usage_by(interactions: DataFrame, key: str, tokens: bool = False) -> DataFrame:
    """Request count, mean latency and success rate per non-NULL ``key``."""
    aggs = [F.count(F.lit(1)).alias("requests"),
            F.avg(nan_to_null(F.col("latency_ms"))).alias("avg_latency_ms"),
            F.avg(F.col("success").cast("double")).alias("success_rate")]
    if tokens:
        aggs += [F.avg(F.col("input_tokens").cast("double")).alias("avg_input_tokens"),
                 F.avg(F.col("output_tokens").cast("double")).alias("avg_output_tokens")]
    return interactions.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def nice_step(span: float, max_bins: int = 30) -> float:
    """Smallest 1, 2 or 5 times a power of ten with span / step <= max_bins."""
    if span <= 0:
        return 0.0
    k = math.floor(math.log10(span / max_bins)) - 1
    while True:
        for m in (1, 2, 5):
            step = m * 10.0 ** k
            if span / step <= max_bins + 1e-12:
                return step
        k += 1


def latency_histogram(interactions: DataFrame, max_bins: int = 30, col: str = "latency_ms") -> DataFrame:
    """Counts of non-missing latencies in at most ``max_bins`` round-width bins.

    One small aggregate finds the range; the bin width derived from those two
    numbers is a literal of the counting aggregate.
    """
    x = nan_to_null(F.col(col))
    vals = interactions.select(x.alias("x")).where(F.col("x").isNotNull())
    lo_hi = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = interactions.sparkSession
    schema = "bin_start double, bin_end double, count bigint"
    if lo_hi is None or lo_hi.lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo_hi.lo), float(lo_hi.hi)
    if hi == lo:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(lo).alias("bin_start"), F.lit(lo).alias("bin_end"), "count")
    step = nice_step(hi - lo, max_bins)
    last = math.ceil(hi / step) - 1
    k = F.least(F.floor(F.col("x") / F.lit(step)), F.lit(last))
    return (vals.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("count"))
            .select((F.col("k") * F.lit(step)).alias("bin_start"),
                    ((F.col("k") + 1) * F.lit(step)).alias("bin_end"), "count"))


def melt_ratings(feedback: DataFrame) -> DataFrame:
    """Two rows per feedback row: (id, metric, rating); NULL ratings kept."""
    return feedback.unpivot("id", ["usability_rating", "accuracy_rating"], "metric", "rating") \
        .select("id", "metric", F.col("rating").cast("bigint").alias("rating"))


def rating_histogram(feedback: DataFrame) -> DataFrame:
    """Rows per (metric, rating); every rating value is its own bin."""
    return (melt_ratings(feedback).where(F.col("rating").isNotNull())
            .groupBy("metric", "rating").agg(F.count(F.lit(1)).alias("count")))


def tokens_vs_latency(interactions: DataFrame, token_width: float | None = None,
                      latency_width: float | None = None) -> DataFrame:
    """Point counts per (model, input tokens, latency), optionally binned by width."""
    lat = nan_to_null(F.col("latency_ms"))
    tok = F.col("input_tokens")
    if token_width:
        tok = (F.floor(tok / F.lit(token_width)) * F.lit(token_width)).cast("bigint")
    if latency_width:
        lat = F.floor(lat / F.lit(latency_width)) * F.lit(latency_width)
    return (interactions.select("model_name", tok.alias("input_tokens"), lat.cast("double").alias("latency_ms"))
            .where(F.col("input_tokens").isNotNull() & F.col("latency_ms").isNotNull())
            .groupBy("model_name", "input_tokens", "latency_ms").agg(F.count(F.lit(1)).alias("points")))


def usability_vs_accuracy(feedback: DataFrame) -> DataFrame:
    """Feedback rows per (feature, usability, accuracy) with both ratings present."""
    return (feedback.where(F.col("usability_rating").isNotNull() & F.col("accuracy_rating").isNotNull())
            .groupBy("feature", "usability_rating", "accuracy_rating")
            .agg(F.count(F.lit(1)).alias("points")))


def rolling_success_rate(interactions: DataFrame, frame: int = 20) -> DataFrame:
    """Mean success over each request and the ``frame - 1`` before it in id order,
    labelled by the request's clock hour."""
    base = interactions.select("id", "timestamp", F.col("success").cast("double").alias("success"))
    rolled = rolling_mean(base, "id", "success", frame, out="success_rate")
    return rolled.select("id", truncate_to_hour("timestamp").alias("hour"), "success_rate")


def recent_feedback(feedback: DataFrame) -> DataFrame:
    """All feedback, newest first (NULL times last), ties by id."""
    return feedback.orderBy(F.desc_nulls_last("timestamp"), F.asc("id"))


def first_rows(df: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, in key order (a top-k, not a sort)."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def session_cohorts(interactions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Requests and ratings of the sessions that began in one week, for each week since.

    cohort is the Monday of the week of a session's earliest request, week the number of
    weeks from there on (negative for ratings given before it). Both logs are first reduced
    to a row per session and week, so a busy session is no heavier than others from then on.
    Rows without a session or time, and ratings of sessions without requests, are left out.
    """
    ratings = {"usability_rating": "avg_usability", "accuracy_rating": "avg_accuracy", "would_recommend": "recommend_rate"}
    monday = F.trunc(F.to_date("timestamp"), "week").alias("monday")
    requests = interactions.groupBy("session_id", monday).agg(F.count(F.lit(1)).alias("requests"))
    rated = feedback.groupBy("session_id", monday).agg(
        F.count(F.lit(1)).alias("ratings"), *[F.sum(c).alias(f"{c}_sum") for c in ratings], *[F.count(c).alias(f"{c}_count") for c in ratings])
    weeks = requests.unionByName(rated, allowMissingColumns=True).where("session_id is not null and monday is not null")
    first_request = F.min(F.when(F.col("requests").isNotNull(), F.col("monday"))).over(Window.partitionBy("session_id"))
    return (weeks.withColumn("cohort", first_request).where("cohort is not null")
            .groupBy("cohort", (F.date_diff("monday", "cohort") / 7).cast("int").alias("week"))
            .agg(F.count("requests").alias("sessions"), F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
                 F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
                 *[F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(name) for c, name in ratings.items()]))
