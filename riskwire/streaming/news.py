"""News streams: normalised finance articles appended as responses land, and the
daily feature table kept current as batch files land.

Articles go to a Parquet file sink, whose commit log with the checkpoint gives
exactly-once appends across restarts. Features keep, as state, the sums and counts
of article scores per (date, country) in a versioned table that also records the
last micro-batch merged into it; a replayed micro-batch (same id) is not merged
again. Each trigger merges the new batch's sums into the state (so the state stays
one row per date and country), rebuilds the touched dates (an article of any age
revises its own date; no watermark drops rows), upserts them, and re-joins every
date to the current macro table, so a macro revision takes effect at the next
trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.operators import features as feat
from riskwire.operators.keywords import DEFAULT_KEYWORDS, filter_keywords
from riskwire.sources import news
from riskwire.sources.tables import SnapshotTable, stored
from riskwire.streaming.common import start

STATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("articles", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def articles_stream(responses: DataFrame, sink: str, checkpoint: str, keywords=DEFAULT_KEYWORDS,
                    trigger: dict | None = None):
    """Start the stream appending kept, normalised articles to the Parquet folder ``sink``."""
    raw = news.parse_headline_responses(responses)
    kept = news.normalize_articles(filter_keywords(raw, keywords))
    return start(kept.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).option("path", sink), trigger)


def features_stream(spark: SparkSession, batches: DataFrame, open_macro: Callable[[], DataFrame], lexicon: DataFrame,
                    table: SnapshotTable, state_path: str, checkpoint: str, trigger: dict | None = None,
                    on_update=None):
    """Start the stream keeping ``table`` equal to the batch feature job over all
    batches read so far. ``open_macro`` opens the macro table; it is called at every
    trigger, since a table opened earlier doesn't show files landed later. ``on_update(features, batch_id)``, if given, runs after each
    committed update (for example to retrain and explain the risk model); its
    failure is reported by the stream, and the committed features stay."""

    state_table = SnapshotTable(spark, state_path, STATE_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        scored = feat.scored_articles(news.explode_batches(batch), lexicon, keep=())
        part = stored(scored.where(F.col("date").isNotNull() & F.col("country").isNotNull())
                      .groupBy("date", "country")
                      .agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("articles")), "micro-batch")
        state = state_table.read()
        last = state.agg(F.max("batch_id")).first()[0]
        if last is None or batch_id > last:
            merged = (state.select("date", "country", "score_sum", "articles").unionByName(part)
                      .groupBy("date", "country")
                      .agg(F.sum("score_sum").alias("score_sum"), F.sum("articles").alias("articles"))
                      .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            state = state_table.commit(merged)
        touched = part.select("date").distinct()
        per_country = (state.join(touched, "date", "left_semi")
                       .select("date", "country", (F.col("score_sum") / F.col("articles")).alias("sentiment_score")))
        daily = per_country.groupBy("date").agg(F.avg("sentiment_score").alias("sentiment_score"))
        known = table.read()
        merged_days = known.select("date", "sentiment_score").join(daily.select("date"), "date", "left_anti") \
            .unionByName(daily)
        if merged_days.isEmpty():
            return
        features = table.commit(feat.conform_features(feat.join_macro(merged_days, feat.read_macro(open_macro()))))
        if on_update is not None:
            on_update(features, batch_id)

    return start(batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update), trigger)
