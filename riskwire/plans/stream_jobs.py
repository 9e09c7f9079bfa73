"""Streaming jobs over a folder of landed tables: each job drains what has landed
(run-once trigger), and returns its result table. Pass ``trigger`` (for example
``{"processingTime": "30 minutes"}``) to keep a job running on a timer instead: the
call then returns once everything landed so far is processed, and the stream keeps
running (see ``spark.streams.active``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from riskwire import schemas
from riskwire.plans import model_jobs
from riskwire.session import new_work_dir, read_table, shared_root
from riskwire.sources import runs
from riskwire.sources.tables import SnapshotTable
from riskwire.streaming import news as news_streams
from riskwire.streaming import usage as usage_streams
from riskwire.streaming.common import table_stream


def _settle(query, trigger: dict | None) -> None:
    """Wait for a run-once stream to finish, or for a timed one to catch up."""
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    else:
        query.processAllAvailable()


def stream_hourly_requests(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Hourly request counts kept current from the interaction log stream."""
    table = SnapshotTable(spark, new_work_dir(spark, "hourly-requests"), usage_streams.HOURLY_SCHEMA)
    q = usage_streams.hourly_requests_stream(
        spark, table_stream(spark, tables_dir, "interactions", schemas.INTERACTIONS), table,
        new_work_dir(spark, "hourly-requests-checkpoint"), trigger=trigger)
    _settle(q, trigger)
    return table.read()


def stream_metric_summary(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """The one-row KPI summary kept current from both log streams."""
    table = SnapshotTable(spark, new_work_dir(spark, "metric-summary"), usage_streams.SUMMARY_SCHEMA)
    q = usage_streams.summary_stream(
        spark, table_stream(spark, tables_dir, "interactions", schemas.INTERACTIONS),
        table_stream(spark, tables_dir, "feedback", schemas.FEEDBACK), table,
        new_work_dir(spark, "metric-summary-checkpoint"), trigger=trigger)
    _settle(q, trigger)
    out = table.read()
    return out


def stream_articles(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """Finance articles appended, normalised, as headline responses land."""
    sink = new_work_dir(spark, "articles")
    q = news_streams.articles_stream(
        table_stream(spark, tables_dir, "headline_responses", schemas.HEADLINE_RESPONSES_TABLE),
        sink, new_work_dir(spark, "articles-checkpoint"), trigger=trigger)
    _settle(q, trigger)
    return spark.read.parquet(sink)


def stream_features(spark: SparkSession, tables_dir: str, trigger: dict | None = None) -> DataFrame:
    """The daily feature table kept current as news batch files land."""
    table = SnapshotTable(spark, new_work_dir(spark, "features"), schemas.FEATURES)
    q = news_streams.features_stream(
        spark, table_stream(spark, tables_dir, "news_batches", schemas.NEWS_BATCH_TABLE),
        lambda: read_table(spark, tables_dir, "macro_daily"), read_table(spark, tables_dir, "sentiment_lexicon"),
        table, new_work_dir(spark, "feature-state"), new_work_dir(spark, "features-checkpoint"),
        trigger=trigger)
    _settle(q, trigger)
    return table.read()


def refresh_home(spark: SparkSession, tables_dir: str) -> str:
    """Where the refresh of the model on these tables keeps its state between calls."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/riskwire/risk-refresh/{name}"


def stream_risk_refresh(spark: SparkSession, tables_dir: str, trigger: dict | None = None,
                        home: str | None = None, log: str | None = None) -> DataFrame:
    """The daily feature table kept current as news batch files land, and the risk model
    retrained after every update; returns the newest successful run's predictions.

    Each call goes on where the last one stopped: the stream's checkpoint, its state and the
    feature table lie in ``home``, by default a fixed folder for each ``tables_dir``. Runs are
    appended to ``log``, by default the one that all training runs share, under the name of
    ``home`` and the number of the micro-batch, so that a replayed one is logged once.
    """
    home = (home or refresh_home(spark, tables_dir)).rstrip("/")
    log, job = log or model_jobs.run_log(spark), home.rsplit("/", 1)[-1]
    q = news_streams.features_stream(
        spark, table_stream(spark, tables_dir, "news_batches", schemas.NEWS_BATCH_TABLE),
        lambda: read_table(spark, tables_dir, "macro_daily"), read_table(spark, tables_dir, "sentiment_lexicon"),
        SnapshotTable(spark, f"{home}/features", schemas.FEATURES), f"{home}/state", f"{home}/checkpoint", trigger=trigger,
        on_update=lambda features, batch_id: model_jobs.refresh_from_features(spark, features, log, f"{job}-{batch_id:06d}"))
    _settle(q, trigger)
    run = runs.latest_run(spark, log, with_artifact="predictions", job=job).first()
    if run is None or run.run_id is None:
        raise ValueError("no run has made predictions yet; the run log has the reasons")
    return spark.read.parquet(run.artifacts["predictions"])
