"""Risk model jobs: train, predict, measure, explain and log, over the input folder.

Training rows are the complete rows of the labelled daily feature table; the forest
has 100 trees, seed 42 and considers all four features at every split. The default
depth is 10 (MLlib caps depth at 30; the daily grain has a few hundred rows).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwire.operators import explain, forest, views
from riskwire.operators import features as feat
from riskwire.plans import news_jobs
from riskwire.session import new_work_dir, shared_root
from riskwire.sources import exports, runs
from riskwire.sources.tables import if_written, stored

FEATURES = forest.FEATURES
FOREST_PARAMS = dict(num_trees=100, max_depth=10, max_bins=32, seed=42)


def daily_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of the landed inputs (what the batch feature job builds
    into an empty table)."""
    return feat.daily_features_from_country(news_jobs.daily_country_sentiment(spark, tables_dir),
                                            news_jobs.read_macro(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of the labelled daily features, stored once for reuse."""
    return stored(feat.complete_rows(feat.risk_score(daily_feature_table(spark, tables_dir))), "training-rows")


def fit_and_save(spark: SparkSession, rows: DataFrame, name: str = "risk-forest", **kwargs):
    """Fit the forest on ``rows`` and save it; returns (model, path)."""
    if rows.limit(1).count() == 0:
        raise ValueError("no complete training rows")
    model = forest.train(rows, **{**FOREST_PARAMS, **kwargs})
    path = forest.save(model, new_work_dir(spark, name))
    return model, path


def run_log(spark: SparkSession) -> str:
    """The log that all training runs share; it outlasts the jobs."""
    return f"{shared_root(spark)}/riskwire/runs"


def train_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and log the risk forest; one row with training rows, MAE and R²."""
    rows = training_rows(spark, tables_dir)
    model, path = fit_and_save(spark, rows)
    metrics = stored(views.regression_metrics(forest.predict(model, rows), "risk_score", "predicted_risk"), "metrics")
    m = metrics.first()
    runs.record_run(spark, run_log(spark), path,
                    {"rows": m.rows, "mae": m.mae, "r2": m.r2}, {"model": path})
    return metrics


def predict_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row with its label and the forest's prediction, written as a table."""
    rows = training_rows(spark, tables_dir)
    model, _ = fit_and_save(spark, rows)
    out = forest.predict(model, rows).select("date", "risk_score", "predicted_risk")
    path = new_work_dir(spark, "predictions")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forest_leaves(spark: SparkSession, model_path: str) -> DataFrame:
    """The leaf table of a saved pipeline's forest, written beside the model once."""
    path = f"{model_path}/leaves"
    known = if_written(lambda: spark.read.schema(explain.LEAF_SCHEMA).parquet(path))
    if known is not None:
        return known
    stage = [p for p in _stage_paths(spark, model_path) if "RandomForest" in p][0]
    explain.leaf_table(spark, stage, len(FEATURES)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    model, path = fit_and_save(spark, rows)
    leaves = forest_leaves(spark, path)
    num_trees = forest.forest_of(model).getNumTrees
    contrib = explain.shap_values(rows, leaves, FEATURES, "date", num_trees)
    out = new_work_dir(spark, "shap-values")
    contrib.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _stage_paths(spark: SparkSession, model_path: str) -> list[str]:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .load(f"{model_path}/stages").select("path").collect()
    stages = set()
    for r in files:
        p = r.path
        i = p.find("/stages/")
        if i >= 0:
            stage = p[i + len("/stages/"):].split("/")[0]
            stages.add(p[:i] + "/stages/" + stage)
    return sorted(stages)


def shap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (date, feature) Shapley contributions of the trained forest and the base value."""
    return _contributions(spark, tables_dir)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four features ranked by mean absolute contribution."""
    return explain.feature_importance(_contributions(spark, tables_dir))


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: spread of contributions and their covariance with the value."""
    return explain.shap_summary(_contributions(spark, tables_dir))


def explain_rows(spark: SparkSession, tables_dir: str, dates=None, max_display: int = 10) -> DataFrame:
    """Waterfall of the chosen dates (default: the earliest date)."""
    return explain.explain_rows(_contributions(spark, tables_dir), "date", dates, max_display)


def country_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of the labelled features per date and country."""
    country = feat.country_features_from(news_jobs.daily_country_sentiment(spark, tables_dir),
                                         news_jobs.read_macro(spark, tables_dir))
    return feat.complete_rows(country, columns=(*FEATURES, "risk_score"))


def train_country_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest at the (date, country) grain; every country-day with its prediction."""
    rows = stored(country_training_rows(spark, tables_dir), "country-training-rows")
    model, _ = fit_and_save(spark, rows, "country-risk-forest")
    return forest.predict(model, rows).select("date", "country", "risk_score", "predicted_risk")


def score_headlines(spark: SparkSession, tables_dir: str, model_version: str = "v1", export: str | None = None) -> DataFrame:
    """Every distinct headline with its sentiment, the macro values of its date and the risk predicted from them.

    The rows replace those of the same ``model_version`` in ``export``, the dashboard's input (a
    new folder by default), and leave other versions there as they are; without any headline all
    stay. A headline that lacks one of the four values has no predicted risk. Articles are
    scored once, for the model's training rows and for the headlines.
    """
    articles = stored(news_jobs.scored_headlines(spark, tables_dir), "scored-headlines")
    macro = news_jobs.read_macro(spark, tables_dir)
    rows = stored(feat.complete_rows(feat.country_features_from(feat.daily_country_sentiment(articles), macro),
                                     columns=(*FEATURES, "risk_score")), "country-training-rows")
    headlines = feat.join_macro(articles.dropDuplicates(["digest"]).withColumnRenamed("score", "sentiment_score"), macro)
    if rows.isEmpty():  # then no headline has all four values
        scored = headlines.withColumn("predicted_risk", F.lit(None).cast("double"))
    else:
        scored = forest.predict_known(fit_and_save(spark, rows, "country-risk-forest")[0], headlines)
    out = scored.select("country", "title", "url", "date", *FEATURES, F.col("predicted_risk").alias("risk_score"),
                        F.lit(model_version).alias("model_version"))
    path = export or new_work_dir(spark, "dashboard-input")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(path)
    return spark.read.schema(out.schema).parquet(path).where(F.col("model_version") == model_version)


BACKTEST_SCHEMA = "date date, country string, risk_score double, baseline_risk double, predicted_risk double"


def backtest(rows: DataFrame, parallelism: int = 8) -> DataFrame:
    """Predictions for each month of ``rows`` by a forest that has seen only earlier months.

    ``rows`` are labelled training rows per date and country. baseline_risk is the mean
    label of the earlier months. The first month has nothing to learn from and is left out.
    Up to ``parallelism`` forests are fitted at a time, each in as many tasks as its rows need.
    """
    spark = rows.sparkSession
    path, out = new_work_dir(spark, "backtest-rows"), new_work_dir(spark, "backtest")
    monthly = rows.withColumn("month", F.trunc("date", "month"))
    monthly.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    monthly = spark.read.schema(monthly.schema).parquet(path)
    sizes = monthly.groupBy("month").count().sort("month").collect()
    months = [(r.month, before) for r, before in zip(sizes[1:], accumulate(r["count"] for r in sizes), strict=False)]

    def predict(start: date, known: int) -> None:
        past, tasks = monthly.where(F.col("month") < F.lit(start)), forest.tasks_for(known)
        # The same rows in the same tasks and order, whatever later months hold: so sampling gives the same forest.
        past = (past.coalesce(1) if tasks == 1 else past.repartition(tasks, "date", "country")).sortWithinPartitions("date", "country")
        mean = past.agg(F.avg("risk_score")).first()[0]
        model = forest.train(past, **FOREST_PARAMS)
        (forest.predict(model, monthly.where(F.col("month") == F.lit(start)))
         .select("date", "country", "risk_score", F.lit(mean).alias("baseline_risk"), "predicted_risk")
         .write.parquet(f"{out}/month={start:%Y-%m}"))

    if not months:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(lambda m: predict(*m), months))
    return spark.read.schema(BACKTEST_SCHEMA).parquet(*(f"{out}/month={m:%Y-%m}" for m, _ in months))


def backtest_errors(tested: DataFrame) -> DataFrame:
    """Per month: rows, and MAE and R² of the model and of the baseline."""
    monthly = tested.withColumn("month", F.trunc("date", "month"))
    base = views.regression_metrics(monthly, "risk_score", "baseline_risk", by=("month",))
    return views.regression_metrics(monthly, "risk_score", "predicted_risk", by=("month",)).join(
        base.select("month", F.col("mae").alias("baseline_mae"), F.col("r2").alias("baseline_r2")), "month")


def backtest_risk_model(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """The country-level model tested on months it hasn't seen; writes the errors per
    month to ``report`` (a new folder by default)."""
    tested = backtest(country_training_rows(spark, tables_dir))
    backtest_errors(tested).write.parquet(report or new_work_dir(spark, "backtest-errors"))
    return tested


def prediction_sample_roundtrip(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` (actual, predicted) pairs by date, written as JSON records and
    read back with nested fields flattened to dotted names."""
    rows = training_rows(spark, tables_dir)
    model, _ = fit_and_save(spark, rows)
    sample = (forest.predict(model, rows).orderBy("date").limit(n)
              .select(F.col("risk_score").alias("actual"), F.col("predicted_risk").alias("predicted"),
                      F.struct(F.col("date").cast("string").alias("date")).alias("row")))
    path = new_work_dir(spark, "prediction-sample")
    exports.write_records(sample, path)
    return exports.read_records(spark, path)


def refresh_from_features(spark: SparkSession, features: DataFrame, log: str | None = None, run_id: str | None = None) -> DataFrame:
    """Label a feature table, retrain, predict, measure, explain and log the run.

    Each stage's output is written before the next starts, so a failure keeps what was
    already written; the run record says which stage failed and why. Returns that record.
    As ``on_update`` of the feature stream it keeps the model current. A run that the log
    already has under ``run_id`` isn't done again.
    """
    log = log or run_log(spark)
    if run_id and (known := runs.find_run(spark, log, run_id)) is not None:
        return known
    artifacts: dict = {}
    metrics: dict = {}
    status = "ok"
    try:
        rows = stored(feat.complete_rows(feat.risk_score(features)), "training-rows")
        model, artifacts["model"] = fit_and_save(spark, rows)
        predictions = new_work_dir(spark, "predictions")
        forest.predict(model, rows).write.parquet(predictions)
        artifacts["predictions"] = predictions
        m = views.regression_metrics(spark.read.parquet(predictions), "risk_score", "predicted_risk").first()
        metrics = {"rows": m.rows, "mae": m.mae, "r2": m.r2}
        contributions = new_work_dir(spark, "shap-values")
        explain.shap_values(rows, forest_leaves(spark, artifacts["model"]), FEATURES, "date",
                            forest.forest_of(model).getNumTrees).write.parquet(contributions)
        artifacts["shap_values"] = contributions
    except Exception as exc:
        status = f"failed after {sorted(artifacts)}: {type(exc).__name__}: {exc}"
    run_id = runs.record_run(spark, log, artifacts.get("model"), metrics, artifacts, status, run_id)
    return runs.find_run(spark, log, run_id)


def refresh_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the risk model from the landed inputs; returns the run's record."""
    return refresh_from_features(spark, daily_feature_table(spark, tables_dir))


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, append the run to the lasting log and return the newest run of the log."""
    train_risk_model(spark, tables_dir)
    return runs.latest_run(spark, run_log(spark))
