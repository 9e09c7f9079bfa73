"""Laws of the model jobs on the sf0.01 tables."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from riskwire.plans import model_jobs as mj
from riskwire.plans import news_jobs as nj
from riskwire.sources import runs


def test_contributions_add_up_to_predictions(spark, sf001):
    contrib = mj.shap_values(spark, sf001)
    pred = {r.date: r.predicted_risk for r in mj.predict_risk(spark, sf001).collect()}
    sums = contrib.groupBy("date").agg((F.first("base_value") + F.sum("phi")).alias("total")).collect()
    assert len(sums) == len(pred)
    for r in sums:
        assert r.total == pytest.approx(pred[r.date], rel=1e-9)
    last = mj.explain_rows(spark, sf001).orderBy(F.desc("step")).first()
    assert last.running == pytest.approx(pred[last.date], rel=1e-9)


def test_run_log_outlasts_jobs_and_returns_the_newest(spark, sf001):
    first = mj.refresh_model(spark, sf001).first()
    assert first.status == "ok" and first.metrics["r2"] >= 0.8
    assert set(first.artifacts) == {"model", "predictions", "shap_values"}
    second = mj.latest_run(spark, sf001).first()
    assert second.run_id != first.run_id and second.finished_at > first.finished_at
    assert {first.run_id, second.run_id} <= {r.run_id for r in runs.read_runs(spark, mj.run_log(spark)).collect()}


def test_prediction_sample_is_flattened(spark, sf001):
    df = mj.prediction_sample_roundtrip(spark, sf001)
    assert df.columns == ["actual", "predicted", "row.date"]
    assert df.count() == 5


def test_backtest_learns_from_earlier_months_only(spark):
    rnd = random.Random(6)
    days = [datetime.date(2024, m, d) for m in (1, 2, 4) for d in range(1, 29)]
    rows = [(d, c, *(rnd.gauss(0, 1) for _ in range(4)), rnd.gauss(0, 1)) for d in days for c in ("us", "gb")]
    table = spark.createDataFrame(rows, "date date, country string, sentiment_score double, gdp double, unemployment double, cpi double, risk_score double")

    def tested(df):
        return {(r.date, r.country): r for r in mj.backtest(df).collect()}

    got = tested(table)
    assert sorted(got) == sorted((d, c) for d in days for c in ("us", "gb") if d.month > 1)
    for (day, _), r in got.items():
        past = [x[-1] for x in rows if x[0] < day.replace(day=1)]
        assert r.baseline_risk == pytest.approx(sum(past) / len(past)) and min(past) <= r.predicted_risk <= max(past)
    # April's rows say nothing about February's predictions.
    without = tested(table.where("date < '2024-04-01'"))
    assert without == {k: r for k, r in got.items() if k[0].month == 2}
    errors = mj.backtest_errors(mj.backtest(table)).collect()
    assert [e.rows for e in errors] == [56, 56] and all(e.mae > 0 and e.baseline_mae > 0 for e in errors)
    assert mj.backtest(table.limit(0)).count() == 0


def test_scored_headlines_replace_their_version_only(spark, sf001, tmp_path):
    export = str(tmp_path / "export")
    first = mj.score_headlines(spark, sf001, "v1", export).collect()
    mj.score_headlines(spark, sf001, "v2", export)
    again = mj.score_headlines(spark, sf001, "v1", export)
    assert sorted(first, key=str) == sorted(again.collect(), key=str)
    assert {r[0]: r[1] for r in spark.read.parquet(export).groupBy("model_version").count().collect()} == {"v1": len(first), "v2": len(first)}
    assert len(first) == nj.article_archive(spark, sf001).count()
    labels = [r.risk_score for r in mj.country_training_rows(spark, sf001).collect()]
    for r in first:
        complete = None not in (r.sentiment_score, r.gdp, r.unemployment, r.cpi)
        assert (r.risk_score is not None) == complete
        assert not complete or min(labels) - 1e-9 <= r.risk_score <= max(labels) + 1e-9


def test_headlines_without_macro_values_have_no_risk(spark, tmp_path):
    article = ("Bank gains", None, None, "s", "u", "2024-01-01", "us")
    fields = "title string, description string, content string, source string, url string, publishedAt string, country string"
    spark.createDataFrame([("f", "2024-01-01T00:00:00", [article, article])], f"file_name string, timestamp string, articles array<struct<{fields}>>") \
        .write.parquet(str(tmp_path / "news_batches.parquet"))
    spark.createDataFrame([("2024-01-02", 1.0, 1.0, 1.0, datetime.datetime(2024, 1, 2))],
                          "date string, gdp double, unemployment double, cpi double, released_at timestamp_ntz").write.parquet(str(tmp_path / "macro_daily.parquet"))
    spark.createDataFrame([("gains", 2.0)], "token string, valence double").write.parquet(str(tmp_path / "sentiment_lexicon.parquet"))
    row, = mj.score_headlines(spark, str(tmp_path)).collect()
    assert (row.title, row.gdp, row.risk_score) == ("Bank gains", None, None) and row.sentiment_score > 0
