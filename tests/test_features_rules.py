"""Daily feature rules on hand-built rows: mean of means, macro join, upsert, label."""

import datetime

from pyspark.sql import functions as F

from riskwire.operators import features as feat
from riskwire.schemas import FEATURES
from riskwire.sources.tables import SnapshotTable
from riskwire.session import new_work_dir

D1, D2, D3 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2), datetime.date(2024, 1, 3)


def test_mean_of_means_ignores_null_country(spark):
    scored = spark.createDataFrame(
        [(D1, "gb", 1.0), (D1, "gb", 1.0), (D1, "gb", 1.0), (D1, "ke", -1.0), (D1, None, 1.0), (None, "gb", 1.0)],
        "date date, country string, score double")
    daily = feat.daily_sentiment(feat.daily_country_sentiment(scored)).collect()
    assert [(r.date, r.sentiment_score, r.countries) for r in daily] == [(D1, 0.0, 2)]


def test_macro_join_missing_day_and_empty_table(spark):
    daily = spark.createDataFrame([(D1, 0.5), (D2, 0.1)], "date date, sentiment_score double")
    macro = spark.createDataFrame([(D1, 1.0, 2.0, 3.0)], "date date, gdp double, unemployment double, cpi double")
    got = {r.date: (r.gdp, r.unemployment, r.cpi) for r in feat.join_macro(daily, macro).collect()}
    assert got == {D1: (1.0, 2.0, 3.0), D2: (None, None, None)}
    empty = spark.createDataFrame([], "date date, gdp double, unemployment double, cpi double")
    got = {r.date: (r.gdp, r.unemployment, r.cpi) for r in feat.join_macro(daily, empty).collect()}
    assert got == {D1: (0.0, 0.0, 0.0), D2: (0.0, 0.0, 0.0)}


def test_read_macro_latest_release_wins_whole(spark):
    rows = [("2024-01-01", 1.0, 5.0, 2.0, datetime.datetime(2024, 1, 2)),
            ("2024-01-01", float("nan"), None, 2.5, datetime.datetime(2024, 1, 5)),
            ("2024-13-01", 9.0, 9.0, 9.0, datetime.datetime(2024, 1, 5)),
            ("2024-01-02", 2.0, 6.0, 3.0, datetime.datetime(2024, 1, 3))]
    df = spark.createDataFrame(rows, "date string, gdp double, unemployment double, cpi double, released_at timestamp_ntz")
    got = {r.date: (r.gdp, r.unemployment, r.cpi) for r in feat.read_macro(df).collect()}
    assert got == {D1: (None, None, 2.5), D2: (2.0, 6.0, 3.0)}


def test_upsert_new_row_wins_whole_and_is_idempotent(spark):
    stored = spark.createDataFrame([(D1, 0.1, 1.0, 1.0, 1.0), (D2, 0.2, 1.0, 1.0, 1.0)], FEATURES)
    new = spark.createDataFrame([(D2, 0.5, None, None, None), (D3, 0.3, 2.0, 2.0, 2.0)], FEATURES)
    once = feat.upsert_by_date(stored, new)
    twice = feat.upsert_by_date(once, new)
    want = {D1: 0.1, D2: 0.5, D3: 0.3}
    assert {r.date: r.sentiment_score for r in once.collect()} == want
    assert sorted(once.collect()) == sorted(twice.collect())
    assert [r.gdp for r in once.where(F.col("date") == D2).collect()] == [None]


def test_risk_label_reads_null_as_zero_inside_formula(spark):
    df = spark.createDataFrame([(D1, 0.5, 2.0, None, 3.0)], FEATURES)
    r = feat.risk_score(df).first()
    assert abs(r.risk_score - 0.1) < 1e-12 and r.unemployment is None
    assert feat.complete_rows(feat.risk_score(df)).count() == 0


def test_conform_features_fills_absent_measures(spark):
    df = spark.createDataFrame([(D1, 0.4, "x")], "date date, sentiment_score double, extra string")
    r = feat.conform_features(df)
    assert r.columns == ["date", "sentiment_score", "gdp", "unemployment", "cpi"]
    assert r.first()[2:] == (0.0, 0.0, 0.0)


def test_snapshot_table_versions(spark):
    tab = SnapshotTable(spark, new_work_dir(spark, "t"), FEATURES)
    assert tab.read().count() == 0
    tab.commit(spark.createDataFrame([(D1, 0.1, 1.0, 1.0, 1.0)], FEATURES))
    tab.commit(feat.upsert_by_date(tab.read(), spark.createDataFrame([(D2, 0.2, 1.0, 1.0, 1.0)], FEATURES)))
    assert tab.current()[0] == 1
    assert sorted(r.date for r in tab.read().collect()) == [D1, D2]


def test_features_hold_only_what_was_known_on_their_day(spark):
    articles = [(D1, "us", "2024-01-01T23:00:00", 0.5), (D1, "us", "2024-01-02T00:00:00", -0.5), (D2, "us", "2024-01-03", 1.0),
                (D3, "us", None, 0.2), (None, "us", "2024-01-01", 0.2)]
    scored = spark.createDataFrame(articles, "date date, country string, batch_timestamp string, score double")
    at = datetime.datetime
    macro = [("2024-01-01", 1.0, 5.0, 2.0, at(2024, 1, 2, 9)), ("2024-01-01", 3.0, None, float("nan"), at(2024, 1, 3, 8)),
             ("2023-12-31", 9.0, 9.0, 9.0, at(2024, 1, 3, 10)), ("2024-01-09", 7.0, 7.0, 7.0, at(2024, 1, 1))]
    macro = spark.createDataFrame(macro, "date string, gdp double, unemployment double, cpi double, released_at timestamp_ntz")
    out = {r.date: r for r in feat.point_in_time_features(scored, macro).collect()}
    assert [tuple(out[d])[2:8] for d in (D1, D2, D3)] == [
        (0.5, 1, None, None, None, None), (None, 0, D1, 1.0, 5.0, 2.0), (None, 0, D1, 3.0, None, None)]
    assert out[D1].risk_score == 0.4 * 0.0 - 0.2 * 3.0  # with the later batch and the revision
