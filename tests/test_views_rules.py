"""Risk view rules: date detection, defaults, filters."""

import datetime

from riskwire.operators import views


def test_conform_finds_date_column_in_any_case_and_adds_defaults(spark):
    df = spark.createDataFrame([("t", "2024-02-03 04:05:06", "x")], "title string, Published_At string, risk_score string")
    r = views.conform_risk_view(df).first()
    assert r.date == datetime.datetime(2024, 2, 3, 4, 5, 6)
    assert (r.risk_score, r.country, r.model_version) == (0.0, "Unknown", "v1")


def test_conform_without_date_column_uses_today(spark):
    df = spark.createDataFrame([("t", 1.5)], "title string, risk_score double")
    r = views.conform_risk_view(df, today=datetime.date(2024, 5, 6)).first()
    assert r.date == datetime.datetime(2024, 5, 6)


def test_filter_keeps_end_day_and_empty_selection(spark):
    rows = [("gb", "v1", datetime.datetime(2024, 1, 31, 23, 59)), (None, "v1", datetime.datetime(2024, 1, 5)),
            ("us", "v2", None), ("us", "v3", datetime.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "country string, model_version string, date timestamp_ntz")
    got = views.filter_risk_view(df, (), (), datetime.date(2024, 1, 1), datetime.date(2024, 1, 31)).collect()
    assert len(got) == 2
    got = views.filter_risk_view(df, ["gb"], [], datetime.date(2024, 1, 1), datetime.date(2024, 1, 31)).collect()
    assert [r.country for r in got] == ["gb"]


def test_average_rating_half_even(spark):
    df = spark.createDataFrame([(r,) for r in ("4", "4", "4.5", " 4", "n/a", "", "five")], "rating string")
    r = views.average_rating(df).first()
    assert (r.avg_rating, r.ratings) == (4.12, 4)


def test_regression_metrics_constant_target(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert tuple(views.regression_metrics(df, "y", "p").first()) == (2, 0.0, 1.0)
    df = spark.createDataFrame([(2.0, 2.5), (2.0, 2.0)], "y double, p double")
    assert views.regression_metrics(df, "y", "p").first().r2 == 0.0
    empty = spark.createDataFrame([], "y double, p double")
    assert tuple(views.regression_metrics(empty, "y", "p").first()) == (0, None, None)


def test_log_query_with_parameters_coerces_timestamp(spark):
    from riskwire.sources.logs import log_query
    rows = [("2024-04-04T04:40:27.745219", "5"), ("not a time", "5"), ("2024-04-05T01:00:00", "3")]
    df = spark.createDataFrame(rows, "timestamp string, rating string")
    out = log_query(spark, "SELECT * FROM {t} WHERE rating = :r", args={"r": "5"}, t=df).collect()
    assert [r.timestamp for r in out] == [datetime.datetime(2024, 4, 4, 4, 40, 27, 745219), None]


def test_rated_views_follow_each_ratings_own_filters(spark):
    day = datetime.datetime
    rows = [("gb", "v1", 1.0, day(2024, 1, 31, 23, 59)), ("gb", "v2", 3.0, day(2024, 1, 5)), (None, "v1", 8.0, day(2024, 1, 5)), ("us", None, 4.0, None)]
    view = spark.createDataFrame(rows, "country string, model_version string, risk_score double, date timestamp_ntz")
    filters = [("", "", "", ""), ("gb,gb", "", "", ""), ("gb,us", "2024-01-06", "2024-01-31", "v1"), (None, "2024-02-30", None, "v1"),
               ("", "2024-02-01", "2024-01-01", ""), ("*", "", "", "")]
    feedback = spark.createDataFrame([(str(i), " 4", *f) for i, f in enumerate([*filters, filters[0]])],
                                     "timestamp string, rating string, filters_countries string, filters_start_date string, filters_end_date string, filters_versions string")
    got = [(r.rating, r.rows, r.avg_risk) for r in views.rated_views(feedback, view).orderBy("timestamp").collect()]
    assert got == [(4.0, 3, 4.0), (4.0, 2, 2.0), (4.0, 1, 1.0), (4.0, 2, 4.5), (4.0, 0, None), (4.0, 0, None), (4.0, 3, 4.0)]


def test_scores_are_compared_by_sign_and_correlation(spark):
    rows = [("us", 0.5, 0.1), ("us", -0.5, 0.3), ("us", 0.0, 1e-12), ("gb", 0.2, 0.4), ("gb", 0.2, -0.4)]
    got = {r.country: r for r in views.compare_scores(spark.createDataFrame(rows, "country string, a double, b double"), "a", "b").collect()}
    assert (got["us"].articles, round(got["us"].agreement, 9), got["gb"].agreement) == (3, round(2 / 3, 9), 0.5)
    assert got["gb"].correlation is None and -1 <= got["us"].correlation < 0
