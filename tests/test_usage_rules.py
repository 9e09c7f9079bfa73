"""Usage report rules on hand-built logs."""

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskwire.operators import usage
from riskwire.operators.ordering import ids_after, rolling_mean
from riskwire.schemas import FEEDBACK, INTERACTIONS

T0 = datetime.datetime(2024, 1, 1, 10, 15)


def interactions(spark, rows):
    full = [(i, "s", T0, "summarize", None, None, "RuleBased v1", lat, ok, None, None) for i, lat, ok in rows]
    return spark.createDataFrame(full, INTERACTIONS)


def test_rolling_frame_counts_null_slots(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 0.0), (4, 1.0)], "id long, s double")
    got = [r.r for r in rolling_mean(df, "id", "s", frame=2, out="r").orderBy("id").collect()]
    assert got == [1.0, 1.0, 0.0, 0.5]


def test_rolling_over_ranges_equals_global_window(spark):
    rnd = random.Random(3)
    ids = sorted(rnd.sample(range(1, 100_000), 3000))
    rows = [(i, None if rnd.random() < 0.05 else float(rnd.random() < 0.9)) for i in ids]
    df = spark.createDataFrame(rows, "id long, s double").repartition(7)
    # Also with ranges that are shorter than a frame.
    for table, partitions in ((df, None), (df.where("id < 5000"), 40)):
        found = rolling_mean(table, "id", "s", frame=20, out="r", partitions=partitions)
        want = table.withColumn("r", F.avg("s").over(Window.orderBy("id").rowsBetween(-19, 0)))
        assert {r.id: r.r for r in found.collect()} == {r.id: None if r.r is None else pytest.approx(r.r) for r in want.collect()}
    assert rolling_mean(df.limit(0), "id", "s").count() == 0


def test_ids_after_follow_order_and_stay_above_max(spark):
    df = spark.createDataFrame([(i,) for i in (50, 7, 300, 12)], "source_id long").repartition(3)
    got = sorted((r.source_id, r.id) for r in ids_after(df, "source_id", 1000).collect())
    assert got == [(7, 1001), (12, 1002), (50, 1003), (300, 1004)]


def test_metric_summary_empty_and_nan(spark):
    empty_i = spark.createDataFrame([], INTERACTIONS)
    empty_f = spark.createDataFrame([], FEEDBACK)
    assert tuple(usage.metric_summary(empty_i, empty_f).first()) == (0, 0.0, 0.0, None, None, None)
    inter = interactions(spark, [(1, 10.0, 1), (2, float("nan"), None)])
    fb = spark.createDataFrame([(1, T0, "s", "summarize", 4, 5, 1, None)], FEEDBACK)
    assert tuple(usage.metric_summary(inter, fb).first()) == (2, 10.0, 1.0, 4.0, 5.0, 1.0)


def test_latency_bins_are_round(spark):
    inter = interactions(spark, [(i, float(v), 1) for i, v in enumerate(range(30, 351, 10))])
    rows = usage.latency_histogram(inter).orderBy("bin_start").collect()
    assert rows[0].bin_start == 20.0 and rows[-1].bin_end == 360.0
    assert all(r.bin_end - r.bin_start == 20.0 for r in rows)
    assert sum(r["count"] for r in rows) == 33
    one = usage.latency_histogram(interactions(spark, [(1, 5.0, 1), (2, 5.0, 1)])).collect()
    assert [(r.bin_start, r.bin_end, r["count"]) for r in one] == [(5.0, 5.0, 2)]


def test_nice_step():
    assert usage.nice_step(320) == 20
    assert usage.nice_step(29) == 1
    assert usage.nice_step(0.3) == 0.01


def test_usage_report_writes_every_report(spark, sf001):
    from riskwire.plans import usage_jobs
    manifest = {r.report: r for r in usage_jobs.usage_report(spark, sf001).collect()}
    assert set(manifest) == set(usage_jobs.REPORTS)
    assert manifest["metric_summary"].rows == 1
    hourly = spark.read.parquet(manifest["hourly_requests"].path)
    assert sorted(hourly.collect()) == sorted(usage_jobs.hourly_requests(spark, sf001).collect())
    assert manifest["rolling_success_rate"].rows == spark.read.parquet(f"{sf001}/interactions.parquet").count()


def test_append_with_ids_continues_after_stored_maximum(spark):
    from riskwire.operators.logs import append_with_ids
    from riskwire.session import new_work_dir
    log = new_work_dir(spark, "log")
    first = spark.createDataFrame([(T0, "Yes"), (T0 + datetime.timedelta(hours=1), "no")], "timestamp timestamp_ntz, success string")
    a = append_with_ids(spark, first, log, "timestamp").orderBy("id").collect()
    assert [(r.id, r.success) for r in a] == [(1, 1), (2, 0)]
    second = spark.createDataFrame([(T0, "1"), (T0, None)], "timestamp timestamp_ntz, success string")
    b = append_with_ids(spark, second, log, "timestamp").collect()
    assert sorted(r.id for r in b) == [3, 4] and sorted(r.success for r in b) == [0, 1]
    assert spark.read.parquet(log).count() == 4


def test_cohorts_count_sessions_in_their_weeks(spark):
    monday = datetime.datetime(2024, 1, 8)
    week = datetime.timedelta(weeks=1)
    requests = [("a", monday), ("a", monday + 2 * week), ("a", monday + 2 * week), ("b", monday - datetime.timedelta(seconds=1)),
                ("c", monday + datetime.timedelta(days=6)), (None, monday), ("c", None)]
    ratings = [("a", monday - week, 4, None), ("a", monday, 2, 1), ("a", monday, None, 0), ("x", monday, 1, 1)]
    requests = spark.createDataFrame(requests, "session_id string, timestamp timestamp_ntz")
    ratings = spark.createDataFrame(ratings, "session_id string, timestamp timestamp_ntz, usability_rating long, would_recommend int") \
        .withColumn("accuracy_rating", F.lit(None).cast("long"))
    got = sorted(tuple(r) for r in usage.session_cohorts(requests, ratings).collect())
    assert got == [(datetime.date(2024, 1, 1), 0, 1, 1, 0, None, None, None), (monday.date(), -1, 0, 0, 1, 4.0, None, None),
                   (monday.date(), 0, 2, 2, 2, 2.0, None, 0.5), (monday.date(), 2, 1, 2, 0, None, None, None)]
