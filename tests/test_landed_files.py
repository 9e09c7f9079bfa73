"""Landed files through the default reader, strict parsing, and errors of the storage."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from riskwire.functions.dates import published_date, strict_date
from riskwire.operators import classifier
from riskwire.operators.logs import append_with_ids
from riskwire.plans import news_jobs as nj
from riskwire.plans import view_jobs as vj
from riskwire.sources import news, tables

BODY = '{"status": "ok", "articles": [{"title": "Oil market", "publishedAt": "2024-03-05"}]}'
RESPONSES = "response_id long, country string, fetched_at timestamp_ntz, body string"


def test_landed_headlines_feed_the_feature_job(spark, sf001, tmp_path):

    def read(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    batches = news.batches_from_responses(read("headline_responses"))
    folder = tmp_path / "landed"
    news.write_batches(batches, str(folder))
    (folder / "news_empty.json").write_text("")
    (folder / "news_cut.json").write_text('{"timestamp": "2024-01-01", "articles": [{"ti')
    landed = news.explode_batches(news.read_batch_files(spark, str(folder)))
    assert landed.count() == news.explode_batches(batches).count() > 0
    direct = nj.build_features_into(spark, nj.feature_table(spark), batches, read("macro_daily"), read("sentiment_lexicon"))
    cycle = nj.run_ingestion_cycle(spark, sf001, str(tmp_path / "cycle"))
    assert cycle.columns[-1] == "risk_score" and "risk_score" in spark.read.parquet(cycle.inputFiles()[0]).columns
    as_rows = lambda df: {r.date: round(r.sentiment_score, 9) for r in df.collect()}
    assert as_rows(cycle) == as_rows(direct)


def test_text_behind_a_body_makes_it_invalid(spark):
    rows = [(i, "gb", dt.datetime(2024, 3, 10, 2, 30), b) for i, b in enumerate([BODY, BODY + " trailing", BODY + "," + BODY, "", None])]
    assert [r.response_id for r in news.parse_headline_responses(spark.createDataFrame(rows, RESPONSES)).collect()] == [0]


def test_batch_times_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(1, "gb", dt.datetime(2024, 3, 10, 2, 30, 0, 50), BODY)], RESPONSES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert news.batches_from_responses(df).first().timestamp == "2024-03-10T02:30:00.000050"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_date_with_a_newline_is_no_date(spark):
    df = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",)], "d string")
    for parse in (published_date, strict_date):
        assert [r[0] for r in df.select(parse("d")).collect()] == [dt.date(2024, 3, 5), None]


def test_all_years_pass_the_default_filter(spark, tmp_path, sf001):
    row = spark.read.parquet(f"{sf001}/risk_rows.parquet").limit(1).collect()[0].asDict() | {"published_at": "2031-05-06"}
    schema = spark.read.parquet(f"{sf001}/risk_rows.parquet").schema
    spark.createDataFrame([row], schema).write.parquet(str(tmp_path / "risk_rows.parquet"))
    assert vj.filter_risk_view(spark, str(tmp_path)).count() == 1


def test_only_a_missing_path_means_an_empty_table(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    rows = spark.createDataFrame([(5,), (6,)], "source long")
    assert sorted(r.id for r in append_with_ids(spark, rows, log, "source").collect()) == [1, 2]

    def broken():
        raise AnalysisException("made-up storage error", errorClass="FAILED_READ_FILE.NO_HINT", messageParameters={"path": "x"})

    with pytest.raises(AnalysisException):
        tables.if_written(broken)
    assert tables.if_written(lambda: spark.read.parquet(str(tmp_path / "nothing"))) is None
    assert sorted(r.id for r in append_with_ids(spark, rows, log, "source").collect()) == [3, 4]


def test_pooling_needs_all_chunks_and_no_chunk_is_neutral(spark):
    # Made-up scores; the second article's model leaves out two classes, the third has a failed chunk.
    full = [("Positive", 0.6), ("negative", 0.1), ("neutral", 0.3)]
    rows = [(1, full), (1, full), (2, [("positive", 1.0)]), (3, full), (3, None)]
    chunks = spark.createDataFrame(rows, "id int, scores array<struct<label: string, score: double>>")
    texts = spark.createDataFrame([(i,) for i in range(1, 5)], "id int")
    found = {r.id: (r.positive, r.negative, r.neutral) for r in classifier.pool_chunk_scores(chunks, ["id"], texts=texts).collect()}
    assert found == {1: (0.6, 0.1, 0.3), 2: (1.0, 0.0, 0.0), 3: (None, None, None), 4: (0.0, 0.0, 1.0)}


def test_drift_of_features(spark):
    day = lambda n: dt.date(2024, 5, n)
    features = spark.createDataFrame([(day(1), 0.1, 100.0, 5.0, 3.0), (day(2), 0.4, 103.0, None, 3.0), (day(4), 0.0, 1.0, 1.0, 1.0)],
                                     "date date, sentiment_score double, gdp double, unemployment double, cpi double")
    at = lambda n: dt.datetime(2024, 5, n)
    macro = spark.createDataFrame([("2024-05-02", 101.0, None, 3.0, at(3)), ("2024-05-02", 103.0, 5.0, 3.0, at(9)), ("2024-05-01", 100.0, 5.0, 3.0, at(2)),
                                   ("2024-05", 104.0, 5.0, 3.0, at(9))],
                                  "date string, gdp double, unemployment double, cpi double, released_at timestamp_ntz")
    found = {(r.date.day, r.feature): (r.value, r.change, r.revision) for r in nj.feat.feature_drift(features, macro).collect()}
    assert len(found) == 12 and found[2, "gdp"] == (103.0, 3.0, 2.0)
    assert found[2, "sentiment_score"] == (0.4, pytest.approx(0.3), None)
    assert found[2, "unemployment"] == (None, None, None) and found[4, "gdp"] == (1.0, None, None) and found[1, "cpi"] == (3.0, None, 0.0)
