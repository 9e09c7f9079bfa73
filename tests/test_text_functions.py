"""Column expressions on small rows built here, odd ones included."""

import datetime

import pytest
from pyspark.sql import functions as F

from riskwire.functions.dates import date_or_datetime, iso_local_timestamp, published_date, truncate_to_hour
from riskwire.functions.numeric import decimal_or_null, nan_to_null
from riskwire.functions.text import (NON_WS_CLASS, WS_CLASS, article_text, clean_text, echo_summary, split_words,
                                     strip_ws, summarize, word_count)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_article_text_keeps_separators_of_null_parts(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None), ("  x ", "", "\t")],
                               "title string, description string, content string")
    got = [r.t for r in df.select(article_text().alias("t")).collect()]
    assert got == ["a \n \nc", "", "x"]


@pytest.mark.parametrize("text,want", [
    ("  hi ", "hi"), ("　\x1c a b \x1f", "a b"), ("", ""), (" x ", "x")])
def test_strip_is_unicode_aware(spark, text, want):
    assert one(spark, strip_ws, text) == want == text.strip()


@pytest.mark.parametrize("text", ["a  b c d\te", "  lead trail  ", "", "one", "x\x1cy\x85z"])
def test_words_match_python_split(spark, text):
    assert one(spark, split_words, text) == text.split()
    assert one(spark, word_count, text) == len(text.split())


def test_white_space_class_matches_what_python_calls_space(spark):
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    df = spark.createDataFrame([(every,)], "t string")
    spaces, others = df.select(F.regexp_replace("t", NON_WS_CLASS, ""), F.regexp_replace("t", WS_CLASS, "")).first()
    assert spaces == "".join(c for c in every if c.isspace())
    assert others == "".join(c for c in every if not c.isspace())


def test_word_count_null(spark):
    assert one(spark, word_count, None) is None


@pytest.mark.parametrize("value,want", [
    ("2024-01-01T23:30:00-05:00", datetime.date(2024, 1, 1)),
    ("2024-03-05T14:22:10.250Z", datetime.date(2024, 3, 5)),
    ("2024-03-05", datetime.date(2024, 3, 5)),
    ("2024-02-30T00:00:00Z", None), ("2024", None), ("", None), ("not a date", None), (None, None)])
def test_published_date(spark, value, want):
    assert one(spark, published_date, value) == want


def test_dashboard_dates_and_iso_timestamps(spark):
    assert one(spark, date_or_datetime, "2024-05-01") == datetime.datetime(2024, 5, 1)
    assert one(spark, date_or_datetime, "2024-05-01 13:04:05") == datetime.datetime(2024, 5, 1, 13, 4, 5)
    for bad in ("31/02/2024", "unknown", "", "2024-02-30", None):
        assert one(spark, date_or_datetime, bad) is None
    assert one(spark, iso_local_timestamp, "2024-04-04T04:40:27.745219") == datetime.datetime(2024, 4, 4, 4, 40, 27, 745219)
    assert one(spark, iso_local_timestamp, "2024-04-04 04:40:27") is None


def test_truncate_to_hour_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one(spark, truncate_to_hour, datetime.datetime(2024, 3, 10, 2, 30), "timestamp_ntz")
        assert got == datetime.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("value,want", [(" 4", 4.0), ("4.0", 4.0), ("-17.5 ", -17.5), ("n/a", None), ("", None),
                                        ("five", None), ("NaN", None), ("x", None), (None, None)])
def test_decimal_or_null(spark, value, want):
    assert one(spark, decimal_or_null, value) == want


def test_nan_to_null(spark):
    assert one(spark, nan_to_null, float("nan"), "double") is None
    assert one(spark, nan_to_null, 1.5, "double") == 1.5


@pytest.mark.parametrize("text,want", [
    ("<b>Buy</b> $TSLA at https://x.io/a", " buy tsla at url "),
    ("See WWW.Example.com/x now", "see url now"),
    (None, ""), ("a &amp; b\n\n c", "a &amp; b c")])
def test_clean_text(spark, text, want):
    assert one(spark, clean_text, text) == want


@pytest.mark.parametrize("text,want", [("Up 3.5 pct. Next.", "Up 3. 5 pct."), ("...", ""), (None, None),
                                       ("One.\nTwo. Three.", "One. Two."), ("no stop", "no stop.")])
def test_summarize(spark, text, want):
    assert one(spark, lambda c: summarize(c, 2), text) == want


@pytest.mark.parametrize("n,want", [(40, 40), (100, 60), (201, 100), (0, 0)])
def test_echo_summary_lengths(spark, n, want):
    assert len(one(spark, echo_summary, "é" * n)) == want
