"""News-to-features jobs against reference SQL over the same tables."""

import pytest

from riskwire.plans import news_jobs as nj
from tests.oracle import assert_same, duck

CASES = [
    (nj.read_news_batches, nj.READ_NEWS_BATCHES_SQL),
    (nj.article_text_job, nj.ARTICLE_TEXT_SQL),
    (nj.published_date_job, nj.PUBLISHED_DATE_SQL),
    (nj.lexicon_sentiment, nj.LEXICON_SENTIMENT_SQL),
    (nj.daily_country_sentiment, nj.DAILY_COUNTRY_SENTIMENT_SQL),
    (nj.daily_sentiment, nj.DAILY_SENTIMENT_SQL),
    (nj.read_macro, nj.READ_MACRO_SQL),
    (nj.keep_last_macro, nj.KEEP_LAST_MACRO_SQL),
    (nj.join_macro, nj.JOIN_MACRO_SQL),
    (nj.conform_features, nj.CONFORM_FEATURES_SQL),
    (nj.build_features, nj.BUILD_FEATURES_SQL),
    (nj.risk_score_label, nj.RISK_SCORE_LABEL_SQL),
    (nj.complete_rows, nj.COMPLETE_ROWS_SQL),
    (nj.country_daily_features, nj.COUNTRY_DAILY_FEATURES_SQL),
    (nj.parse_headline_responses, nj.PARSE_HEADLINE_RESPONSES_SQL),
    (nj.filter_keywords, nj.FILTER_KEYWORDS_SQL),
    (nj.normalize_articles, nj.NORMALIZE_ARTICLES_SQL),
    (nj.article_sentiment, nj.ARTICLE_SENTIMENT_SQL),
    (nj.article_archive, nj.ARTICLE_ARCHIVE_SQL),
    (nj.ingest_headlines, nj.INGEST_HEADLINES_SQL),
    (nj.write_news_batches, nj.WRITE_NEWS_BATCHES_SQL),
    (nj.quarantine_responses, nj.QUARANTINE_RESPONSES_SQL),
    (nj.point_in_time_features, nj.POINT_IN_TIME_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_one_date_of_the_archive_is_read_alone(spark, sf001, tmp_path):
    archive = nj.article_archive(spark, sf001, str(tmp_path / "archive"))
    day = archive.where("date is not null").first().date
    alone = spark.read.parquet(str(tmp_path / "archive" / f"date={day}"))
    assert alone.count() == archive.where(archive.date == day).count() > 0
