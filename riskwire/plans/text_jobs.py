"""Classifier text jobs over the landed headline responses: cleaning and chunking,
and the chunked-classifier sentiment of every article."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwire.functions.text import WS_CLASS, clean_text, strip_ws
from riskwire.operators import chunks as chunking
from riskwire.operators import views
from riskwire.operators import classifier as clf
from riskwire.session import new_work_dir, read_table, spread
from riskwire.sources import news
from riskwire.sources.tables import stored

KEYS = ["response_id", "position"]


def article_texts(responses: DataFrame) -> DataFrame:
    """Every raw article keyed by (response_id, position) with its joined text
    (title, description, content, NULL as "", separated by " \\n")."""
    raw = news.parse_headline_responses(responses)
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("title", "description", "content")]
    return raw.select(*KEYS, F.concat(parts[0], F.lit(" \n"), parts[1], F.lit(" \n"), parts[2]).alias("text"))


def cleaned_texts(responses: DataFrame) -> DataFrame:
    return spread(article_texts(responses)).select(*KEYS, clean_text("text").alias("cleaned"))


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier-ready text of every raw headline article."""
    return cleaned_texts(read_table(spark, tables_dir, "headline_responses"))


def chunk_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """450-token chunks (one token per word) of every cleaned article text."""
    return chunking.chunk_text(clean_text_job(spark, tables_dir), "cleaned", KEYS)


def chunk_text_by_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,800-character slices of every cleaned article text."""
    return chunking.chunk_text_by_chars(clean_text_job(spark, tables_dir), "cleaned", KEYS)


def classifier_sentiment(responses: DataFrame, model_factory: Callable[[], Callable], model_key: str,
                         secondary: DataFrame | None = None,
                         tokenizer: Callable[[str], int] | None = None) -> DataFrame:
    """(response_id, position, sentiment) for every raw article.

    Cleaned text is chunked, every chunk is classified, chunk probabilities are
    pooled per article and labelled. An article whose chunks the model could not
    score takes the ``secondary`` result (keys plus ``sentiment``), else the neutral
    default; so does an article whose cleaned text is blank.
    """
    cleaned = cleaned_texts(responses).withColumn("blank", strip_ws(F.col("cleaned")) == "")
    keys = [*KEYS, "blank"]
    # Stored, as they are read for the distinct texts and for the articles: else all would be parsed and cleaned twice.
    pieces = stored(chunking.chunk_text(cleaned, "cleaned", keys, tokenizer=tokenizer), "text-chunks")
    classified = clf.classify_chunks(pieces, model_factory, model_key)
    labelled = clf.label_sentiment(clf.pool_chunk_scores(classified, keys), keys)
    scored = clf.with_fallback(clf.sentiment_struct(labelled, keys), secondary, KEYS)
    return scored.select(*KEYS, F.when(F.col("blank"), clf.neutral_default()).otherwise(F.col("sentiment")).alias("sentiment"))


def compare_scorers(lexicon_scores: DataFrame, classified: DataFrame, disputed: str | None = None) -> DataFrame:
    """Lexicon and classifier sentiment compared on the same articles, country by country.

    Takes what ``news_jobs.article_sentiment`` and ``classifier_sentiment`` return. Articles whose
    two scores differ in sign are written, with both, to ``disputed`` (a new folder by default).
    """
    both = stored(lexicon_scores.select(*KEYS, "country", F.col("score").alias("lexicon")).join(
        classified.select(*KEYS, F.col("sentiment.score").alias("classifier")), KEYS), "paired-scores")
    both.where(views.sign("lexicon") != views.sign("classifier")).write.parquet(
        disputed or new_work_dir(both.sparkSession, "disputed-articles"))
    return views.compare_scores(both, "lexicon", "classifier")


# ---- reference SQL (DuckDB); view: headline_responses --------------------------------

_WS = WS_CLASS
_NWS = "[^" + _WS[1:]
CLEANED_ARTICLES_CTE = f"""
response_articles AS (
  SELECT response_id, CAST(pos - 1 AS INTEGER) AS position, a
  FROM (SELECT response_id,
               unnest(from_json(json_extract(body, '$.articles'),
                 '[{{"title": "VARCHAR", "description": "VARCHAR", "content": "VARCHAR"}}]')) AS a,
               generate_subscripts(from_json(json_extract(body, '$.articles'), '[{{"title": "VARCHAR"}}]'), 1) AS pos
        FROM headline_responses
        WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'ok')),
cleaned AS (
  SELECT response_id, position,
    lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      coalesce(a.title, '') || ' ' || chr(10) || coalesce(a.description, '') || ' ' || chr(10) || coalesce(a.content, ''),
      '^{_WS}+|{_WS}+$', '', 'g'),
      '<[^>]+>', ' ', 'g'),
      '(?i)https?://{_NWS}+|www\\.{_NWS}+', ' URL ', 'g'),
      '\\$([A-Za-z]{{1,10}})', '\\1', 'g'),
      '{_WS}+', ' ', 'g')) AS cleaned
  FROM response_articles)"""
CLEAN_TEXT_SQL = f"WITH {CLEANED_ARTICLES_CTE} SELECT response_id, position, cleaned FROM cleaned"
CHUNKS_CTE = f"""{CLEANED_ARTICLES_CTE},
words AS (SELECT response_id, position, list_filter(regexp_split_to_array(cleaned, '{_WS}+'), lambda w: w <> '') AS w
          FROM cleaned),
chunks AS (
  SELECT response_id, position, CAST(k AS INTEGER) AS chunk,
         array_to_string(list_slice(w, k * 450 + 1, k * 450 + 450), ' ') AS text,
         CAST(len(list_slice(w, k * 450 + 1, k * 450 + 450)) AS INTEGER) AS tokens
  FROM (SELECT *, unnest(range(0, greatest(CAST(ceil(len(w) / 450) AS BIGINT) - 1, 0) + 1)) AS k FROM words))"""
CHUNK_TEXT_SQL = f"WITH {CHUNKS_CTE} SELECT * FROM chunks"
CHUNK_TEXT_BY_CHARS_SQL = f"""WITH {CLEANED_ARTICLES_CTE}
SELECT response_id, position, CAST(k AS INTEGER) AS chunk, substr(cleaned, k * 1800 + 1, 1800) AS text,
       CAST(length(substr(cleaned, k * 1800 + 1, 1800)) AS INTEGER) AS chars
FROM (SELECT *, unnest(range(0, greatest(CAST(ceil(length(cleaned) / 1800) AS BIGINT) - 1, 0) + 1)) AS k FROM cleaned)"""
