"""News-to-risk jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``: the folder holding ``news_batches``,
``headline_responses``, ``macro_daily`` and ``sentiment_lexicon`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskwire import schemas
from riskwire.functions.dates import published_date
from riskwire.functions.text import WS_CLASS, article_text
from riskwire.operators import features as feat
from riskwire.operators.keywords import DEFAULT_KEYWORDS, filter_keywords as keep_keywords
from riskwire.operators.lexicon import score_texts
from riskwire.session import new_work_dir, read_table, spread
from riskwire.sources import news
from riskwire.sources.tables import SnapshotTable, stored


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    batches = (spark.read.schema(schemas.NEWS_BATCH_TABLE).option("ignoreCorruptFiles", True)
               .parquet(f"{tables_dir.rstrip('/')}/news_batches.parquet"))
    return news.explode_batches(batches)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.scored_articles(_articles(spark, tables_dir),
                                read_table(spark, tables_dir, "sentiment_lexicon"))


def _macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.read_macro(read_table(spark, tables_dir, "macro_daily"))


def read_news_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per article of every landed batch, with its batch context."""
    return _articles(spark, tables_dir)


def article_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysable text of every batch article."""
    return _articles(spark, tables_dir).select("file_name", "batch_timestamp", "position",
                                               article_text().alias("text"))


def published_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date written in each article's publication string."""
    return _articles(spark, tables_dir).select("file_name", "batch_timestamp", "position",
                                               "publishedAt", published_date("publishedAt").alias("date"))


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon polarity of every batch article's text."""
    return _scored(spark, tables_dir).select("file_name", "batch_timestamp", "position", "score")


def daily_country_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean article sentiment per publication date and country."""
    return feat.daily_country_sentiment(_scored(spark, tables_dir))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean over countries of each country's mean score, per date."""
    return feat.daily_sentiment(daily_country_sentiment(spark, tables_dir))


def read_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro indicators, one row per parsed date, latest release winning."""
    return _macro(spark, tables_dir)


def keep_last_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last release per date of the stored macro rows, columns unchanged."""
    return feat.keep_last_release(read_table(spark, tables_dir, "macro_daily"))


def join_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment left-joined to macro indicators on the exact date."""
    daily = feat.daily_sentiment(daily_country_sentiment(spark, tables_dir))
    return feat.join_macro(daily, _macro(spark, tables_dir)).select(
        "date", "sentiment_score", *feat.MACRO_COLUMNS)


def conform_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The macro-joined daily table projected to the five feature columns."""
    return feat.conform_features(join_macro(spark, tables_dir))


def build_features_into(spark: SparkSession, table: SnapshotTable, batches: DataFrame,
                        macro_daily: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Upsert the daily features of ``batches`` into ``table``; returns the table.

    With no dated articles the table is left as it is and no snapshot is written.
    """
    scored = feat.scored_articles(news.explode_batches(batches), lexicon)
    return upsert_into(table, feat.daily_features(scored, feat.read_macro(macro_daily)))


def upsert_into(table: SnapshotTable, new: DataFrame) -> DataFrame:
    """Upsert ``new`` daily rows into ``table`` as a new snapshot; no rows: unchanged."""
    new = new.cache()
    if new.limit(1).count() == 0:
        new.unpersist()
        return table.read()
    result = table.commit(feat.upsert_by_date(table.read(), new))
    new.unpersist()
    return result


def feature_table(spark: SparkSession, name: str = "features") -> SnapshotTable:
    """A new, empty feature table under the shared work folder."""
    return SnapshotTable(spark, new_work_dir(spark, name), schemas.FEATURES)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed batches and macro indicators upserted into a fresh daily feature
    table."""
    new = feat.daily_features_from_country(daily_country_sentiment(spark, tables_dir), _macro(spark, tables_dir))
    return upsert_into(feature_table(spark), new)


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table with the placeholder risk label (no noise)."""
    return feat.risk_score(build_features(spark, tables_dir))


def risk_score_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily features with the placeholder linear risk label."""
    return labelled_features(spark, tables_dir)


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled daily features with no NULL date, feature or label."""
    return feat.complete_rows(labelled_features(spark, tables_dir))


def country_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and country: mean sentiment, macro indicators and risk label."""
    return feat.country_features_from(daily_country_sentiment(spark, tables_dir), _macro(spark, tables_dir))


def scored_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch article's headline, url, date, country and score, with a digest that copies share."""
    articles = _articles(spark, tables_dir).withColumn("digest", news.article_digest())
    return feat.scored_articles(articles, read_table(spark, tables_dir, "sentiment_lexicon"), keep=("digest", "title", "url"))


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training table without hindsight: only what was polled and released by each day, beside the final label."""
    scored = stored(_scored(spark, tables_dir).select("date", "country", "batch_timestamp", "score"), "scored-articles")
    return feat.point_in_time_features(scored, read_table(spark, tables_dir, "macro_daily"))


# ---- headline responses -------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "headline_responses")


def parse_headline_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw article of every valid, ok response body."""
    return news.parse_headline_responses(_responses(spark, tables_dir))


def filter_keywords(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Raw articles mentioning a finance keyword in title, description or content."""
    raw = news.parse_headline_responses(_responses(spark, tables_dir))
    return keep_keywords(raw, keywords).select("response_id", "position", "title")


def normalize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw articles reduced to the seven normalised fields with their country."""
    return news.normalize_articles(news.parse_headline_responses(_responses(spark, tables_dir)))


def article_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, country, source and lexicon score of every raw headline article."""
    raw = spread(news.parse_headline_responses(_responses(spark, tables_dir)).select(
        "response_id", "position", "country", "source_name",
        published_date("publishedAt").alias("date"), article_text().alias("text")))
    return score_texts(raw, read_table(spark, tables_dir, "sentiment_lexicon"), "text",
                       keep=["response_id", "position", "country", "source_name", "date"])


def ingest_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses into news batch files (one per response with finance
    articles); returns the written records with their response_id."""
    out = new_work_dir(spark, "news-batches")
    batches = stored(news.batches_from_responses(_responses(spark, tables_dir)), "batch-records")  # parsed once
    news.write_batches(batches.drop("response_id"), out)
    return batches


def run_ingestion_cycle(spark: SparkSession, tables_dir: str, landed: str | None = None, labelled: str | None = None) -> DataFrame:
    """Land the finance articles of the responses as JSON batch files and build the daily
    feature table from all files in the folder ``landed`` (a new one by default). What an
    earlier cycle landed there counts too. The table is stored with its risk label as the
    newest version of the table in ``labelled``, by default a new one."""
    folder = landed or new_work_dir(spark, "landed-news")
    news.write_batches(news.batches_from_responses(_responses(spark, tables_dir)), folder)
    features = build_features_into(spark, feature_table(spark), news.read_batch_files(spark, folder),
                                   read_table(spark, tables_dir, "macro_daily"), read_table(spark, tables_dir, "sentiment_lexicon"))
    table = SnapshotTable(spark, labelled or new_work_dir(spark, "labelled-features"), schemas.LABELLED_FEATURES)
    return table.commit(feat.risk_score(features))


def quarantine_responses(spark: SparkSession, tables_dir: str, store: str | None = None, landed: str | None = None) -> DataFrame:
    """Every response that had to be rejected, written as a table to ``store`` (a new folder by
    default) with the reason and the country's next success. With ``landed``, the batch files
    of that folder that can't be used are written too, to ``store`` + ``-files``."""
    path = store or new_work_dir(spark, "quarantine")
    rejected = news.rejected_responses(_responses(spark, tables_dir))
    rejected.write.parquet(path)
    if landed:
        news.rejected_files(spark, landed).write.parquet(f"{path}-files")
    return spark.read.schema(rejected.schema).parquet(path)


def article_archive(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Every distinct article of all polls once, written to ``archive`` (a new folder by
    default) with a folder for each publication date."""
    path = archive or new_work_dir(spark, "article-archive")
    articles = news.distinct_articles(_articles(spark, tables_dir))
    # Rebalancing gives a date few files, and a very common date more than one task.
    articles.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return spark.read.schema(articles.schema).parquet(path).select(*articles.columns)


def daily_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and feature: its value, the change from the day before and the revision
    between the first and the last macro release."""
    features = build_features(spark, tables_dir)
    return feat.feature_drift(features, read_table(spark, tables_dir, "macro_daily"))


def write_news_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch articles regrouped by batch timestamp and written as JSON batch files;
    returns the records read back from the files."""
    out = new_work_dir(spark, "news-batches")
    news.write_batches(news.wrap_batches(_articles(spark, tables_dir)), out)
    return news.read_batch_files(spark, out).drop("file_name")


# ---- reference SQL (DuckDB) for the jobs above ---------------------------------------
# Views: news_batches, headline_responses, macro_daily, sentiment_lexicon.

_WS = WS_CLASS
_PUNCT = r"^\p{P}+|\p{P}+$"
_ISO = (r"^\d{4}-\d{2}-\d{2}"
        r"(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$")
_NEG = "('not', 'never', 'no', 'nor', 'cannot', 'without')"

BATCH_ARTICLES_CTE = """
batch_articles AS (
  SELECT file_name, batch_timestamp, CAST(pos - 1 AS INTEGER) AS position,
         a.title AS title, a.description AS description, a.content AS content,
         a.source AS source, a.url AS url, a.publishedAt AS publishedAt, a.country AS country
  FROM (SELECT file_name, "timestamp" AS batch_timestamp, unnest(articles) AS a,
               generate_subscripts(articles, 1) AS pos FROM news_batches))"""

ARTICLE_TEXT_EXPR = (
    "regexp_replace(coalesce(title, '') || ' ' || chr(10) || coalesce(description, '') || ' ' || chr(10)"
    f" || coalesce(content, ''), '^{_WS}+|{_WS}+$', '', 'g')")
PUBLISHED_DATE_EXPR = f"CASE WHEN regexp_full_match(publishedAt, '{_ISO}') THEN try_cast(substr(publishedAt, 1, 10) AS DATE) END"


def _lexicon_cte(src: str, out: str) -> str:
    """CTEs scoring ``text`` of every row of ``src`` (which must carry ``_aid``) into ``out``."""
    return f"""
{out}_words AS (
  SELECT _aid, text, list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> '') AS words FROM {src}),
{out}_norm AS (
  SELECT _aid, text, words, list_transform(words, lambda x: lower(regexp_replace(x, '{_PUNCT}', '', 'g'))) AS norm
  FROM {out}_words),
{out}_toks AS (
  SELECT _aid, i, w, norm[i] AS n,
         coalesce((i > 1 AND norm[i - 1] IN {_NEG}) OR (i > 2 AND norm[i - 2] IN {_NEG})
                  OR (i > 3 AND norm[i - 3] IN {_NEG}), false) AS neg,
         coalesce(list_position(norm, 'but'), 0) AS but_at,
         text <> upper(text) AS has_lower
  FROM (SELECT _aid, text, norm, unnest(words) AS w, generate_subscripts(words, 1) AS i FROM {out}_norm)),
{out}_hits AS (
  SELECT _aid,
    CASE WHEN sw = upper(sw) AND sw <> lower(sw) AND has_lower
         THEN CASE WHEN v > 0 THEN v + 0.733 ELSE v - 0.733 END ELSE v END
    * CASE WHEN neg THEN -0.74 ELSE 1.0 END
    * CASE WHEN but_at = 0 THEN 1.0 WHEN i < but_at THEN 0.5 WHEN i > but_at THEN 1.5 ELSE 1.0 END AS v
  FROM (SELECT t.*, regexp_replace(t.w, '{_PUNCT}', '', 'g') AS sw, CAST(l.valence AS DOUBLE) AS v
        FROM {out}_toks t JOIN sentiment_lexicon l ON l.token = t.n)),
{out}_sums AS (SELECT _aid, sum(v) AS s FROM {out}_hits GROUP BY _aid),
{out} AS (
  SELECT a.*, CASE WHEN s._aid IS NULL THEN 0.0 ELSE round_even(s.s / sqrt(s.s * s.s + 15), 4) END AS score
  FROM {src} a LEFT JOIN {out}_sums s USING (_aid))"""


SCORED_ARTICLES_CTE = f"""{BATCH_ARTICLES_CTE},
scored_in AS (
  SELECT row_number() OVER () AS _aid, file_name, batch_timestamp, position, country,
         {PUBLISHED_DATE_EXPR} AS date, {ARTICLE_TEXT_EXPR} AS text FROM batch_articles),
{_lexicon_cte('scored_in', 'scored')},
daily_country AS (
  SELECT date, country, avg(score) AS sentiment_score, count(*) AS articles FROM scored
  WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY date, country),
daily AS (
  SELECT date, avg(sentiment_score) AS sentiment_score, count(*) AS countries FROM daily_country GROUP BY date),
macro AS (
  SELECT date, CASE WHEN CAST(gdp AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE gdp END AS gdp,
         CASE WHEN CAST(unemployment AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE unemployment END AS unemployment,
         CASE WHEN CAST(cpi AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE cpi END AS cpi
  FROM (SELECT try_cast(date AS DATE) AS date, gdp, unemployment, cpi,
               row_number() OVER (PARTITION BY try_cast(date AS DATE) ORDER BY released_at DESC) AS rn
        FROM macro_daily WHERE regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                           AND try_cast(date AS DATE) IS NOT NULL)
  WHERE rn = 1)"""

ARTICLE_ARCHIVE_SQL = f"""WITH {BATCH_ARTICLES_CTE}
SELECT title, description, content, source, url, publishedAt, country, {PUBLISHED_DATE_EXPR} AS date,
       count(DISTINCT batch_timestamp) AS polls, min(batch_timestamp) AS first_seen, max(batch_timestamp) AS last_seen
FROM batch_articles GROUP BY ALL"""
READ_NEWS_BATCHES_SQL = f"WITH {BATCH_ARTICLES_CTE} SELECT * FROM batch_articles"
ARTICLE_TEXT_SQL = (f"WITH {BATCH_ARTICLES_CTE} SELECT file_name, batch_timestamp, position, "
                    f"{ARTICLE_TEXT_EXPR} AS text FROM batch_articles")
PUBLISHED_DATE_SQL = (f"WITH {BATCH_ARTICLES_CTE} SELECT file_name, batch_timestamp, position, publishedAt, "
                      f"{PUBLISHED_DATE_EXPR} AS date FROM batch_articles")
LEXICON_SENTIMENT_SQL = f"WITH {SCORED_ARTICLES_CTE} SELECT file_name, batch_timestamp, position, score FROM scored"
DAILY_COUNTRY_SENTIMENT_SQL = f"WITH {SCORED_ARTICLES_CTE} SELECT * FROM daily_country"
DAILY_SENTIMENT_SQL = f"WITH {SCORED_ARTICLES_CTE} SELECT * FROM daily"
READ_MACRO_SQL = f"WITH {SCORED_ARTICLES_CTE} SELECT * FROM macro"
KEEP_LAST_MACRO_SQL = """
SELECT date, gdp, unemployment, cpi, released_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY released_at DESC) AS rn FROM macro_daily)
WHERE rn = 1"""
JOIN_MACRO_SQL = f"""WITH {SCORED_ARTICLES_CTE}
SELECT d.date, d.sentiment_score, m.gdp, m.unemployment, m.cpi FROM daily d LEFT JOIN macro m USING (date)"""
CONFORM_FEATURES_SQL = JOIN_MACRO_SQL
BUILD_FEATURES_SQL = JOIN_MACRO_SQL
_RISK = ("0.4 * coalesce(sentiment_score, 0) + -0.2 * coalesce(gdp, 0) + 0.3 * coalesce(unemployment, 0)"
         " + 0.1 * coalesce(cpi, 0)")
RISK_SCORE_LABEL_SQL = f"SELECT *, {_RISK} AS risk_score FROM ({JOIN_MACRO_SQL})"
COMPLETE_ROWS_SQL = (f"SELECT * FROM ({RISK_SCORE_LABEL_SQL}) WHERE date IS NOT NULL AND sentiment_score IS NOT NULL"
                     " AND gdp IS NOT NULL AND unemployment IS NOT NULL AND cpi IS NOT NULL AND risk_score IS NOT NULL")
COUNTRY_DAILY_FEATURES_SQL = f"""WITH {SCORED_ARTICLES_CTE}
SELECT date, country, sentiment_score, articles, gdp, unemployment, cpi, {_RISK} AS risk_score
FROM (SELECT d.*, m.gdp, m.unemployment, m.cpi FROM daily_country d LEFT JOIN macro m USING (date))"""

RESPONSE_ARTICLES_CTE = """
response_articles AS (
  SELECT response_id, country, fetched_at, CAST(pos - 1 AS INTEGER) AS position, a
  FROM (SELECT response_id, country, fetched_at,
               unnest(from_json(json_extract(body, '$.articles'),
                 '[{"source": {"name": "VARCHAR"}, "title": "VARCHAR", "description": "VARCHAR", "url": "VARCHAR", "publishedAt": "VARCHAR", "content": "VARCHAR"}]')) AS a,
               generate_subscripts(from_json(json_extract(body, '$.articles'),
                 '[{"source": {"name": "VARCHAR"}}]'), 1) AS pos
        FROM headline_responses
        WHERE json_valid(body) AND json_extract_string(body, '$.status') = 'ok'))"""

PARSE_HEADLINE_RESPONSES_SQL = f"""WITH {RESPONSE_ARTICLES_CTE}
SELECT response_id, position, country, a.title AS title, a.description AS description, a.content AS content,
       a.source.name AS source_name, a.url AS url, a.publishedAt AS publishedAt FROM response_articles"""
_KW = ("finance", "economy", "loan", "debt", "bank", "market", "stocks", "budget", "investment", "interest",
       "inflation", "currency", "forex", "credit", "mortgage", "bond", "treasury")
_KW_MATCH = " OR ".join(f"contains(lower(coalesce(a.{f}, '')), '{k}')"
                        for f in ("title", "description", "content") for k in _KW)
FILTER_KEYWORDS_SQL = f"""WITH {RESPONSE_ARTICLES_CTE}
SELECT response_id, position, a.title AS title FROM response_articles WHERE {_KW_MATCH}"""
NORMALIZE_ARTICLES_SQL = f"""WITH {RESPONSE_ARTICLES_CTE}
SELECT response_id, position, a.title AS title, a.description AS description, a.content AS content,
       a.source.name AS source, a.url AS url, a.publishedAt AS publishedAt, country FROM response_articles"""
ARTICLE_SENTIMENT_SQL = f"""WITH {RESPONSE_ARTICLES_CTE},
resp_in AS (
  SELECT row_number() OVER () AS _aid, response_id, position, country, a.source.name AS source_name,
         CASE WHEN regexp_full_match(a.publishedAt, '{_ISO}') THEN try_cast(substr(a.publishedAt, 1, 10) AS DATE) END AS date,
         regexp_replace(coalesce(a.title, '') || ' ' || chr(10) || coalesce(a.description, '') || ' ' || chr(10)
           || coalesce(a.content, ''), '^{_WS}+|{_WS}+$', '', 'g') AS text
  FROM response_articles),
{_lexicon_cte('resp_in', 'resp_scored')}
SELECT response_id, position, country, source_name, date, score FROM resp_scored"""
STREAM_ARTICLES_SQL = f"""WITH {RESPONSE_ARTICLES_CTE}
SELECT response_id, position, a.title AS title, a.description AS description, a.content AS content,
       a.source.name AS source, a.url AS url, a.publishedAt AS publishedAt, country
FROM response_articles WHERE {_KW_MATCH}"""
_KW_LIST = "[" + ", ".join(f"'{k}'" for k in _KW) + "]"
INGEST_HEADLINES_SQL = f"""WITH {RESPONSE_ARTICLES_CTE}
SELECT response_id, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp", [country] AS countries,
       {_KW_LIST} AS keywords, count(*) AS count,
       list({{'title': a.title, 'description': a.description, 'content': a.content, 'source': a.source.name,
             'url': a.url, 'publishedAt': a.publishedAt, 'country': country}} ORDER BY position) AS articles
FROM response_articles WHERE {_KW_MATCH}
GROUP BY response_id, fetched_at, country"""
WRITE_NEWS_BATCHES_SQL = f"""WITH {BATCH_ARTICLES_CTE}
SELECT batch_timestamp AS "timestamp",
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))), []) AS countries,
       {_KW_LIST} AS keywords, count(*) AS count,
       list({{'title': title, 'description': description, 'content': content, 'source': source, 'url': url,
             'publishedAt': publishedAt, 'country': country}} ORDER BY position) AS articles
FROM batch_articles GROUP BY batch_timestamp"""

QUARANTINE_RESPONSES_SQL = """
WITH r AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS readable FROM headline_responses),
u AS (SELECT *, coalesce(readable ->> '$.status' = 'ok', false) AS usable FROM r)
SELECT response_id, country, fetched_at, CASE WHEN readable IS NULL THEN 'unreadable' ELSE 'status' END AS reason,
       readable ->> '$.code' AS code, readable ->> '$.message' AS message,
       (SELECT min(o.fetched_at) FROM u o WHERE o.usable AND o.country = u.country AND o.fetched_at > u.fetched_at) AS recovered_at, body
FROM u WHERE NOT usable"""

POINT_IN_TIME_FEATURES_SQL = f"""WITH {SCORED_ARTICLES_CTE},
known AS (
  SELECT date, country, avg(score) AS sentiment_score, count(*) AS articles
  FROM (SELECT *, {PUBLISHED_DATE_EXPR.replace('publishedAt', 'batch_timestamp')} AS polled FROM scored)
  WHERE polled <= date GROUP BY date, country),
releases AS (
  SELECT try_cast(date AS DATE) AS macro_date, released_at,
         CASE WHEN NOT isnan(gdp) THEN gdp END AS gdp, CASE WHEN NOT isnan(unemployment) THEN unemployment END AS unemployment,
         CASE WHEN NOT isnan(cpi) THEN cpi END AS cpi
  FROM macro_daily WHERE regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_cast(date AS DATE) IS NOT NULL),
in_force AS (
  SELECT d.date, r.* FROM (SELECT DISTINCT date FROM daily_country) d
  JOIN releases r ON r.macro_date <= d.date AND CAST(r.released_at AS DATE) <= d.date
  QUALIFY row_number() OVER (PARTITION BY d.date ORDER BY r.macro_date DESC, r.released_at DESC) = 1)
SELECT c.date, c.country, k.sentiment_score, coalesce(k.articles, 0) AS articles, f.macro_date, f.gdp, f.unemployment, f.cpi, c.risk_score
FROM ({COUNTRY_DAILY_FEATURES_SQL}) c LEFT JOIN known k USING (date, country) LEFT JOIN in_force f USING (date)"""
