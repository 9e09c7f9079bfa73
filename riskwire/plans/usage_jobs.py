"""Usage analytics and log jobs over a folder holding ``interactions`` and ``feedback``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwire.functions.text import WS_CLASS, echo_summary, summarize, word_count
from riskwire.operators import attribution, usage
from riskwire.operators.logs import max_id, normalize_feedback, summarize_requests
from riskwire.session import new_work_dir, read_table
from riskwire.sources.logs import append_parquet


def _interactions(spark, tables_dir):
    return read_table(spark, tables_dir, "interactions")


def _feedback(spark, tables_dir):
    return read_table(spark, tables_dir, "feedback")


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row KPI summary of both logs."""
    return usage.metric_summary(_interactions(spark, tables_dir), _feedback(spark, tables_dir))


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per clock hour."""
    return usage.hourly_requests(_interactions(spark, tables_dir))


def usage_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, mean latency and success rate per feature."""
    return usage.usage_by(_interactions(spark, tables_dir), "feature")


def usage_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, latency, success and token means per model."""
    return usage.usage_by(_interactions(spark, tables_dir), "model_name", tokens=True)


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency counts in at most 30 round-width bins."""
    return usage.latency_histogram(_interactions(spark, tables_dir))


def melt_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback ratings unpivoted to (id, metric, rating)."""
    return usage.melt_ratings(_feedback(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per metric and rating."""
    return usage.rating_histogram(_feedback(spark, tables_dir))


def tokens_vs_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter point counts per model, input tokens and latency."""
    return usage.tokens_vs_latency(_interactions(spark, tables_dir))


def usability_vs_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter point counts per feature and rating pair."""
    return usage.usability_vs_accuracy(_feedback(spark, tables_dir))


def rolling_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 20-request success rate in id order."""
    return usage.rolling_success_rate(_interactions(spark, tables_dir))


def recent_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feedback, newest first."""
    return usage.recent_feedback(_feedback(spark, tables_dir))


def first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` interactions in id order."""
    return usage.first_rows(_interactions(spark, tables_dir), n)


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in each request and response text."""
    return _interactions(spark, tables_dir).select(
        "id", word_count("user_input").alias("input_words"), word_count("model_output").alias("output_words"))


def summarize_text(spark: SparkSession, tables_dir: str, max_sentences: int = 2) -> DataFrame:
    """Rule-based summary of each request text."""
    return _interactions(spark, tables_dir).select("id", summarize("user_input", max_sentences).alias("summary"))


def echo_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Echo summary of each request text."""
    return _interactions(spark, tables_dir).select("id", echo_summary("user_input").alias("summary"))


def session_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: requests, mean latency and success rate; missing values are skipped."""
    return _interactions(spark, tables_dir).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.avg(F.when(~F.isnan("latency_ms"), F.col("latency_ms"))).alias("avg_latency_ms"),
        F.avg(F.col("success").cast("double")).alias("success_rate"))


def session_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions of a week return in later weeks, and how they rate the tool then."""
    return usage.session_cohorts(_interactions(spark, tables_dir), _feedback(spark, tables_dir))


def attribute_feedback(spark: SparkSession, tables_dir: str, report: str | None = None) -> DataFrame:
    """Each rating with the request it judges; writes a comparison of the models to
    ``report`` (a new folder by default)."""
    out = new_work_dir(spark, "attributed-feedback")
    attribution.attribute_feedback(_feedback(spark, tables_dir), _interactions(spark, tables_dir)).write.parquet(out)
    attributed = spark.read.parquet(out)
    attribution.ratings_by_model(attributed).write.parquet(report or new_work_dir(spark, "ratings-by-model"))
    return attributed


def summarize_and_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every logged request with its model and append the new log rows to
    a log table; returns the appended rows read back from the table."""
    log = _interactions(spark, tables_dir)
    rows = summarize_requests(log, max_id(log))
    path = new_work_dir(spark, "interaction-log")
    append_parquet(rows, path)
    return spark.read.parquet(path)


def record_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise every feedback row as a new submission and append it to a feedback
    log with increasing ids; returns the appended rows."""
    fb = _feedback(spark, tables_dir)
    rows = normalize_feedback(fb, max_id(fb))
    path = new_work_dir(spark, "feedback-log")
    append_parquet(rows, path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB); views: interactions, feedback ---------------------------

_WS = WS_CLASS
_NNAN = "CASE WHEN CAST(latency_ms AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE latency_ms END"
_HOUR = "CAST(date_trunc('hour', \"timestamp\") AS TIMESTAMP)"

METRIC_SUMMARY_SQL = f"""
SELECT CAST(i.n AS BIGINT) AS requests,
       CASE WHEN i.n = 0 THEN 0.0 ELSE i.lat END AS avg_latency_ms,
       CASE WHEN i.n = 0 THEN 0.0 ELSE i.ok END AS success_rate,
       f.u AS avg_usability, f.a AS avg_accuracy, f.r AS recommend_rate
FROM (SELECT count(*) AS n, avg({_NNAN}) AS lat, avg(success) AS ok FROM interactions) i,
     (SELECT avg(usability_rating) AS u, avg(accuracy_rating) AS a, avg(would_recommend) AS r FROM feedback) f"""
HOURLY_REQUESTS_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS requests FROM interactions WHERE "timestamp" IS NOT NULL GROUP BY 1"""
USAGE_BY_FEATURE_SQL = f"""
SELECT feature, count(*) AS requests, avg({_NNAN}) AS avg_latency_ms, avg(success) AS success_rate
FROM interactions WHERE feature IS NOT NULL GROUP BY feature"""
USAGE_BY_MODEL_SQL = f"""
SELECT model_name, count(*) AS requests, avg({_NNAN}) AS avg_latency_ms, avg(success) AS success_rate,
       avg(input_tokens) AS avg_input_tokens, avg(output_tokens) AS avg_output_tokens
FROM interactions WHERE model_name IS NOT NULL GROUP BY model_name"""
LATENCY_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_NNAN} AS x FROM interactions WHERE {_NNAN} IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT lo, hi, m * pow(10, k) AS step
      FROM r, (SELECT unnest([1, 2, 5]) AS m), (SELECT unnest(range(-12, 20)) AS k)
      WHERE hi > lo AND (hi - lo) / (m * pow(10, k)) <= 30 + 1e-12),
s AS (SELECT lo, hi, min(step) AS step FROM c GROUP BY lo, hi)
SELECT k * step AS bin_start, (k + 1) * step AS bin_end, count(*) AS count
FROM (SELECT least(floor(x / step), ceil(hi / step) - 1) AS k, step FROM v, s) GROUP BY k, step
UNION ALL
SELECT lo, lo, (SELECT count(*) FROM v) FROM r WHERE hi = lo"""
MELT_RATINGS_SQL = """
SELECT id, 'usability_rating' AS metric, usability_rating AS rating FROM feedback
UNION ALL SELECT id, 'accuracy_rating', accuracy_rating FROM feedback"""
RATING_HISTOGRAM_SQL = f"""
SELECT metric, rating, count(*) AS count FROM ({MELT_RATINGS_SQL}) WHERE rating IS NOT NULL GROUP BY ALL"""
TOKENS_VS_LATENCY_SQL = f"""
SELECT model_name, input_tokens, {_NNAN} AS latency_ms, count(*) AS points FROM interactions
WHERE input_tokens IS NOT NULL AND {_NNAN} IS NOT NULL GROUP BY ALL"""
USABILITY_VS_ACCURACY_SQL = """
SELECT feature, usability_rating, accuracy_rating, count(*) AS points FROM feedback
WHERE usability_rating IS NOT NULL AND accuracy_rating IS NOT NULL GROUP BY ALL"""
ROLLING_SUCCESS_RATE_SQL = f"""
SELECT id, {_HOUR} AS hour,
       avg(success) OVER (ORDER BY id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS success_rate
FROM interactions"""
RECENT_FEEDBACK_SQL = "SELECT * FROM feedback"
FIRST_ROWS_SQL = "SELECT * FROM interactions ORDER BY id LIMIT 10"
_WORDS = f"CAST(len(list_filter(regexp_split_to_array(@C@, '{_WS}+'), lambda w: w <> '')) AS BIGINT)"
TOKEN_COUNT_SQL = (f"SELECT id, CASE WHEN user_input IS NOT NULL THEN {_WORDS.replace('@C@', 'user_input')} END AS input_words, "
                   f"CASE WHEN model_output IS NOT NULL THEN {_WORDS.replace('@C@', 'model_output')} END AS output_words "
                   "FROM interactions")
_SUMMARY = (f"CASE WHEN @C@ IS NULL THEN NULL ELSE coalesce(nullif(array_to_string(list_slice(list_filter("
            f"list_transform(string_split(replace(@C@, chr(10), ' '), '.'), lambda p: regexp_replace(p, '^{_WS}+|{_WS}+$', '', 'g')),"
            f" lambda p: p <> ''), 1, 2), '. '), '') || '.', '') END")
SUMMARIZE_TEXT_SQL = f"SELECT id, {_SUMMARY.replace('@C@', 'user_input')} AS summary FROM interactions"
_ECHO = "substr(@C@, 1, greatest(60, CAST(floor(length(@C@) / 2) AS BIGINT)))"
ECHO_SUMMARY_SQL = f"SELECT id, {_ECHO.replace('@C@', 'user_input')} AS summary FROM interactions"
SUMMARIZE_AND_LOG_SQL = f"""
SELECT (SELECT max(id) FROM interactions) + id - min(id) OVER () + 1 AS id, id AS source_id,
       session_id, "timestamp", 'summarize' AS feature, user_input, out AS model_output, model_name, latency_ms,
       1 AS success, {_WORDS.replace('@C@', 'user_input')} AS input_tokens, {_WORDS.replace('@C@', 'out')} AS output_tokens
FROM (SELECT *, CASE WHEN model_name = 'RuleBased v1' THEN {_SUMMARY.replace('@C@', 'user_input')}
                     ELSE {_ECHO.replace('@C@', 'user_input')} END AS out
      FROM interactions WHERE user_input IS NOT NULL)"""
RECORD_FEEDBACK_SQL = f"""
SELECT (SELECT max(id) FROM feedback) + id - min(id) OVER () + 1 AS id, id AS source_id, "timestamp",
       session_id, feature, usability_rating, accuracy_rating,
       CASE WHEN would_recommend = 1 THEN 1 ELSE 0 END AS would_recommend,
       nullif(regexp_replace(comments, '^{_WS}+|{_WS}+$', '', 'g'), '') AS comments
FROM feedback"""


SESSION_USAGE_SQL = f"""
SELECT session_id, count(*) AS requests, avg({_NNAN}) AS avg_latency_ms, avg(CAST(success AS DOUBLE)) AS success_rate
FROM interactions GROUP BY session_id"""

REPORTS = ("metric_summary", "hourly_requests", "latency_histogram", "rolling_success_rate",
           "usage_by_feature", "usage_by_model", "tokens_vs_latency", "rating_histogram",
           "usability_vs_accuracy", "recent_feedback")


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics page as one job: every report written as its own table under one
    folder; returns the manifest (report, path, rows).

    The log columns the page uses are read once and kept (memory, spilling to disk)
    while the reports are computed, then released.
    """
    from pyspark import StorageLevel

    inter = _interactions(spark, tables_dir).select(
        "id", "timestamp", "feature", "model_name", "latency_ms", "success", "input_tokens",
        "output_tokens").persist(StorageLevel.MEMORY_AND_DISK)
    fb = _feedback(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    out = new_work_dir(spark, "usage-report")
    reports = {
        "metric_summary": usage.metric_summary(inter, fb),
        "hourly_requests": usage.hourly_requests(inter),
        "latency_histogram": usage.latency_histogram(inter),
        "rolling_success_rate": usage.rolling_success_rate(inter),
        "usage_by_feature": usage.usage_by(inter, "feature"),
        "usage_by_model": usage.usage_by(inter, "model_name", tokens=True),
        "tokens_vs_latency": usage.tokens_vs_latency(inter),
        "rating_histogram": usage.rating_histogram(fb),
        "usability_vs_accuracy": usage.usability_vs_accuracy(fb),
        "recent_feedback": usage.recent_feedback(fb),
    }
    manifest = []
    for name in REPORTS:
        path = f"{out}/{name}"
        reports[name].write.mode("errorifexists").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    inter.unpersist()
    fb.unpersist()
    return spark.createDataFrame(manifest, "report string, path string, rows bigint")
ATTRIBUTE_FEEDBACK_SQL = """
WITH rated AS (SELECT row_number() OVER () AS n, * FROM feedback),
judged AS (
  SELECT r.n, i.id AS request_id, i.model_name, i.latency_ms,
         row_number() OVER (PARTITION BY r.n ORDER BY i."timestamp" DESC, i.id DESC) AS place
  FROM rated r JOIN interactions i ON i.session_id = r.session_id AND i.feature = r.feature AND i."timestamp" <= r."timestamp")
SELECT r.id, j.request_id, j.model_name, j.latency_ms, r.usability_rating, r.accuracy_rating, r.would_recommend
FROM rated r LEFT JOIN judged j ON j.n = r.n AND j.place = 1"""
SESSION_COHORTS_SQL = """
WITH began AS (
  SELECT session_id, CAST(date_trunc('week', min("timestamp")) AS DATE) AS cohort FROM interactions GROUP BY session_id),
events AS (
  SELECT session_id, "timestamp", true AS request, NULL AS u, NULL AS a, NULL AS r FROM interactions
  UNION ALL SELECT session_id, "timestamp", false, usability_rating, accuracy_rating, would_recommend FROM feedback)
SELECT cohort, CAST(date_diff('day', cohort, CAST(date_trunc('week', "timestamp") AS DATE)) // 7 AS INTEGER) AS week,
       count(DISTINCT session_id) FILTER (WHERE request) AS sessions, count(*) FILTER (WHERE request) AS requests,
       count(*) FILTER (WHERE NOT request) AS ratings, avg(u) AS avg_usability, avg(a) AS avg_accuracy, avg(r) AS recommend_rate
FROM events JOIN began USING (session_id) GROUP BY ALL"""
