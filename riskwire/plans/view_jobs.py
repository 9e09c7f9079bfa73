"""Risk dashboard jobs over a folder holding ``risk_rows`` and ``dashboard_feedback``.

Filter parameters default to no filter: all countries, all versions and all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskwire import schemas
from riskwire.operators import views
from riskwire.session import new_work_dir, read_table
from riskwire.sources.logs import append_csv, log_query as run_log_query, read_csv
from riskwire.functions.text import WS_CLASS


def _view(spark, tables_dir):
    return views.conform_risk_view(read_table(spark, tables_dir, "risk_rows"))


def conform_risk_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard export with a parsed date and a numeric risk score."""
    return _view(spark, tables_dir)


def filter_risk_view(spark: SparkSession, tables_dir: str, countries=(), versions=(),
                     start=None, end=None) -> DataFrame:
    """The conformed view filtered by countries, versions and an inclusive day range."""
    return views.filter_risk_view(_view(spark, tables_dir), countries, versions, start, end)


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value domains of the dashboard's filters."""
    return views.filter_domains(_view(spark, tables_dir))


def average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean numeric rating of the dashboard feedback."""
    return views.average_rating(read_table(spark, tables_dir, "dashboard_feedback"))


def rated_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each dashboard rating judged: the size and the mean risk of its view."""
    return views.rated_views(read_table(spark, tables_dir, "dashboard_feedback"), _view(spark, tables_dir))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 200 rows of the risk view."""
    return views.latest_predictions(_view(spark, tables_dir))


def risk_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk by date, one series per country."""
    return views.risk_series(_view(spark, tables_dir))


def log_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard feedback through a log query, timestamp coerced."""
    return run_log_query(spark, "SELECT * FROM {t}", t=read_table(spark, tables_dir, "dashboard_feedback"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE and R-squared of the stored risk scores against the linear formula."""
    v = _view(spark, tables_dir).dropna(subset=["sentiment_score", "gdp", "unemployment"])
    return views.regression_metrics(views.formula_risk(v), "risk_score", "predicted")


def risk_dashboard_export(spark: SparkSession, tables_dir: str, countries=(), versions=(),
                          start=None, end=None) -> DataFrame:
    """Filter the view, sort it by date and write it as one CSV file with a header;
    returns the rows read back from the file."""
    out = views.by_date(views.filter_risk_view(_view(spark, tables_dir), countries, versions, start, end))
    path = new_work_dir(spark, "risk-export")
    append_csv(out, path, single_file=True)
    return read_csv(spark, path, schemas.RISK_VIEW)


# ---- reference SQL (DuckDB); views: risk_rows, dashboard_feedback --------------------

_WS = WS_CLASS
_DEC = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_TRIMMED = f"regexp_replace(@C@, '^{_WS}+|{_WS}+$', '', 'g')"
_NUM = (f"CASE WHEN regexp_full_match({_TRIMMED}, '{_DEC}') THEN CAST({_TRIMMED} AS DOUBLE) END")
_DT = (r"CASE WHEN regexp_full_match(published_at, '^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') "
       "AND try_cast(substr(published_at, 1, 10) AS DATE) IS NOT NULL "
       "THEN CAST(try_cast(published_at AS TIMESTAMP) AS TIMESTAMP) END")
CONFORM_RISK_VIEW_SQL = f"""
SELECT country, title, sentiment_score, gdp, unemployment,
       coalesce({_NUM.replace('@C@', 'risk_score')}, 0.0) AS risk_score, model_version, {_DT} AS date
FROM risk_rows"""
FILTER_RISK_VIEW_SQL = f"""
SELECT * FROM ({CONFORM_RISK_VIEW_SQL})
WHERE date IS NOT NULL"""
FILTER_DOMAINS_SQL = f"""
SELECT min(date) AS min_date, max(date) AS max_date,
       coalesce(list_sort(list_distinct(list(country))), []) AS countries,
       coalesce(list_sort(list_distinct(list(model_version))), []) AS versions,
       coalesce(list_slice(list_sort(list_distinct(list(country))), 1, 5), []) AS default_countries
FROM ({CONFORM_RISK_VIEW_SQL})"""
AVERAGE_RATING_SQL = f"""
SELECT round_even(avg({_NUM.replace('@C@', 'rating')}), 2) AS avg_rating,
       count({_NUM.replace('@C@', 'rating')}) AS ratings FROM dashboard_feedback"""
RISK_SERIES_SQL = f"SELECT country, date, risk_score FROM ({CONFORM_RISK_VIEW_SQL})"
LATEST_PREDICTIONS_SQL = f"""
SELECT country, date, title, risk_score, model_version FROM ({CONFORM_RISK_VIEW_SQL})
ORDER BY date DESC NULLS LAST, country ASC NULLS LAST, model_version ASC NULLS LAST,
         risk_score ASC NULLS LAST, title ASC NULLS LAST
LIMIT 200"""
LOG_QUERY_SQL = r"""
SELECT CASE WHEN regexp_full_match("timestamp", '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?$')
            THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
       rating, comments, email, filters_countries, filters_start_date, filters_end_date, filters_versions
FROM dashboard_feedback"""
REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS rows, avg(abs(e)) AS mae,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN var_pop(y) = 0 THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg(e * e) / var_pop(y) END AS r2
FROM (SELECT risk_score AS y, risk_score - (0.4 * sentiment_score + -0.2 * gdp + 0.3 * unemployment) AS e
      FROM ({CONFORM_RISK_VIEW_SQL})
      WHERE sentiment_score IS NOT NULL AND gdp IS NOT NULL AND unemployment IS NOT NULL)"""
RISK_DASHBOARD_EXPORT_SQL = FILTER_RISK_VIEW_SQL
_DAY = r"CASE WHEN regexp_full_match(@C@, '\d{4}-\d{2}-\d{2}') THEN try_cast(@C@ AS DATE) END"
RATED_VIEWS_SQL = f"""
WITH f AS (
  SELECT row_number() OVER () AS id, *, {_DAY.replace('@C@', 'filters_start_date')} AS first_day,
         {_DAY.replace('@C@', 'filters_end_date')} AS last_day FROM dashboard_feedback)
SELECT "timestamp", {_NUM.replace('@C@', 'rating')} AS rating, filters_countries, filters_start_date, filters_end_date,
       filters_versions, count(v.date) AS rows, avg(v.risk_score) AS avg_risk
FROM f LEFT JOIN (SELECT country, model_version, risk_score, date FROM ({CONFORM_RISK_VIEW_SQL}) WHERE date IS NOT NULL) v
  ON (filters_countries = '' OR list_contains(string_split(filters_countries, ','), v.country))
 AND (filters_versions = '' OR list_contains(string_split(filters_versions, ','), v.model_version))
 AND (first_day IS NULL OR CAST(v.date AS DATE) >= first_day) AND (last_day IS NULL OR CAST(v.date AS DATE) <= last_day)
GROUP BY id, "timestamp", f.rating, filters_countries, filters_start_date, filters_end_date, filters_versions"""
