"""The risk dashboard's view: conform an export, filter it, and derive its widgets."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.functions.dates import date_or_datetime, strict_date
from riskwire.functions.numeric import decimal_or_null

DATE_COLUMN_NAMES = ("date", "timestamp", "published_at")
DEFAULTS = {"country": "Unknown", "risk_score": 0.0, "model_version": "v1"}
RISK_WEIGHTS = {"sentiment_score": 0.4, "gdp": -0.2, "unemployment": 0.3, "cpi": 0.1}


def _as_timestamp(df: DataFrame, name: str):
    dt = df.schema[name].dataType
    if isinstance(dt, T.StringType):
        return date_or_datetime(F.col(name))
    return F.col(name).cast("timestamp_ntz")


def find_date_column(df: DataFrame) -> str | None:
    """The first column named date, timestamp or published_at (any case); else the
    first text column whose every non-NULL value parses; else None."""
    for c in df.columns:
        if c.lower() in DATE_COLUMN_NAMES:
            return c
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return None
    fails = df.agg(*[F.count(F.when(F.col(c).isNotNull() & date_or_datetime(F.col(c)).isNull(), 1)).alias(c)
                     for c in texts]).first()
    for c in texts:
        if fails[c] == 0:
            return c
    return None


def conform_risk_view(rows: DataFrame, today: datetime.date | None = None) -> DataFrame:
    """Parsed ``date`` (TIMESTAMP_NTZ), numeric ``risk_score`` (bad text as 0.0) and the
    required columns; absent columns get defaults, stored NULLs stay NULL."""
    date_col = find_date_column(rows)
    if date_col is not None:
        date_expr = _as_timestamp(rows, date_col)
    else:
        date_expr = F.lit(today or datetime.date.today()).cast("timestamp_ntz")
    cols = []
    for c in rows.columns:
        if c == date_col:
            continue
        if c == "risk_score":
            expr = F.coalesce(decimal_or_null(F.col(c).cast("string")), F.lit(0.0)) \
                if isinstance(rows.schema[c].dataType, T.StringType) \
                else F.coalesce(F.col(c).cast("double"), F.lit(0.0))
            cols.append(expr.alias(c))
        else:
            cols.append(F.col(c))
    present = set(rows.columns)
    for c, v in DEFAULTS.items():
        if c not in present:
            cols.append(F.lit(v).alias(c))
    cols.append(date_expr.alias("date"))
    return rows.select(*cols)


def filter_risk_view(view: DataFrame, countries=(), versions=(), start=None, end=None) -> DataFrame:
    """Rows whose country and version are selected (empty selection: no filter) and
    whose calendar day lies in [start, end]; NULL dates drop out."""
    cond = F.col("date").isNotNull()
    if countries:
        cond = cond & F.col("country").isin(list(countries))
    if versions:
        cond = cond & F.col("model_version").isin(list(versions))
    day = F.to_date("date")
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (day <= F.lit(end).cast("date"))
    return view.where(cond)


def filter_domains(view: DataFrame, default_count: int = 5) -> DataFrame:
    """Date range, sorted distinct countries and versions, and the default countries."""
    return view.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                    F.sort_array(F.collect_set("country")).alias("countries"),
                    F.sort_array(F.collect_set("model_version")).alias("versions")) \
        .withColumn("default_countries", F.slice("countries", 1, default_count))


def average_rating(feedback: DataFrame, places: int = 2) -> DataFrame:
    """Mean of the numeric ratings, rounded half-even, and how many counted."""
    r = decimal_or_null(F.col("rating"))
    return feedback.agg(F.bround(F.avg(r), places).alias("avg_rating"),
                        F.count(r).alias("ratings"))


FILTER_COLUMNS = ("filters_countries", "filters_start_date", "filters_end_date", "filters_versions")


def rated_views(feedback: DataFrame, view: DataFrame) -> DataFrame:
    """Each dashboard rating with the rows and the mean risk of the view that its filters select.

    The filters are as the feedback file has them: comma-joined values and days, empty or NULL
    for no filter; an unusable day is no bound. A rating that isn't a number becomes NULL.

    The view is first summed up for each country, version and day, and once more over all
    countries and all versions, which stand as ``*``. Filters used by many ratings are looked
    up once. So the join grows with the distinct filters and their days, not with the view.
    """
    def choices(column):
        chosen = F.transform(F.array_distinct(F.split(column, ",")), lambda v: F.concat(F.lit("="), v))
        return F.explode(F.when(F.coalesce(F.col(column), F.lit("")) == "", F.array(F.lit("*"))).otherwise(chosen))

    def either(column):
        return F.explode(F.array(F.lit("*"), F.concat(F.lit("="), column)))

    sums = [F.sum("rows").alias("rows"), F.sum("risk").alias("risk")]
    days = (view.where("date is not null").groupBy("country", "model_version", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("risk_score").alias("risk")))
    cells = (days.withColumn("one_country", either("country")).withColumn("one_version", either("model_version"))
             .groupBy("one_country", "one_version", "day").agg(*sums))
    filters = feedback.select(*FILTER_COLUMNS).distinct()
    chosen = (filters.withColumn("one_country", choices("filters_countries")).withColumn("one_version", choices("filters_versions"))
              .withColumn("start", strict_date("filters_start_date")).withColumn("end", strict_date("filters_end_date")))
    inside = F.coalesce(F.col("day") >= F.col("start"), F.lit(True)) & F.coalesce(F.col("day") <= F.col("end"), F.lit(True))
    found = chosen.join(cells, ["one_country", "one_version"]).where(inside).groupBy(*FILTER_COLUMNS).agg(*sums)
    found = found.select(*[F.col(c).alias(f"of_{c}") for c in FILTER_COLUMNS], "rows", (F.col("risk") / F.col("rows")).alias("avg_risk"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in FILTER_COLUMNS]
    return feedback.join(found, same, "left").select(
        "timestamp", decimal_or_null("rating").alias("rating"), *FILTER_COLUMNS, F.coalesce("rows", F.lit(0)).alias("rows"), "avg_risk")


def latest_predictions(view: DataFrame, n: int = 200) -> DataFrame:
    """The newest ``n`` rows (NULL dates last) with the columns a preview shows."""
    cols = [c for c in ("country", "date", "title", "risk_score", "model_version") if c in view.columns]
    ties = [F.asc_nulls_last(c) for c in ("country", "model_version", "risk_score", "title") if c in view.columns]
    return view.orderBy(F.desc_nulls_last("date"), *ties).limit(n).select(*cols)


def by_date(view: DataFrame) -> DataFrame:
    """Ascending date, NULL dates last. The trailing keys only break ties, so that the
    range partitioner can split a date holding many rows across tasks."""
    ties = [F.asc_nulls_last(c) for c in ("country", "model_version", "risk_score", "title") if c in view.columns]
    return view.orderBy(F.asc_nulls_last("date"), *ties)


def risk_series(view: DataFrame) -> DataFrame:
    """Risk by ascending date (NULL dates last), one series per country, no aggregation."""
    return by_date(view.select("country", "date", "risk_score"))


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: tuple[str, ...] = ()) -> DataFrame:
    """rows, MAE and R-squared in one aggregate, for each group of ``by`` if given.

    R-squared uses the population variance of the actual values; for a constant
    actual it is 1.0 when every prediction is exact and 0.0 otherwise. No rows:
    NULL metrics.
    """
    e = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"),
                 F.avg(e * e).alias("_mse"), F.var_pop(actual).alias("_var"),
                 F.max(F.abs(e)).alias("_maxerr"))
    r2 = (F.when(F.col("rows") == 0, F.lit(None).cast("double"))
          .when(F.col("_var") == 0, F.when(F.col("_maxerr") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_mse") / F.col("_var")))
    return agg.select(*by, F.col("rows").cast("bigint").alias("rows"),
                      F.col("mae").alias("mae"), r2.alias("r2"))


def formula_risk(df: DataFrame, weights=None, out: str = "predicted") -> DataFrame:
    """The linear risk formula over whichever feature columns exist (absent as 0)."""
    weights = weights or RISK_WEIGHTS
    total = F.lit(0.0)
    for c, w in weights.items():
        if c in df.columns:
            total = total + F.lit(float(w)) * F.col(c)
    return df.withColumn(out, total)


def compare_scores(df: DataFrame, first: str, second: str, by: str = "country") -> DataFrame:
    """Per ``by``: articles, both mean scores, how often the signs agree, and the correlation.

    The correlation is NULL where one of the scores never varies.
    """
    constant = (F.min(first) == F.max(first)) | (F.min(second) == F.max(second))
    spread = F.stddev_pop(first) * F.stddev_pop(second)  # F.corr fails for a score that never varies
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("articles"), F.avg(first).alias(f"{first}_mean"), F.avg(second).alias(f"{second}_mean"),
        F.avg((sign(first) == sign(second)).cast("double")).alias("agreement"),
        F.when(~constant, F.try_divide(F.covar_pop(first, second), spread)).alias("correlation"))


def sign(score: str):
    """-1, 0 or 1; sizes below 1e-9 are zero."""
    return F.when(F.abs(score) < 1e-9, 0.0).otherwise(F.signum(score))
