"""Daily feature table: article sentiment rolled up by day and country, macro joined.

The roll-up is a mean of means: every country weighs the same in a day however many
articles it has. Both levels are hash aggregates with map-side partial aggregation;
the macro table is a fixed-size daily series joined by broadcast once its size is
proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwire.functions.dates import published_date, strict_date
from riskwire.functions.numeric import nan_to_null
from riskwire.functions.text import article_text
from riskwire.operators.lexicon import score_texts
from riskwire.schemas import FEATURE_COLUMNS
from riskwire.session import spread

# Weights of the placeholder risk label: sentiment, gdp, unemployment, cpi.
RISK_WEIGHTS = (0.4, -0.2, 0.3, 0.1)
MACRO_COLUMNS = ("gdp", "unemployment", "cpi")


def articles_with_text(articles: DataFrame, keep=("file_name", "batch_timestamp", "position")) -> DataFrame:
    """Articles reduced to their context, ``text``, ``date`` and ``country``."""
    keep = [k for k in keep if k in articles.columns]
    return articles.select(*keep, "country", "publishedAt",
                           article_text().alias("text"),
                           published_date("publishedAt").alias("date"))


def scored_articles(articles: DataFrame, lexicon: DataFrame,
                    keep=("file_name", "batch_timestamp", "position")) -> DataFrame:
    """Every article with its context, ``date``, ``country`` and lexicon ``score``."""
    prepared = spread(articles_with_text(articles, keep))
    cols = [c for c in prepared.columns if c not in ("text", "publishedAt")]
    return score_texts(prepared, lexicon, "text", keep=cols)


def daily_country_sentiment(scored: DataFrame) -> DataFrame:
    """Mean article score and article count per (date, country); NULL keys dropped."""
    return (scored.where(F.col("date").isNotNull() & F.col("country").isNotNull())
            .groupBy("date", "country")
            .agg(F.avg("score").alias("sentiment_score"), F.count(F.lit(1)).alias("articles")))


def daily_sentiment(daily_country: DataFrame) -> DataFrame:
    """Unweighted mean of the per-country means, and the number of countries, per date."""
    return (daily_country.groupBy("date")
            .agg(F.avg("sentiment_score").alias("sentiment_score"),
                 F.count(F.lit(1)).alias("countries")))


def keep_last_release(macro_daily: DataFrame, key: str = "date", order: str = "released_at") -> DataFrame:
    """The row with the greatest ``order`` per ``key``, every column unchanged.

    A grouped ``max_by`` (partial aggregation, no sort) rather than a window.
    """
    others = [c for c in macro_daily.columns if c != key]
    return (macro_daily.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(order)).alias("_last"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in others]))


def read_macro(macro_daily: DataFrame) -> DataFrame:
    """Macro indicators keyed by a parsed DATE: bad dates dropped, latest release per
    date wins whole, NaN as NULL. Missing days stay missing."""
    parsed = (macro_daily
              .select(strict_date("date").alias("date"),
                      *[F.col(c).cast("double").alias(c) for c in MACRO_COLUMNS], "released_at")
              .where(F.col("date").isNotNull()))
    last = keep_last_release(parsed)
    return last.select("date", *[nan_to_null(c).alias(c) for c in MACRO_COLUMNS])


def join_macro(daily: DataFrame, macro: DataFrame) -> DataFrame:
    """Left join on the exact date; an empty macro table gives 0.0 indicators."""
    if macro.limit(1).count() == 0:
        return daily.select(*daily.columns, *[F.lit(0.0).alias(c) for c in MACRO_COLUMNS])
    m = macro.select("date", *MACRO_COLUMNS)
    return daily.join(m, "date", "left")


def risk_score(df: DataFrame, weights=RISK_WEIGHTS, noise_col: str | None = None,
               out: str = "risk_score") -> DataFrame:
    """Placeholder risk label: weighted sum of the four features, NULL read as 0
    inside the formula only, plus an optional noise column."""
    total = F.lit(0.0)
    for w, c in zip(weights, FEATURE_COLUMNS):
        if c in df.columns:
            total = total + F.lit(float(w)) * F.coalesce(F.col(c), F.lit(0.0))
    if noise_col:
        total = total + F.coalesce(F.col(noise_col), F.lit(0.0))
    return df.withColumn(out, total)


def conform_features(df: DataFrame) -> DataFrame:
    """Exactly date plus the four measures in order; absent measures become 0.0."""
    cols = [F.col("date").cast("date").alias("date")]
    for c in FEATURE_COLUMNS:
        cols.append(F.col(c).cast("double").alias(c) if c in df.columns else F.lit(0.0).alias(c))
    return df.select(*cols)


def complete_rows(df: DataFrame, columns=("date", *FEATURE_COLUMNS, "risk_score")) -> DataFrame:
    """Rows with every listed column non-NULL."""
    return df.dropna(subset=[c for c in columns if c in df.columns])


def upsert_by_date(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New rows win whole per date; stored dates without a new row survive.

    An anti join (no window, no sort) keeps the stored rows that are not replaced.
    """
    new_c = conform_features(new)
    kept = conform_features(stored).join(new_c.select("date"), "date", "left_anti")
    return kept.unionByName(new_c)


def daily_features(scored: DataFrame, macro: DataFrame) -> DataFrame:
    """Daily sentiment joined to macro indicators, in the five-column layout."""
    return daily_features_from_country(daily_country_sentiment(scored), macro)


def daily_features_from_country(daily_country: DataFrame, macro: DataFrame) -> DataFrame:
    """The same, from an already computed per-(date, country) table."""
    return conform_features(join_macro(daily_sentiment(daily_country), macro))


def country_daily_features(scored: DataFrame, macro: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """Per (date, country): mean score, article count, macro indicators and risk label."""
    return country_features_from(daily_country_sentiment(scored), macro, weights)


def country_features_from(daily_country: DataFrame, macro: DataFrame, weights=RISK_WEIGHTS) -> DataFrame:
    """The same, from an already computed per-(date, country) table."""
    out = risk_score(join_macro(daily_country, macro), weights)
    return out.select("date", "country", "sentiment_score", "articles", *MACRO_COLUMNS, "risk_score")


def feature_drift(features: DataFrame, macro_daily: DataFrame) -> DataFrame:
    """(date, feature, value, change, revision) for every date and measure of ``features``.

    change is NULL unless both days have a value; a gap of days is not bridged. revision is
    the last macro release's value minus the first's, NULL for the sentiment.
    """
    measures = ["sentiment_score", *MACRO_COLUMNS]
    before = features.select(F.date_add("date", 1).alias("date"), *[F.col(m).alias(f"before_{m}") for m in measures])
    releases = macro_daily.select(strict_date("date").alias("date"), "released_at",
                                  *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in MACRO_COLUMNS])
    revised = releases.where(F.col("date").isNotNull()).groupBy("date").agg(*[
        (F.max_by(F.struct(m), "released_at")[m] - F.min_by(F.struct(m), "released_at")[m]).alias(f"revision_{m}") for m in MACRO_COLUMNS])
    rows = features.join(before, "date", "left").join(revised, "date", "left")
    return rows.select("date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("feature"), F.col(m).alias("value"), (F.col(m) - F.col(f"before_{m}")).alias("change"),
                 (F.col(f"revision_{m}") if m in MACRO_COLUMNS else F.lit(None).cast("double")).alias("revision"))
        for m in measures])).alias("row")).select("date", "row.*")


def point_in_time_features(scored: DataFrame, macro_daily: DataFrame) -> DataFrame:
    """Per date and country, the features as they could be known at the end of that day, and the final label.

    ``scored`` are articles with their ``batch_timestamp``. A batch is known from the day written
    in it, a macro row from its release but not before its own date. Of the known macro rows the
    one with the latest date counts, in its latest known release. A batch or macro row without a
    usable time is never known; risk_score is made from everything, hindsight included.
    """
    known = published_date("batch_timestamp") <= F.col("date")
    daily = (scored.where("date is not null and country is not null").groupBy("date", "country")
             .agg(F.avg("score").alias("sentiment_score"), F.avg(F.when(known, F.col("score"))).alias("known_score"),
                  F.count(F.when(known, 1)).alias("articles")))
    labelled = risk_score(join_macro(daily, read_macro(macro_daily)))

    # What is known only grows, so the row in force is a running maximum by date and release.
    # It runs over one row for each calendar day, however many releases and countries there are.
    row = F.struct(strict_date("date").alias("macro_date"), "released_at", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in MACRO_COLUMNS])
    releases = (macro_daily.select(row.alias("row")).where("row.macro_date is not null and row.released_at is not null")
                .groupBy(F.greatest("row.macro_date", F.to_date("row.released_at")).alias("date")).agg(F.max("row").alias("row")))
    days = releases.unionByName(daily.select("date").distinct(), allowMissingColumns=True).groupBy("date").agg(F.max("row").alias("row"))
    in_force = days.select("date", F.max("row").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)).alias("row"))
    return labelled.select("date", "country", "known_score", "articles", "risk_score").join(in_force, "date", "left").select(
        "date", "country", F.col("known_score").alias("sentiment_score"), "articles", "row.macro_date",
        *[f"row.{c}" for c in MACRO_COLUMNS], "risk_score")
