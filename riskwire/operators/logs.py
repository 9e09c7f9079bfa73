"""Log records: summarised requests and normalised feedback, with new ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.functions.text import echo_summary, strip_ws, summarize, word_count
from riskwire.operators.ordering import ids_after
from riskwire.sources.tables import if_written

RULE_BASED_MODEL = "RuleBased v1"


def yes_flag(c: Column) -> Column:
    """1 for 1, true or "Yes" (any case), else 0 (NULL included)."""
    t = F.lower(F.trim(c.cast("string")))
    return F.when(t.isin("1", "true", "yes"), 1).otherwise(0).cast("int")


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest stored id (0 for an empty table): one aggregate, one number."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def following_ids(rows: DataFrame, start_after: int) -> DataFrame:
    """``rows`` with new ids above ``start_after`` in the order of their unique ``source_id``.

    The ids keep the gaps of the source ids, so no row has to be moved or counted.
    """
    first = rows.agg(F.min("source_id")).first()[0] or 0
    return rows.withColumn("id", F.col("source_id") + F.lit(start_after - first + 1))


def summarize_requests(requests: DataFrame, start_after: int, max_sentences: int = 2) -> DataFrame:
    """One new interaction row per request with text: the rule-based model gets the
    sentence summary, every other model the echo summary; ids follow input id order."""
    inp = requests.where(F.col("user_input").isNotNull())
    out = F.when(F.col("model_name") == RULE_BASED_MODEL, summarize("user_input", max_sentences)) \
        .otherwise(echo_summary("user_input"))
    rows = inp.select(F.col("id").alias("source_id"), "session_id", "timestamp",
                      F.lit("summarize").alias("feature"), "user_input", out.alias("model_output"),
                      "model_name", F.col("latency_ms").cast("double").alias("latency_ms"),
                      F.lit(1).cast("int").alias("success"))
    rows = rows.withColumn("input_tokens", word_count("user_input")) \
        .withColumn("output_tokens", word_count("model_output"))
    numbered = following_ids(rows, start_after)
    return numbered.select("id", "source_id", "session_id", "timestamp", "feature", "user_input",
                           "model_output", "model_name", "latency_ms", "success",
                           "input_tokens", "output_tokens")


def normalize_feedback(submissions: DataFrame, start_after: int) -> DataFrame:
    """Feedback submissions as log rows: recommend flag as 0/1, comments stripped of
    Unicode white space (empty as NULL), ids increasing after ``start_after``."""
    c = strip_ws(F.col("comments"))
    rows = submissions.select(
        F.col("id").alias("source_id"), "timestamp", "session_id", "feature",
        F.col("usability_rating").cast("bigint").alias("usability_rating"),
        F.col("accuracy_rating").cast("bigint").alias("accuracy_rating"),
        yes_flag(F.col("would_recommend")).alias("would_recommend"),
        F.when(c != "", c).alias("comments"))
    return following_ids(rows, start_after).select(
        "id", "source_id", "timestamp", "session_id", "feature", "usability_rating",
        "accuracy_rating", "would_recommend", "comments")


def dashboard_feedback_rows(submissions: DataFrame) -> DataFrame:
    """Dashboard ratings as CSV text rows: lists comma-joined, dates as yyyy-MM-dd,
    every absent value as ""."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def joined(c):
        return F.coalesce(F.array_join(F.col(c), ","), F.lit(""))

    def day(c):
        return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(""))

    return submissions.select(text("timestamp").alias("timestamp"), text("rating").alias("rating"),
                              text("comments").alias("comments"), text("email").alias("email"),
                              joined("filters_countries").alias("filters_countries"),
                              day("filters_start_date").alias("filters_start_date"),
                              day("filters_end_date").alias("filters_end_date"),
                              joined("filters_versions").alias("filters_versions"))


def append_with_ids(spark, rows: DataFrame, log_path: str, order_col: str, flags=("success",)) -> DataFrame:
    """Append ``rows`` to the Parquet log at ``log_path`` with ids after the log's
    stored maximum (following ``order_col``), flag columns stored as 0/1; returns the
    appended rows. One writer per log is assumed."""
    log = if_written(lambda: spark.read.parquet(log_path))
    stored_max = 0 if log is None else max_id(log)
    out = rows
    for f in flags:
        if f in out.columns:
            out = out.withColumn(f, yes_flag(F.col(f)))
    ids_after(out, order_col, stored_max).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("id") > stored_max)
