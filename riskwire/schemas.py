"""Declared schemas of the stored and exchanged datasets."""

from pyspark.sql import types as T

ARTICLE_FIELDS = ("title", "description", "content", "source", "url", "publishedAt", "country")

ARTICLE = T.StructType([T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS])

NEWS_BATCH = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("countries", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("count", T.LongType()),
    T.StructField("articles", T.ArrayType(ARTICLE)),
])

NEWS_BATCH_TABLE = T.StructType([T.StructField("file_name", T.StringType())] + NEWS_BATCH.fields)

HEADLINE_RESPONSES_TABLE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RAW_ARTICLE = T.StructType([
    T.StructField("source", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
])

HEADLINE_RESPONSE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(RAW_ARTICLE)),
])

MACRO = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
])

FEATURES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
])
LABELLED_FEATURES = T.StructType([*FEATURES.fields, T.StructField("risk_score", T.DoubleType())])

FEATURE_COLUMNS = ("sentiment_score", "gdp", "unemployment", "cpi")

INTERACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("feature", T.StringType()),
    T.StructField("user_input", T.StringType()),
    T.StructField("model_output", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("success", T.IntegerType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
])

FEEDBACK = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("usability_rating", T.LongType()),
    T.StructField("accuracy_rating", T.LongType()),
    T.StructField("would_recommend", T.IntegerType()),
    T.StructField("comments", T.StringType()),
])

DASHBOARD_FEEDBACK_COLUMNS = ("timestamp", "rating", "comments", "email", "filters_countries",
                              "filters_start_date", "filters_end_date", "filters_versions")
DASHBOARD_FEEDBACK = T.StructType([T.StructField(c, T.StringType()) for c in DASHBOARD_FEEDBACK_COLUMNS])

RISK_VIEW = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

CHUNK_SCORES = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]))

SENTIMENT = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("probabilities", T.StructType([
        T.StructField("positive", T.DoubleType()),
        T.StructField("negative", T.DoubleType()),
        T.StructField("neutral", T.DoubleType())])),
])
