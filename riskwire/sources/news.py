"""News sources and sinks: landed batch files and headline API response bodies."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire import schemas
from riskwire.functions.dates import published_date
from riskwire.operators.keywords import DEFAULT_KEYWORDS, keyword_match

BATCH_CONTEXT = ("file_name", "batch_timestamp", "position")
# Holds the text of a record that can't be parsed.
CORRUPT = "_corrupt_record"


def explode_batches(batches: DataFrame) -> DataFrame:
    """One row per element of ``articles`` with its batch context.

    A replayed batch yields its articles again; an empty or NULL list yields none.
    """
    ctx = [F.col("file_name")] if "file_name" in batches.columns else [F.lit(None).cast("string").alias("file_name")]
    return (batches
            .select(*ctx, F.col("timestamp").alias("batch_timestamp"),
                    F.posexplode("articles").alias("position", "a"))
            .select(*BATCH_CONTEXT, *[F.col(f"a.{f}").alias(f) for f in schemas.ARTICLE_FIELDS]))


def article_digest() -> Column:
    """Equal for two articles if all their fields are."""
    return F.sha2(F.to_json(F.struct(*schemas.ARTICLE_FIELDS)), 256)


def distinct_articles(articles: DataFrame) -> DataFrame:
    """Each distinct article once, with its date, the number of polls it occurs in and the first and last of them.

    Articles are the same when all fields are. They are grouped by a digest of the fields,
    so that long texts are neither sorted nor compared.
    """
    article = F.struct(*schemas.ARTICLE_FIELDS)
    return (articles.select(article_digest().alias("digest"), article.alias("article"), "batch_timestamp")
            .groupBy("digest").agg(
                F.any_value("article").alias("article"), F.count_distinct("batch_timestamp").alias("polls"),
                F.min("batch_timestamp").alias("first_seen"), F.max("batch_timestamp").alias("last_seen"))
            .select("article.*", published_date("article.publishedAt").alias("date"), "polls", "first_seen", "last_seen"))


def _scan_files(spark: SparkSession, path: str, schema: T.StructType, pattern: str | None, multi_line: bool) -> DataFrame:
    """JSON files with their names; by default both poll files and packed ones."""
    if pattern is None:
        return _scan_files(spark, path, schema, "news_*.json", True).union(_scan_files(spark, path, schema, "part-*.json", False))
    raw = (spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
           .json(path))
    return raw.withColumn("file_name", F.col("_metadata.file_name"))


def read_batch_files(spark: SparkSession, path: str, pattern: str | None = None, multi_line: bool = True) -> DataFrame:
    """Scan landed batch files with the declared batch schema (no inference).

    Poll files are named ``news_*``; each holds one JSON object, which may be pretty-printed.
    ``write_batches`` packs many records into files named ``part-*``, one in each line. A
    ``pattern`` reads other files, as one object each or (``multi_line`` off) as lines.
    An unreadable or empty file or line yields no article; ``rejected_files`` lists them.
    """
    return _scan_files(spark, path, schemas.NEWS_BATCH, pattern, multi_line)


def rejected_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, reason, record) of the batch files, or lines of packed files, that can't be used.

    reason is ``empty``, ``unreadable`` for text that is no JSON object of a batch, or
    ``no articles`` for an object without a list of them.
    """
    schema = T.StructType([*schemas.NEWS_BATCH.fields, T.StructField(CORRUPT, T.StringType())])
    records = _scan_files(spark, path, schema, None, True)
    reason = F.when(F.col(CORRUPT).isNotNull(), "unreadable").otherwise("no articles")
    bad = records.where(F.col("articles").isNull() | F.col(CORRUPT).isNotNull()).select("file_name", reason.alias("reason"), F.col(CORRUPT).alias("record"))
    # A scan passes over empty files; only the listing that it is planned from has them.
    listed = [(unquote(f.rsplit("/", 1)[-1]),) for f in records.inputFiles()]
    empty = spark.createDataFrame(listed, "file_name string").join(records.select("file_name"), "file_name", "left_anti")
    return bad.union(empty.select("file_name", F.lit("empty"), F.lit("")))


def read_bodies(responses: DataFrame, schema: T.StructType = schemas.HEADLINE_RESPONSE) -> DataFrame:
    """Response rows with their body parsed as ``r``, NULL if it isn't one valid JSON object.

    The parser stops behind the first value; read as the one element of a list, a body
    with more text behind it is invalid too.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(schema))
    return responses.withColumn("r", listed).withColumn("r", F.when(F.size("r") == 1, F.get("r", F.lit(0))))


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Response rows whose body is valid JSON with status "ok", body parsed."""
    return (read_bodies(responses)
            .where(F.col("r.status") == "ok")
            .select("response_id", "country", "fetched_at",
                    F.coalesce(F.col("r.articles"), F.array()).alias("articles")))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The responses that can't be used, with the reason and when their country was next polled with success.

    reason is ``unreadable`` for a body that is no JSON object, else ``status``; code and
    message are what the body says about it. A country's responses are looked at day by day,
    and its days by their first success, so that a busy country doesn't fill one task.
    """
    said = T.StructType([*schemas.HEADLINE_RESPONSE.fields, T.StructField("code", T.StringType()), T.StructField("message", T.StringType())])
    read = read_bodies(responses.select("response_id", "country", "fetched_at", "body"), said).withColumn("usable", F.coalesce(F.col("r.status") == "ok", F.lit(False)))
    day = F.to_date("fetched_at")
    polls = read.groupBy("country", "fetched_at").agg(F.max("usable").alias("usable")).withColumn("day", day)
    success = F.when(F.col("usable"), F.col("fetched_at"))
    later_days = Window.partitionBy("country").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = polls.groupBy("country", "day").agg(F.min(success).alias("first")).select("country", "day", F.min("first").over(later_days).alias("next_day"))
    same_day = Window.partitionBy("country", "day").orderBy("fetched_at").rowsBetween(1, Window.unboundedFollowing)
    polls = polls.select("country", "fetched_at", "day", F.min(success).over(same_day).alias("same_day")).join(days, ["country", "day"])
    recovered = polls.select("country", "fetched_at", F.coalesce("same_day", "next_day").alias("recovered_at"))
    return (read.where(~F.col("usable")).join(recovered, ["country", "fetched_at"], "left")
            .select("response_id", "country", "fetched_at", F.when(F.col("r").isNull(), "unreadable").otherwise("status").alias("reason"),
                    "r.code", "r.message", "recovered_at", "body"))


def parse_headline_responses(responses: DataFrame) -> DataFrame:
    """One row per raw article of every ok response, keyed by (response_id, position)."""
    return (parsed_responses(responses)
            .select("response_id", "country", F.posexplode("articles").alias("position", "a"))
            .select("response_id", "position", "country",
                    *[F.col(f"a.{f}").alias(f) for f in ("title", "description", "content")],
                    F.col("a.source.name").alias("source_name"),
                    F.col("a.url").alias("url"), F.col("a.publishedAt").alias("publishedAt")))


def normalized_article(a: Column, country: Column) -> Column:
    """The seven normalised fields of a raw article, tagged with the requested country."""
    return F.struct(a["title"].alias("title"), a["description"].alias("description"),
                    a["content"].alias("content"), a["source"]["name"].alias("source"),
                    a["url"].alias("url"), a["publishedAt"].alias("publishedAt"),
                    country.alias("country"))


def normalize_articles(raw: DataFrame) -> DataFrame:
    """Raw articles (from ``parse_headline_responses``) reduced to the seven fields."""
    return raw.select("response_id", "position", "title", "description", "content",
                      F.col("source_name").alias("source"), "url", "publishedAt", "country")


def _iso_text(timestamp: str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` as the clock shows it, whatever the session's time zone."""
    text = F.col(timestamp).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 6), 6, "0"))


def batches_from_responses(responses: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """One batch record per ok response that keeps at least one finance article.

    Filtering runs inside each response's own array, so no shuffle is needed; the
    article list of a record is bounded by the API page size.
    """
    kws = list(keywords)
    parsed = parsed_responses(responses)
    kept = F.filter(F.col("articles"),
                    lambda a: keyword_match([a["title"], a["description"], a["content"]], kws))
    return (parsed
            .select("response_id", "fetched_at", "country",
                    F.transform(kept, lambda a: normalized_article(a, F.col("country"))).alias("articles"))
            .where(F.size("articles") > 0)
            .select("response_id",
                    _iso_text("fetched_at").alias("timestamp"),
                    F.array(F.col("country")).alias("countries"),
                    F.array(*[F.lit(k) for k in kws]).alias("keywords"),
                    F.size("articles").cast("bigint").alias("count"),
                    "articles"))


def wrap_batches(articles: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Group article rows into one batch record for each ``batch_timestamp``."""
    fields = [F.col(f) for f in schemas.ARTICLE_FIELDS]
    grouped = articles.groupBy("batch_timestamp").agg(
        F.array_sort(F.collect_list(F.struct(F.col("position").alias("_pos"), *fields))).alias("_items"),
        F.array_sort(F.collect_set("country")).alias("countries"), F.count(F.lit(1)).alias("count"))
    return grouped.select(
        F.col("batch_timestamp").alias("timestamp"), "countries",
        F.array(*[F.lit(k) for k in keywords]).alias("keywords"), "count",
        F.transform("_items", lambda s: F.struct(*[s[f].alias(f) for f in schemas.ARTICLE_FIELDS])).alias("articles"))


def write_batches(batches: DataFrame, path: str, max_records_per_file: int = 0) -> None:
    """Write batch records as JSON files, one record in each line; a batch with no articles writes nothing.

    A task packs all its records into one file, unless ``max_records_per_file`` sets a limit.
    """
    (batches.where(F.size("articles") > 0)
     .select(*[c for c in ("timestamp", "countries", "keywords", "count", "articles")])
     .write.mode("append").option("maxRecordsPerFile", max_records_per_file)
     .option("ignoreNullFields", False).json(path))
