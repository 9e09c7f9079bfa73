"""The operators over a folder of Parquet tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwire.llm import (
    byte_bpe, chat_repair, exact_search, filter_audit, lattice_dedup, license_scan, mixing, quality_rules, simhash, source_audit, toxicity, url_trust,
)
from riskwire.session import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Share of the tokens that each language gets.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    ids = byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), ranks_path())
    decoded = byte_bpe.decode_documents(ids, ranks_path())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of all documents, with ``source`` as their host."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"), host="source", keep=["doc_id"])
    return judged.select("doc_id", "counts.*", "base_failed", "host_rejected", "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model of the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    score = toxicity.scorer(model)(F.col("text").cast("binary"))
    return (docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules and host trust for the urls of all pages."""
    return url_trust.judge(read_table(spark, tables_dir, "pages"))


def labelled_languages(docs: DataFrame, labels: DataFrame, *keys: str) -> DataFrame:
    """(doc_id, keys, domain): the language of the documents that the labels mark as good and harmless."""
    good = labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("good_id"))
    return docs.select("doc_id", *keys, "lang").join(good, F.col("doc_id") == F.col("good_id")).select("doc_id", *keys, F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates at which all documents enter a corpus with fixed shares of the languages."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, labelled_languages(docs, read_table(spark, tables_dir, "labels")), LANGUAGE_WEIGHTS)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, from a cosine of 0.95 on."""
    return lattice_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), least=0.95)


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, repaired to legal turns and rendered."""
    return chat_repair.format_chats(read_table(spark, tables_dir, "conversations"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each source, in every order."""
    return filter_audit.audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), part="source")


def source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_audit.divergence(read_table(spark, tables_dir, "documents"), least=30, top=50)
