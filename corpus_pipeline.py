"""From raw documents to a tokenised training corpus: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes each
result to the shared folder and hands it to the next stage. The first stage gives each row
a key, as a doc_id may be null or repeated; it goes when documents are copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwire.llm import byte_bpe, mixing, quality_rules, queries, simhash, toxicity
from riskwire.llm.stores import written
from riskwire.session import read_table

KEY = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a stored key for each row; those that have one stay as they are."""
    return docs if KEY in docs.columns else written(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go; the others get their row's key."""
    model = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.scorer(model)(F.col("text").cast("binary")) < 0.5).withColumn(KEY, F.monotonically_increasing_id())


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the quality rules, or whose host does, go."""
    return quality_rules.judge(docs, host="source").where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates one row stays, that with the smallest doc_id; null counts as the largest."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows.select(F.col(KEY).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    named = groups.select(F.col("doc_id").alias(KEY), "component_id").join(rows.select(KEY, "doc_id"), KEY)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", KEY))
    kept = named.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{KEY}").alias(KEY))
    return rows.join(kept, KEY, "left_semi").select(*rows.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents enter as often as the target weights ask for; every document enters once at least."""
    rows = keyed(docs)
    labelled = queries.labelled_languages(rows, read_table(spark, tables_dir, "labels"), KEY)
    rates = mixing.mix(rows, labelled, queries.LANGUAGE_WEIGHTS, floor=1.0, key=KEY)
    more = rates.where("copies > 1").select(F.col(KEY).alias("again"), F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("copy"))
    return rows.union(rows.join(more, rows[KEY] == more["again"]).select(*(rows[c] for c in rows.columns))).drop(KEY)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, as the corpus is stored for training."""
    return byte_bpe.encode_documents(docs, queries.ranks_path(), ["doc_id", "source"]).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("byte-level BPE encoding", encode),
]


def results(spark: SparkSession, docs: DataFrame, tables_dir: str, stages=STAGES) -> Iterator[tuple[str, DataFrame]]:
    """Each stage's name and its stored result, which the next one works on."""
    for name, stage in stages:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
        yield name, docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    *_, (_, docs) = results(spark, read_table(spark, tables_dir, "documents"), tables_dir)
    return docs


def token_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, lang, position, step, documents, tokens): what each step leaves of a source's texts in a language.

    Position 0 is the raw corpus. Texts are encoded once, before all steps, and carry their
    number of tokens along. A step that leaves nothing has a row with zeros; mixing may raise
    the counts, as it repeats documents.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", F.col("text").alias("whole"), "text")
    coded = byte_bpe.encode_documents(docs, queries.ranks_path(), ["doc_id", "source", "lang", "whole"])
    docs = written(coded.select("doc_id", "source", "lang", F.col("whole").alias("text"), F.size("ids").cast("long").alias("n_tokens")), "counted")
    steps = [("documents", docs), *results(spark, docs, tables_dir, STAGES[:-1])]
    sums = [left.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).withColumn("step", F.lit(name))
            for name, left in steps]
    found = reduce(DataFrame.union, sums).groupBy("source", "lang").agg(
        F.map_from_entries(F.collect_list(F.struct("step", F.struct("documents", "tokens")))).alias("at"))
    rows = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("step"),
                     *[F.coalesce(F.try_element_at("at", F.lit(name))[c], F.lit(0)).alias(c) for c in ("documents", "tokens")])
            for i, (name, _) in enumerate(steps)]
    return found.select("source", "lang", F.explode(F.array(*rows)).alias("row")).select("source", "lang", "row.*")
