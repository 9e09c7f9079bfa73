"""Classifier sentiment: batch inference over chunks, pooling, labels and fallback.

The model is supplied by the caller as a zero-argument factory returning a callable
``texts -> [[{"label", "score"}, ...], ...]`` (every class scored for every text).
Inference runs in an iterator pandas UDF over Arrow batches; the factory runs once
per Python worker and the model is reused by every task of that worker. A batch
that raises is retried text by text, so one bad text fails only its own row.
"""

from __future__ import annotations

import sys
import types
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.schemas import CHUNK_SCORES
from riskwire.session import ship_with_tasks

ship_with_tasks()

CLASSES = ("positive", "negative", "neutral")
FOUR_CLASSES = ("positive", "negative", "neutral", "mixed")
_DIGEST = "_digest"


def _worker_cache() -> dict:
    mod = sys.modules.get("_riskwire_worker_models")
    if mod is None:
        mod = types.ModuleType("_riskwire_worker_models")
        mod.models = {}
        sys.modules["_riskwire_worker_models"] = mod
    return mod.models


def classify_chunks(chunks: DataFrame, model_factory: Callable[[], Callable], model_key: str,
                    text_col: str = "text", out: str = "scores") -> DataFrame:
    """``chunks`` with ``out``: the model's (label, score) list per chunk, or NULL when
    the model raised on that chunk.

    News repeat from poll to poll, so the model sees each distinct text once, texts of similar
    length together; its scores are joined back by the text's digest.
    """

    @F.pandas_udf(CHUNK_SCORES)
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = _worker_cache()
        if model_key not in cache:
            cache[model_key] = model_factory()
        model = cache[model_key]
        for texts in batches:
            items = ["" if t is None else t for t in texts]
            try:
                res = list(model(items))
            except Exception:
                res = []
                for t in items:
                    try:
                        res.append(model([t])[0])
                    except Exception:
                        res.append(None)
            yield pd.Series([None if r is None else [{"label": str(d.get("label", "")),
                                                      "score": float(d.get("score", 0.0))} for d in r]
                             for r in res])

    text = F.coalesce(text_col, F.lit(""))
    keyed = chunks.withColumn(_DIGEST, F.sha2(text, 256))
    distinct = keyed.select(_DIGEST, text.alias("text")).distinct().sortWithinPartitions(F.length("text"))
    scored = distinct.select(_DIGEST, infer("text").alias("_scores"))
    return keyed.join(scored, _DIGEST).select(*[c for c in chunks.columns if c != out], F.col("_scores").alias(out))


def class_probability(scores: Column, label: str) -> Column:
    """Score of ``label`` (matched in lower case) in a (label, score) list; 0 if absent."""
    hits = F.filter(scores, lambda s: F.lower(s["label"]) == F.lit(label))
    return F.coalesce(F.try_element_at(F.transform(hits, lambda s: s["score"]), F.lit(-1)), F.lit(0.0))


def pool_chunk_scores(classified: DataFrame, keys: list[str], scores_col: str = "scores",
                      texts: DataFrame | None = None) -> DataFrame:
    """Unweighted mean per class over the chunks of each text (a class missing from a
    chunk counts 0). A text with a failed chunk gets NULL probabilities, since the other
    chunks don't speak for the whole text. ``texts`` (``keys``) adds the texts without
    chunks, as neutral."""
    per_chunk = classified.select(*keys, *[
        F.when(F.col(scores_col).isNotNull(), class_probability(F.col(scores_col), c)).alias(c)
        for c in CLASSES])
    pooled = per_chunk.groupBy(*keys).agg(*[
        F.when(F.count(c) == F.count(F.lit(1)), F.avg(c)).alias(c) for c in CLASSES])
    if texts is None:
        return pooled
    bare = texts.select(*keys).join(pooled, keys, "left_anti").select(
        *keys, *[F.lit(float(c == "neutral")).alias(c) for c in CLASSES])
    return pooled.unionByName(bare)


def _top(probs: list[tuple[str, Column]]) -> Column:
    """(probability, label) of the largest probability; ties go to the earlier class."""
    return F.array_max(F.array(*[F.struct(F.coalesce(p, F.lit(0.0)).alias("p"), F.lit(-i).alias("r"),
                                          F.lit(name).alias("label")) for i, (name, p) in enumerate(probs)]))


def clamp(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def label_sentiment(pooled: DataFrame, keys: list[str]) -> DataFrame:
    """Label (top class), polarity score (positive - negative, clamped) and confidence."""
    top = _top([(c, F.col(c)) for c in CLASSES])
    score = clamp(F.coalesce(F.col("positive"), F.lit(0.0)) - F.coalesce(F.col("negative"), F.lit(0.0)))
    return pooled.select(*keys, top["label"].alias("label"), score.alias("score"),
                         top["p"].alias("confidence"),
                         F.struct(*[F.col(c).alias(c) for c in CLASSES]).alias("probabilities"))


def neutral_default() -> Column:
    """The neutral result used when no scorer gives one."""
    return F.struct(F.lit("neutral").alias("label"), F.lit(0.0).alias("score"), F.lit(0.0).alias("confidence"),
                    F.struct(F.lit(0.0).alias("positive"), F.lit(0.0).alias("negative"),
                             F.lit(1.0).alias("neutral")).alias("probabilities"))


def four_class_sentiment(results: DataFrame, key: str = "Index") -> DataFrame:
    """Second-scorer results (Sentiment, SentimentScore{Positive, Negative, Neutral,
    Mixed}) on the sentiment shape; ``mixed`` can win the label but is left out of the
    probabilities, and the score ignores it."""
    s = F.col("SentimentScore")
    probs = [(c, F.coalesce(s[c.capitalize()], F.lit(0.0))) for c in FOUR_CLASSES]
    top = _top(probs)
    return results.select(F.col(key).alias(key), F.struct(
        top["label"].alias("label"), clamp(probs[0][1] - probs[1][1]).alias("score"),
        top["p"].alias("confidence"),
        F.struct(*[p.alias(c) for c, p in probs[:3]]).alias("probabilities")).alias("sentiment"))


def normalize_four_class(texts: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Every text with its second-scorer result matched by index; a missing result
    gives the neutral default."""
    mapped = four_class_sentiment(results.withColumnRenamed("Index", key), key)
    return texts.join(mapped, key, "left").withColumn(
        "sentiment", F.coalesce(F.col("sentiment"), neutral_default()))


def with_fallback(primary: DataFrame, secondary: DataFrame | None, keys: list[str]) -> DataFrame:
    """Per row: the primary result, else the secondary one, else the neutral default.

    ``primary`` has ``keys`` and a nullable ``sentiment`` struct (NULL when the primary
    scorer failed for that row); ``secondary`` has ``keys`` and ``sentiment``.
    """
    if secondary is None:
        return primary.withColumn("sentiment", F.coalesce(F.col("sentiment"), neutral_default()))
    sec = secondary.select(*keys, F.col("sentiment").alias("_second"))
    return (primary.join(sec, keys, "left")
            .withColumn("sentiment", F.coalesce(F.col("sentiment"), F.col("_second"), neutral_default()))
            .drop("_second"))


def sentiment_struct(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the label columns packed into one ``sentiment`` struct; a row whose
    chunks all failed (NULL probabilities) gets a NULL struct."""
    return labelled.select(*keys, F.when(F.col("probabilities.positive").isNotNull(), F.struct(
        "label", "score", "confidence", "probabilities")).alias("sentiment"))
