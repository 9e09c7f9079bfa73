"""Toxicity of documents: logistic regression on hashed word n-grams, trained by FTRL-proximal.

Features are words, pairs of neighbouring words and pairs with one word between them,
hashed into a fixed number of buckets. The beginnings of long words count as well: compounds
and inflected forms share them, so a form that no label shows is still known by its stem.
FTRL-proximal gives each bucket its own learning
rate and leaves most weights at exactly zero, so the model is a short list of buckets
that is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.llm.words import ALPHANUMERIC, grams, hash_beginnings, hash_spans, joined, lower_ascii, runs, text_blocks

BUCKETS = 1 << 22
# Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
MAX_LABELLED = 20_000
# Lengths in bytes of the word beginnings.
BEGINNINGS = (4, 5, 6, 7, 8)


class Model(NamedTuple):
    """Weights of the buckets that have one, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, skip-grams and word beginnings, and the text each belongs to."""
    data, offsets = joined(texts)
    data = lower_ascii(data)
    starts, ends = runs(ALPHANUMERIC[data])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    words = hash_spans(data, starts, ends)
    found, owners = [words], [owner]
    for kind, gap in enumerate((0, 1), 1):
        pairs = grams(words, 2, gap) + np.uint64(kind)
        whole = owner[:len(pairs)] == owner[len(owner) - len(pairs):]
        found.append(pairs[whole])
        owners.append(owner[:len(pairs)][whole])
    for size, (longer, hashes) in zip(BEGINNINGS, hash_beginnings(data, starts, ends, BEGINNINGS), strict=True):
        found.append(hashes + np.uint64(size))
        owners.append(owner[longer])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def distinct_features(texts: list[bytes]) -> np.ndarray:
    """text * BUCKETS + bucket of each text's distinct features, ascending."""
    buckets, owners = features(texts)
    pairs = np.sort(owners * BUCKETS + buckets)
    return pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]  # many times faster than np.unique on so many


def fit(examples: list[tuple[np.ndarray, int]], alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, passes: int = 3) -> Model:
    """FTRL-proximal over (distinct buckets of a text, label 0 or 1), in the given order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    share = np.mean([y for _, y in examples]) if examples else 0.0
    bias = slice(BUCKETS, None)  # the last cell, without L1

    def read(cells, l1: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """z, n, the root of n and the weight; cells lie far apart in memory, so a step reads each once."""
        zs, ns = z[cells], n[cells]
        root = np.sqrt(ns)
        w = -(zs - np.sign(zs) * l1) / ((beta + root) / alpha + l2)
        return zs, ns, root, np.where(np.abs(zs) <= l1, 0.0, w)

    start = np.log((share + 1e-4) / (1 - share + 1e-4))
    for _ in range(passes):
        for at, label in examples:
            found = [(at, *read(at, l1)), (bias, *read(bias, 0.0))]
            w, b = found[0][-1], found[1][-1]
            g = 1 / (1 + np.exp(-np.clip(w.sum() + b[0] + start, -35, 35))) - label
            for cells, zs, ns, root, old in found:
                grown = ns + g * g
                z[cells] = zs + (g - (np.sqrt(grown) - root) / alpha * old)
                n[cells] = grown
    every = read(slice(BUCKETS), l1)[-1]
    used = np.flatnonzero(every)
    return Model(used, every[used], float(read(bias, 0.0)[-1][0] + start))


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on a table (key, text, label) of at most ``max_labelled`` rows, in the order of the keys' hashes.

    Rows without a label of 0 or 1 are left out. Without rows the model scores every text 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            texts = []
            for block in text_blocks(batch.column(0)):
                pairs = distinct_features(block)
                texts += np.split(pairs % BUCKETS, np.searchsorted(pairs, np.arange(1, len(block)) * BUCKETS))
            examples += zip(texts, batch.column(1).to_pylist(), strict=True)
        model = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (model.buckets, model.weights, model.bias)], ["buckets", "weights", "bias"])

    rows = labelled.where("label in (0, 1)").orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    found = (rows.select(F.col("text").cast("binary"), F.col("label").cast("int")).coalesce(1)
             .mapInArrow(run, "buckets array<long>, weights array<double>, bias double").first())
    if found is None or not found.buckets:
        return Model(np.zeros(0, dtype=np.int64), np.zeros(0), found.bias if found and np.isfinite(found.bias) else 0.0)
    return Model(np.array(found.buckets), np.array(found.weights), found.bias)


def scorer(model: Model):
    """A column function from text (binary) to the probability that it is toxic; a null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(BUCKETS, dtype=np.float32)
        weight[model.buckets] = model.weights
        for batch in texts:
            out = [np.zeros(0)]
            for block in text_blocks(batch):
                buckets, owners = features(block)
                used = np.flatnonzero(weight[buckets])
                # A bucket counts once in a text, as in training.
                pairs = np.unique(owners[used] * BUCKETS + buckets[used])
                total = np.bincount(pairs // BUCKETS, weights=weight[pairs % BUCKETS], minlength=len(block))
                out.append(1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35))))
            yield pa.array(np.concatenate(out))

    return score


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks, without the held-out ones.

    The labels are cut to their bound before the join, so they fit in any task and the
    other texts are not moved. A document labelled more than once is used once for each.
    """
    sample = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(max_labelled))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return train(texts.join(F.broadcast(sample), F.col("id") == F.col("key")), max_labelled)
