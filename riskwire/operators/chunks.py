"""Chunking of cleaned text for a classifier with a token budget.

With one token per word (the default tokenizer) greedy packing reduces to runs of
``budget`` consecutive words, computed in the JVM. A supplied subword tokenizer
makes each chunk depend on the one before, so that path runs as a pandas UDF over
Arrow batches of texts, which tokenizes each distinct word of a batch once; if the tokenizer fails, the text is cut into character
slices instead.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.functions.text import split_words
from riskwire.session import ship_with_tasks

ship_with_tasks()

TOKEN_BUDGET = 450
CHAR_BUDGET = 1800
_WORDS = "_words"


def word_chunks(words: Column, budget: int = TOKEN_BUDGET) -> Column:
    """Array of (text, tokens): consecutive runs of ``budget`` words joined by spaces;
    no words gives one empty chunk."""
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / F.lit(budget)).cast("int") - 1, F.lit(0)))
    runs = F.transform(starts, lambda k: F.slice(words, k * budget + 1, budget))
    return F.transform(runs, lambda run: F.struct(F.array_join(run, " ").alias("text"), F.size(run).cast("int").alias("tokens")))


def char_chunks(text: Column, budget: int = CHAR_BUDGET) -> Column:
    """Array of consecutive ``budget``-character slices; empty text gives one "" chunk."""
    n = F.char_length(text)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / F.lit(budget)).cast("int") - 1, F.lit(0)))
    return F.transform(starts, lambda k: F.substring(text, k * budget + 1, budget))


def greedy_pack(token_lengths: list[int], budget: int) -> list[int]:
    """Where the chunks of a text begin and the last one ends, as places of words.

    A chunk takes words until the next would push it past ``budget``, one word at least. The
    running sum of tokens gives each end by one binary search.
    """
    total = np.cumsum(token_lengths, dtype=np.int64)
    edges = [0]
    while edges[-1] < len(total):
        before = int(total[edges[-1] - 1]) if edges[-1] else 0
        edges.append(max(edges[-1] + 1, int(np.searchsorted(total, before + budget, side="right"))))
    return edges


def _tokenized_chunks(tokenizer: Callable[[str], int], budget: int, char_budget: int):
    out_type = T.ArrayType(T.StructType([T.StructField("text", T.StringType()),
                                         T.StructField("tokens", T.IntegerType())]))

    @F.pandas_udf(out_type)
    def pack(texts: pd.Series) -> pd.Series:
        res, known = [], {}
        for t in texts:
            words = (t or "").split()
            try:
                for w in words:
                    if w not in known:
                        known[w] = int(tokenizer(w))
                lengths = [known[w] for w in words]
                edges = greedy_pack(lengths, budget)
                res.append([{"text": " ".join(words[a:b]), "tokens": sum(lengths[a:b])} for a, b in zip(edges, edges[1:])]
                           or [{"text": "", "tokens": 0}])
            except Exception:
                s = t or ""
                res.append([{"text": s[i:i + char_budget], "tokens": None}
                            for i in range(0, len(s), char_budget)] or [{"text": "", "tokens": None}])
        return pd.Series(res)

    return pack


def chunk_text(df: DataFrame, text_col: str, keys: list[str], budget: int = TOKEN_BUDGET,
               tokenizer: Callable[[str], int] | None = None, char_budget: int = CHAR_BUDGET) -> DataFrame:
    """One row per chunk: ``keys``, ``chunk`` (0-based), ``text`` and ``tokens``.

    Chunks of one text stay in the partition of the text: no shuffle.
    """
    if tokenizer is None:
        # A column of its own, as each chunk would split the whole text again.
        df = df.select(*keys, split_words(F.col(text_col)).alias(_WORDS))
        chunks = word_chunks(F.col(_WORDS), budget)
    else:
        chunks = _tokenized_chunks(tokenizer, budget, char_budget)(F.col(text_col))
    return (df.select(*keys, F.posexplode(chunks).alias("chunk", "c"))
            .select(*keys, F.col("chunk").cast("int").alias("chunk"), F.col("c.text").alias("text"),
                    F.col("c.tokens").alias("tokens")))


def chunk_text_by_chars(df: DataFrame, text_col: str, keys: list[str], budget: int = CHAR_BUDGET) -> DataFrame:
    """One row per character slice: ``keys``, ``chunk``, ``text`` and ``chars``."""
    return (df.select(*keys, F.posexplode(char_chunks(F.col(text_col), budget)).alias("chunk", "text"))
            .select(*keys, F.col("chunk").cast("int").alias("chunk"), "text",
                    F.char_length("text").cast("int").alias("chars")))
