"""Lexicon sentiment: a compound polarity in [-1, 1] from word valences.

Each text is split into words; every word is looked up (lower-cased, leading and
trailing punctuation removed) in a ``(token, valence)`` table. A hit's valence is
boosted for an all-capitals word in mixed-case text, flipped and damped after a
negator among the three preceding words, and weighted around the first "but". The
sum s is normalised as s / sqrt(s^2 + 15) and rounded half-even to four places.

A lexicon of up to ``MAX_BROADCAST`` words goes to all tasks, and a text is scored where it
is read: Python tasks take whole Arrow batches, look up each distinct word of a batch once and
do the rest on arrays of all its words. Nothing is shuffled.

A larger lexicon is joined. Words are stripped and lower-cased per text in one projection and
exploded with their negation context; those without a valence drop out in the join. Each text
also has a marker, which a lexicon row without a valence matches, so that texts without any
hit keep a row. Partial aggregation collapses the words of a text inside the task that
produced them, so the shuffle carries one row per text and partition.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.functions.text import (AFTER_CONTRAST_WEIGHT, BEFORE_CONTRAST_WEIGHT, CAPS_BOOST,
                                     CONTRAST_WORD, NEGATION_FACTOR, NEGATORS, NORMALIZE_ALPHA,
                                     split_words, strip_punct)
from riskwire.session import ship_with_tasks

ship_with_tasks()

# Words of a lexicon that is sent to all tasks, at most.
MAX_BROADCAST = 200_000
_ID = "_text_id"
# Stands for the text itself; no word holds white space.
_MARKER = " "


def score_texts(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                keep: tuple[str, ...] | list[str] = (), score_col: str = "score") -> DataFrame:
    """Score ``text_col`` of every row; returns ``keep`` columns plus ``score_col``.

    Rows keep their multiplicity: two equal rows are scored separately. A lexicon that is too
    large for all tasks, or has a word more than once, is joined instead of looked up.
    """
    rows = lexicon.select("token", F.col("valence").cast("double")).where("token is not null").limit(MAX_BROADCAST + 1).collect()
    valences = {r[0]: r[1] for r in rows}
    if len(rows) > MAX_BROADCAST or len(valences) < len(rows):
        return score_by_join(df, lexicon, text_col, keep, score_col)
    total = F.arrow_udf(word_scorer({t: v for t, v in valences.items() if v is not None}), "double")
    return df.select(*keep, _compound(total(F.coalesce(text_col, F.lit("")))).alias(score_col))


def _compound(total: Column) -> Column:
    """The polarity of a text from the sum of its valences; without any (null) it is neutral."""
    return F.coalesce(F.bround(total / F.sqrt(total * total + F.lit(NORMALIZE_ALPHA)), 4), F.lit(0.0))


def word_scorer(valences: dict[str, float]) -> Callable[[pa.Array], pa.Array]:
    """A function that gives each text the sum of its words' valences, or null if none has one."""

    def stripped(word: str) -> str:
        a, b = 0, len(word)
        while a < b and unicodedata.category(word[a])[0] == "P":
            a += 1
        while a < b and unicodedata.category(word[b - 1])[0] == "P":
            b -= 1
        return word[a:b]

    def totals(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        words = [t.split() for t in texts]
        coded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
        code = coded.indices.to_numpy()
        distinct = [stripped(w) for w in coded.dictionary.to_pylist()]
        lower = [w.lower() for w in distinct]
        valence = np.array([valences.get(w, 0.0) for w in lower])
        known = np.array([w in valences for w in lower], dtype=bool)
        negator = np.array([w in NEGATORS for w in lower], dtype=bool)[code]
        contrast = np.array([w == CONTRAST_WORD for w in lower], dtype=bool)[code]
        capitals = np.array([w == w.upper() != low for w, low in zip(distinct, lower)], dtype=bool)

        lengths = np.array([len(w) for w in words], dtype=np.int64)
        row = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        negated = np.zeros(len(row), dtype=bool)
        for k in (1, 2, 3):
            negated[k:] |= negator[:-k] & (place[k:] >= k)
        mixed_case = np.array([t != t.upper() for t in texts], dtype=bool)
        turn = np.full(len(words), -1)
        at = np.flatnonzero(contrast)[::-1]
        turn[row[at]] = place[at]  # the first one is written last

        hit = np.flatnonzero(known[code])
        row, place, negated, code = row[hit], place[hit], negated[hit], code[hit]
        v = valence[code]
        v = np.where(capitals[code] & mixed_case[row], np.where(v > 0, v + CAPS_BOOST, v - CAPS_BOOST), v)
        v = np.where(negated, v * NEGATION_FACTOR, v)
        turn = turn[row]
        v = v * np.where((turn < 0) | (place == turn), 1.0, np.where(place < turn, BEFORE_CONTRAST_WEIGHT, AFTER_CONTRAST_WEIGHT))
        return pa.array(np.bincount(row, v, len(words)), pa.float64(), mask=np.bincount(row, minlength=len(words)) == 0)

    return totals


def score_by_join(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                  keep: tuple[str, ...] | list[str] = (), score_col: str = "score") -> DataFrame:
    """The same scores for a lexicon of any size, which is joined to the words."""
    keep = list(keep)
    base = df.select(F.monotonically_increasing_id().alias(_ID), *keep, F.coalesce(text_col, F.lit("")).alias("_t"))
    # One regex per word: strip punctuation once, lower-case the stripped words.
    staged = (base
              .select(_ID, *keep, F.transform(split_words(F.col("_t")), strip_punct).alias("_s"),
                      (F.col("_t") != F.upper(F.col("_t"))).alias("_has_lower"))
              .withColumn("_s", F.array_append("_s", _MARKER))
              .withColumn("_n", F.transform("_s", F.lower))
              .withColumn("_but", F.array_position("_n", CONTRAST_WORD)))
    negs = list(NEGATORS)

    def item(t, i):
        neg = F.lit(False)
        for k in (1, 2, 3):
            neg = neg | F.coalesce(F.when(i >= k, F.element_at("_n", i - k + 1)).isin(negs), F.lit(False))
        return F.struct(t.alias("tok"), (i + 1).alias("pos"), neg.alias("neg"),
                        F.element_at("_s", i + 1).alias("word"))

    tokens = (staged.select(_ID, *keep, "_has_lower", "_but", F.explode(F.transform("_n", item)).alias("it"))
              .select(_ID, *keep, "_has_lower", "_but", "it.*"))
    lex = lexicon.select(F.col("token").alias("tok"), F.col("valence").cast("double").alias("v")).where(F.col("tok") != _MARKER)
    marker = df.sparkSession.createDataFrame([(_MARKER, None)], lex.schema)
    hits = tokens.join(lex.union(marker), "tok")
    v = F.col("v")
    w = F.col("word")
    caps = (w == F.upper(w)) & (w != F.lower(w)) & F.col("_has_lower")
    v = F.when(v.isNull(), v).when(caps, F.when(v > 0, v + CAPS_BOOST).otherwise(v - CAPS_BOOST)).otherwise(v)
    v = F.when(F.col("neg"), v * NEGATION_FACTOR).otherwise(v)
    weight = (F.when(F.col("_but") == 0, 1.0)
              .when(F.col("pos") < F.col("_but"), BEFORE_CONTRAST_WEIGHT)
              .when(F.col("pos") > F.col("_but"), AFTER_CONTRAST_WEIGHT)
              .otherwise(1.0))
    valued = hits.select(_ID, *keep, (v * weight).alias("_v"))
    # The carried columns are functions of the text id; grouping by them too keeps
    # the aggregate a hash aggregate (no sort) with partial aggregation.
    summed = valued.groupBy(_ID, *keep).agg(F.sum("_v").alias("_s"), F.count("_v").alias("_hits"))
    return summed.select(*keep, _compound(F.when(F.col("_hits") > 0, F.col("_s"))).alias(score_col))
