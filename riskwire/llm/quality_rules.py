"""Quality rules for documents, judged for each document and for its host as a whole.

Every document gets a few counts over its whole text. Rules on these counts fail or pass;
the failures are summed up by host. A small host's failure rate says little, so it is
drawn towards the rate of all hosts with a beta prior fitted to their spread. Hosts
whose drawn-in rate stays above the limit are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwire.llm.stores import checkpointed, written
from riskwire.llm.words import NEWLINE, NON_SPACE, SEGMENT, grams, hash_spans, joined, mix, runs, text_blocks

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = T.StructType([T.StructField(name, T.LongType()) for name in NAMES])
WINDOW = 5
# Rejected hosts that are sent to all tasks at most.
MAX_BROADCAST = 100_000
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys found more than once, and of those that follow an equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    found = again.copy()
    found[order[:-1][same]] = True
    return found, again


def count_texts(texts: list[bytes]) -> np.ndarray:
    """The counts of each text, one row for each, in the order of ``NAMES``."""
    data, offsets = joined(texts)
    n = len(texts)
    inside = NON_SPACE[data]
    starts, ends = runs(inside)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))  # keeps equal content of different texts apart

    out = np.zeros((n, 5), dtype=np.int64)
    out[:, 0] = np.bincount(owner, minlength=n)
    # A character has one byte that does not continue another.
    out[:, 1] = _per_text(inside & ((data & 0xC0) != 0x80), offsets)
    out[:, 2] = _per_text(_SYMBOL[data], offsets)

    breaks = np.flatnonzero(np.append(data, NEWLINE) == NEWLINE)
    line_starts = np.concatenate(([0], breaks[:-1] + 1)) if len(breaks) else breaks
    worded = np.searchsorted(starts, breaks) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], breaks[worded]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    _, again = _repeated(hash_spans(data, line_starts, line_ends) ^ salt[line_owner])
    out[:, 3] = np.bincount(line_owner[again], minlength=n)

    windows = grams(hash_spans(data, starts, ends), WINDOW)
    if len(windows):
        whole = owner[:len(windows)] == owner[WINDOW - 1:]
        at = np.flatnonzero(whole)
        found, _ = _repeated(windows[at] ^ salt[owner[at]])
        cover = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(cover, at[found], 1)
        np.add.at(cover, at[found] + WINDOW, -1)
        out[:, 4] = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n)
    return out


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marked bytes of each text."""
    total = np.zeros(len(marked) + 2, dtype=np.int64)
    np.cumsum(marked, out=total[1:-1])
    total[-1] = total[-2]  # the last text has no newline behind it
    return total[offsets[1:]] - total[offsets[:-1]]


@F.arrow_udf(COUNTS)
def text_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The counts of whole texts; null and empty texts count nothing."""
    for batch in texts:
        rows = [count_texts(block) for block in text_blocks(batch, SEGMENT)]
        table = np.concatenate(rows) if rows else np.zeros((0, 5), dtype=np.int64)
        yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], NAMES)


def base_rules(counts: Column) -> dict[str, Column]:
    """Whether a document with these counts fails each of the rules behind ``base_failed``."""
    return {
        "too_short": counts.n_words < 10,
        "repetitive": 100 * counts.n_repeat_words > 20 * counts.n_words,
    }


def rules(counts: Column) -> dict[str, Column]:
    """Whether a document with these counts fails each rule that it and its host are judged by."""
    return base_rules(counts) | {"symbols": 10 * counts.n_symbols > counts.n_words}


def host_verdicts(judged: DataFrame, max_rate: float) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, rejected) of a table (host, failed).

    The rate is the mean of the beta distribution that a host's documents leave of the
    prior. The prior has the mean and spread of the hosts' own rates, less the spread that
    chance gives them; equal hosts get a strong prior, one host alone has a weak one.
    """
    # Kept, as the verdicts need them after the prior: else all texts would be counted again.
    hosts = checkpointed(judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_docs").alias("n"), F.sum("n_failed").alias("k"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"), F.sum(F.pow("n_docs", F.lit(2))).alias("n_squares")).first()
    n, share = total.n or 1, (total.k or 0) / (total.n or 1)
    # Moments of a beta-binomial: what the hosts differ by beyond chance, as a correlation.
    spread = (total.squares or 0) - n * share * share
    chance = max(0, total.hosts - 1) * share * (1 - share)
    weight = (n - (total.n_squares or 0) / n - max(0, total.hosts - 1)) * share * (1 - share)
    rho = min(0.999, max(1e-3, (spread - chance) / weight)) if weight > 0 else 0.5
    strength = 1 / rho - 1
    rate = (F.col("n_failed") + strength * share) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("rejected", rate > max_rate)


def judge(docs: DataFrame, host: str = "source", max_rate: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """The documents with the columns counts, base_failed, host_rejected and kept.

    ``host`` names the column with a document's host or domain; documents without one
    (null) are judged together. A document is kept if it passes all rules and its host
    isn't rejected; ``base_failed`` tells of the base rules alone. Columns of ``docs`` keep their names, also those
    that clash with the new ones, which then take their place.

    The counts are needed for the hosts and for the documents. ``keep`` names the columns of
    ``docs`` to return: without the text the rest is small, so it is stored with the counts and
    each text is counted once. By default all columns stay, and texts are counted twice, which
    costs less than moving them.
    """
    counted = docs.withColumn("counts", text_counts(F.col("text").cast("binary")))
    if keep is not None:
        counted = written(counted.select(*dict.fromkeys([*keep, host, "counts"])), "text-counts")

    def failed(found: dict[str, Column]) -> Column:
        out = F.lit(False)
        for rule in found.values():
            out = out | rule
        return out

    first = counted.select(F.col(host).cast("string").alias("host"), "counts")
    verdicts = host_verdicts(first.select("host", failed(rules(F.col("counts"))).alias("failed")), max_rate)
    bad = checkpointed(verdicts.where("rejected").select("host", "rejected"))
    if bad.count() <= MAX_BROADCAST:  # else the documents are shuffled by host
        bad = F.broadcast(bad)
    out = counted.withColumn("base_failed", failed(base_rules(F.col("counts"))))
    rejected = F.coalesce(bad["rejected"], F.lit(False))
    others = {"host_rejected", "kept"} | (set() if keep is None else {host} - set(keep))
    own = [out[c] for c in out.columns if c not in others]
    return out.join(bad, out[host].cast("string").eqNullSafe(bad["host"]), "left").select(
        *own, rejected.alias("host_rejected"), (~failed(rules(out["counts"])) & ~rejected).alias("kept"))
