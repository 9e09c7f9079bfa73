"""SimHash near-duplicate documents: fingerprints, pigeonring candidates, Hamming check, components.

Two fingerprints that differ in at most ``max_bits`` bits, cut into a ring of segments,
have a segment from which every chain of l segments differs in at most
floor(l * max_bits / segments) bits. The longest chain whose budget is zero is therefore
equal in both, and serves as the join key; the budgets of the longer chains then prune
the candidates before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.llm.components import component_ids
from riskwire.llm.stores import written
from riskwire.llm.words import SEGMENT

# Keys shared by more fingerprints than this are linked over common neighbours instead of pairs.
CROWD = 64
_SPACE = b" \t\n\r\x0b\x0c"


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The text's words, a segment at a time, cut at white space."""
    start = 0
    while start < len(text):
        end = start + SEGMENT
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[start:end].split()
        start = end


def simhash(text: bytes, shingle_words: int) -> int:
    """The text's 64-bit fingerprint: each bit is the majority of that bit over the XXH64 of all shingles.

    A text with fewer words than a shingle is one shingle; without words it is zero.
    """
    votes, n, words = np.zeros(64, dtype=np.int64), 0, []
    digest = xxhash.xxh64_intdigest

    def count(shingles) -> int:
        hashes = np.array([digest(b" ".join(s), 42) for s in shingles], dtype="<u8")
        votes[:] += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        return len(hashes)

    for run in _word_runs(text.lower()):
        words = words + run
        if len(words) >= shingle_words:
            n += count(zip(*(words[i:] for i in range(shingle_words)), strict=False))
            words = words[len(words) - shingle_words + 1:]
    if not n and words:
        n = count([words])
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each document; a null text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def _segments(n: int) -> list[tuple[int, int]]:
    """Offset and width of ``n`` nearly equal segments of 64 bits."""
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _chain_mask(first: int, length: int, n: int) -> int:
    """The bits of ``length`` consecutive segments of the ring, as a signed long."""
    mask = sum(((1 << w) - 1) << at for at, w in (_segments(n)[(first + i) % n] for i in range(length)))
    return mask - (1 << 64) if mask >> 63 else mask


def within_budgets(difference: Column, first: Column, max_bits: int, segments: int) -> Column:
    """Whether every chain from segment ``first`` on keeps to its share of the differing bits."""
    ok = F.lit(False)
    for i in range(segments):
        chains = [F.bit_count(difference.bitwiseAND(F.lit(_chain_mask(i, n, segments)))) <= n * max_bits // segments for n in range(1, segments + 1)]
        ring = chains[0]
        for c in chains[1:]:
            ring = ring & c
        ok = F.when(first == i, ring).otherwise(ok)
    return ok


def links(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(a, b) links of node ids that join all fingerprints within ``max_bits`` bits of one another.

    ``prints`` holds distinct fingerprints with a node id each. Every link is between
    fingerprints that close; groups of fingerprints that share a key with very many others
    get links over common neighbours, which connect the same nodes with far fewer rows.
    """
    exact = max(n for n in range(1, segments + 1) if n * max_bits // segments == 0)
    keys = prints.select("node", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("first"), F.col("fingerprint").bitwiseAND(F.lit(_chain_mask(i, exact, segments))).alias("key"))
        for i in range(segments)))).alias("at")).select("node", "fingerprint", "at.*")
    shared = keys.groupBy("first", "key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = keys.join(shared, ["first", "key"])
    keyed = written(keyed, "simhash-keys")
    few, many = keyed.where(F.col("n") <= CROWD), keyed.where(F.col("n") > CROWD)

    left = few.select("first", "key", F.col("node").alias("a"), F.col("fingerprint").alias("x"))
    right = few.select("first", "key", F.col("node").alias("b"), F.col("fingerprint").alias("y"))
    difference = F.col("x").bitwiseXOR(F.col("y"))
    pairs = (left.join(right, ["first", "key"]).where(F.col("a") < F.col("b"))
             .where(within_budgets(difference, F.col("first"), max_bits, segments))
             .where(F.bit_count(difference) <= max_bits).select("a", "b"))
    return pairs.union(_neighbour_links(many.select("node", "fingerprint").distinct(), max_bits)).distinct()


def _neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links over fingerprints half the distance away: exact, with rows in proportion to the input.

    Two fingerprints within the distance have a common neighbour at most half of it from
    one and the rest from the other. All that name a neighbour link to the least of its near ones.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(sum(1 << b for b in bits), n <= near) for n in range(far + 1) for bits in combinations(range(64), n)]
    signed = [(m - (1 << 64) if m >> 63 else m, close) for m, close in flips]
    named = prints.select("node", "fingerprint", F.explode(F.array(*(F.struct(F.lit(m).alias("flip"), F.lit(c).alias("close")) for m, c in signed))).alias("by"))
    named = named.select("node", F.col("fingerprint").bitwiseXOR(F.col("by.flip")).alias("neighbour"), "by.close")
    least = named.groupBy("neighbour").agg(F.min(F.when(F.col("close"), F.col("node"))).alias("b"), F.count("*").alias("n")).where("n > 1 and b is not null")
    return named.join(least, "neighbour").where("node != b").select(F.col("node").alias("a"), "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, segments: int = 5) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near-duplicates.

    Returns (doc_id, fingerprint as 16 hexadecimal digits, component_id), one row for each
    row of ``docs``; a document is its group's kept one where both ids are equal. Documents
    without words share fingerprint zero and are linked like any other. Rows with a null
    doc_id take part but never name a group.
    """
    if segments <= max_bits:
        raise ValueError("more segments than differing bits are needed")
    prints = written(fingerprints(docs, shingle_words), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = component_ids(links(classes.where("node is not null"), max_bits, segments))
    classes = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
