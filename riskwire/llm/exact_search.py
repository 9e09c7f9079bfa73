"""Exact search for the vectors with the largest inner products, by MaxScore.

Each dimension is a term of the query. Vectors are dealt out to shards, and each shard is
searched block by block. A block knows the range of each of its terms, which bounds what a
term can add to a score. A query's terms are split by these bounds: the non-essential ones
cannot lift a vector over the k-th best score found so far, not even together. The essential
terms are added up for the whole block; the others are looked up only for vectors that can
still compete, the strongest first. What the shards find is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwire.llm.stores import written

# Vectors of a shard on average; each shard reads every query, so larger shards move less.
SHARD = 2048
# Vectors that are searched under the same bounds, and queries that are worked on at a time.
BLOCK, QUERIES = 512, 256
# Terms that are looked up before the remaining vectors are judged again.
STEP = 8
_EXACT = 2 ** 53


def quantised(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of at least ``width`` terms; missing terms are zero."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class Best:
    """The k best (score, vec_id) found so far for each of some queries."""

    def __init__(self, n: int, k: int, kind: type) -> None:
        self.k, self.query = k, np.zeros(0, dtype=np.int64)
        self.score, self.vec = np.zeros(0, dtype=kind), np.zeros(0, dtype=np.int64)
        self.least = np.full(n, -np.inf, dtype=kind)

    def add(self, query: np.ndarray, score: np.ndarray, vec: np.ndarray) -> None:
        query, vec = np.concatenate([self.query, query]), np.concatenate([self.vec, vec])
        score = np.concatenate([self.score, score])
        _, level = np.unique(score, return_inverse=True)
        order = np.lexsort((vec, -level, query))
        first = np.searchsorted(query[order], query[order])
        place = np.arange(len(order)) - first
        kept = order[place < self.k]
        self.query, self.score, self.vec = query[kept], score[kept], vec[kept]
        last = order[place == self.k - 1]
        self.least[query[last]] = score[last]


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add a block's vectors to the best of each query, leaving out those with the query's own id."""
    n, d = queries.shape
    upper = np.maximum(queries * vectors.max(0), queries * vectors.min(0))
    order = np.argsort(-upper, axis=1, kind="stable")
    # rest[:, j]: what the terms from the j-th on can add at most.
    rest = np.zeros((n, d + 1), dtype=upper.dtype)
    rest[:, :d] = np.take_along_axis(upper, order, 1)[:, ::-1].cumsum(1)[:, ::-1]
    # The essential terms end where the rest can't reach the k-th best score any more; the bounds may
    # be negative, so that the sums needn't fall: all sums from there on have to stay below.
    essential = d + 1 - np.logical_and.accumulate((rest < best.least[:, None])[:, ::-1], axis=1).sum(1)
    essential = np.minimum(essential, d)
    chosen = np.zeros((n, d), dtype=bool)
    np.put_along_axis(chosen, order, np.arange(d) < essential[:, None], 1)
    score = np.where(chosen, queries, 0) @ vectors.T
    bound = rest[np.arange(n), essential]
    q, v = np.nonzero((score + bound[:, None] >= best.least[:, None]) & (own[:, None] != ids))
    score, at = score[q, v], essential[q]
    # A term of zeros stands behind the last one.
    order = np.concatenate([order, np.full((n, STEP), d)], axis=1)
    queries = np.concatenate([queries, np.zeros((n, 1), dtype=queries.dtype)], axis=1)
    vectors = np.concatenate([vectors, np.zeros((len(vectors), 1), dtype=vectors.dtype)], axis=1)
    while (at < d).any():
        terms = order[q[:, None], np.minimum(at, d)[:, None] + np.arange(STEP)]
        score = score + (queries[q[:, None], terms] * vectors[v[:, None], terms]).sum(1)
        at = np.minimum(at + STEP, d)
        alive = score + rest[q, at] >= best.least[q]
        q, v, score, at = q[alive], v[alive], score[alive], at[alive]
    best.add(q, score, ids[v])


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The k best vectors of a shard for each query."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    # Doubles hold all sums exactly up to 2**53; beyond, Python's whole numbers do.
    most = width * max(1.0, float(np.abs(queries.astype(float)).max(initial=0))) * float(np.abs(vectors.astype(float)).max(initial=0))
    kind = np.float64 if most < _EXACT else object
    best = Best(len(queries), k, kind)
    for i in range(0, len(vectors) if width else 0, BLOCK):
        search_block(queries.astype(kind), own, vectors[i:i + BLOCK].astype(kind), ids[i:i + BLOCK], best)
    if not width:  # only empty vectors: all scores are zero
        q, v = np.nonzero(own[:, None] != ids)
        best.add(q, np.zeros(len(q), dtype=kind), ids[v])
    return best


def top_k(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors: query_id, rank, vec_id, score.

    ``embeddings`` has vec_id and embedding; the rows where ``is_query`` holds are the queries.
    The score is the inner product of the quantised vectors, ties go to the smaller vec_id.
    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without a vec_id. Shorter vectors count as if zeros followed. Rows with equal vec_ids
    never match one another, and each of them is ranked as a query of its own. Scores beyond
    64 bits are cut to the largest or smallest value there is.
    """
    sound = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = written(embeddings.where(F.coalesce(sound, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding"), scale).alias("terms"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "search-vectors")
    shards = rows.count() // SHARD + 1
    stored = rows.select(F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "row", "vec_id", "terms")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asks", "row", "vec_id", "terms")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, shard = None, [], None
        for batch in batches:
            number, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            edges = [0, *(np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1), len(batch)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                if number[a] != now:
                    now, parts, shard = number[a], [], None
                if not asks[a]:  # the shard's vectors come before its queries
                    parts.append(batch.slice(a, b - a))
                    continue
                if parts:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    shard, parts = (matrix(table.column("terms").chunk(0), 0), table.column("vec_id").to_numpy()), []
                for i in range(a, b if shard else a, QUERIES):
                    part = batch.slice(i, min(QUERIES, b - i))
                    own = part.column(3).to_numpy()
                    best = search(matrix(part.column(4), 0), own, *shard, k)
                    score = [max(-2 ** 63, min(2 ** 63 - 1, int(s))) for s in best.score]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(2).take(pa.array(best.query)), pa.array(own[best.query]), pa.array(best.vec), pa.array(score, pa.int64())], ["row", "query_id", "vec_id", "score"])

    found = stored.union(asked).repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(find, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
