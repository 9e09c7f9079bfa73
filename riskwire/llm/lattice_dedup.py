"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight dimensions at random, several times, and each
projection is rounded to the nearest point of the E8 lattice, its cell. A vector is stored
in its own cells and looks into the nearest neighbouring ones too. Vectors that meet are
compared by cosine, so no link is wrong; a close pair is missed only if all tables part it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwire.llm.components import component_ids
from riskwire.llm.stores import written
from riskwire.llm.words import mix

# Members of a cell that one task compares at a time; larger cells are cut into blocks of these.
BLOCK = 1000
_KEYS = np.array([2 * i + 0x51ED270B for i in range(8)], dtype=np.int64)


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps to a cell's neighbours."""
    pairs = [[s if k == i else t if k == j else 0 for k in range(8)] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(pairs + halves)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: whole numbers or halves, whose sum is even."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(vectors: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Hashes of each unit vector's cells, as (vector, table, own cell and then ``probes`` neighbours)."""
    random = np.random.default_rng(8)
    steps, out = minimal_vectors(), np.empty((len(vectors), tables, 1 + probes), dtype=np.int64)
    for t in range(tables):
        x = vectors @ random.normal(size=(vectors.shape[1], 8)) * scale + random.uniform(size=8)
        own = nearest_points(x)
        order = np.argsort(-((x - own) @ steps.T), axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + steps[order]], axis=1)
        mixed = np.full(points.shape[:2], t + 1, dtype=np.uint64)
        for d in range(8):
            mixed = mix(mixed * np.uint64(_KEYS[d]) + np.rint(2 * points[..., d]).astype(np.int64).view(np.uint64))
        out[:, t] = mixed.view(np.int64)
    return out


def _rows(lists: pa.Array) -> np.ndarray:
    """A list column with equal lengths as a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision, also for very large and very small components."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal first columns (cell, part) in sorted batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        cell, part = (table.column(i).to_numpy() for i in (0, 1))
        edges = np.flatnonzero((cell[1:] != cell[:-1]) | (part[1:] != part[:-1])) + 1
        for a, b in zip([0, *edges[:-1]], edges, strict=False):
            if b > a + 1:
                yield table.slice(a, b - a)
        rest = table.slice(edges[-1] if len(edges) else 0)
    if rest is not None and len(rest) > 1:
        yield rest


def _compare(group: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Nodes of a cell with links, how many vectors each links to that no earlier table found, and a node each is connected to."""
    at = {n: i for i, n in enumerate(group.schema.names)}
    group = group.combine_chunks()

    def column(name: str) -> pa.Array:
        return group.column(at[name]).chunk(0)

    vectors = unit(_rows(column("embedding")))
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
    if not len(a):
        return None
    cell, seen = group.column(0)[0].as_py(), _rows(column("cells"))
    width = group.column(at["width"])[0].as_py()
    seen = seen.reshape(len(seen), -1, width)
    block = column("block").to_numpy()
    own = (seen[:, :, 0] == cell).any(1)
    # Between blocks, a pair within one of them is left to that block's own task.
    met = (own[a] | own[b]) & ((block[a] != block[b]) | ~column("across").to_numpy(zero_copy_only=False)[0])
    a, b = a[met], b[met]
    if not len(a):
        return None
    table = int(np.flatnonzero((seen[0] == cell).any(1))[0])
    # Two that look into each other's cells meet twice; the smaller cell counts them.
    mine, theirs = seen[a, table, 0], seen[b, table, 0]
    mutual = (seen[a, table] == theirs[:, None]).any(1) & (seen[b, table] == mine[:, None]).any(1)
    before = mutual & (cell != np.minimum(mine, theirs))
    for t in range(table):
        before |= (seen[a, t] == seen[b, t, :1]).any(1) | (seen[b, t] == seen[a, t, :1]).any(1)
    copies, nodes = column("copies").to_numpy(), column("node").to_numpy()
    found = np.zeros(len(nodes), dtype=np.int64)
    np.add.at(found, a[~before], copies[b[~before]])
    np.add.at(found, b[~before], copies[a[~before]])
    root, old = nodes.copy(), None
    while old is None or (root != old).any():
        old = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    used = np.unique(np.concatenate([a, b]))
    return nodes[used], found[used], root[used]


def near_duplicates(embeddings: DataFrame, least: float = 0.95, tables: int = 4, probes: int = 4, scale: float = 1.0) -> DataFrame:
    """Groups of vectors connected by links with a cosine of ``least`` or more.

    ``embeddings`` has vec_id and embedding. Returns one row for each of its rows: vec_id,
    n_links (other vectors that it links to), component_id (the smallest vec_id that links
    reach, its own included) and kept (whether that is itself). Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do vectors of
    different lengths with one another. Equal vectors are compared once for all.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce((F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    classes = written(rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    width = 1 + probes

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                found = cells(unit(_rows(part.column(0))), tables, probes, scale).reshape(len(part), -1) ^ np.int64(size)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), tables * width).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "cells"])

    placed = written(classes.mapInArrow(place, "embedding array<float>, node long, copies long, cells array<long>"), "cells")
    members = placed.select("node", F.posexplode("cells").alias("at", "cell"))
    full = (members.groupBy("cell").agg(F.count("*").alias("n"), F.max((F.col("at") % width == 0).cast("int")).alias("own"))
            .where("n > 1 and own = 1").select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    met = placed.select("*", F.explode("cells").alias("cell")).join(full, "cell")
    met = met.withColumn("block", F.pmod(F.hash("node"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    met = met.select("cell", part.cast("int").alias("part"), "block", (F.col("block") != F.col("other")).alias("across"), "node", "copies", "embedding", "cells", F.lit(width).alias("width"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if (found := _compare(group, least)) is not None:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "found", "root"])

    links = written(met.repartition("cell", "part").sortWithinPartitions("cell", "part").mapInArrow(compare, "node long, found long, root long"), "vector-links")
    counts = links.groupBy("node").agg(F.sum("found").alias("found"))
    groups = component_ids(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        F.col("embedding").alias("known"), (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    out = rows.withColumn("key", F.when(sound, F.col("embedding"))).join(known, F.col("key") == F.col("known"), "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
