"""Audit of how the sources of a language differ in their words.

Counting is done by sorting pointers: every word start of a slice of texts is a pointer into
the texts' own Arrow buffer, and a multikey quicksort orders the pointers by the words they
point at, eight bytes at a time. Equal words then form runs, and a run's length, documents
and sources are its counts. Spark adds up the slices' counts and keeps the terms that enough
documents hold; the sources are compared over these in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwire.llm.stores import written
from riskwire.llm.words import lower_ascii

# Bytes of text whose pointers are sorted together.
SLICE = 1 << 23
# Sources of one language that a task compares at a time, and parts that the terms are dealt out to.
TILE, SHARES = 512, 32
# Numbers of a block of terms and sources at most.
CELLS = 1 << 21
# ASCII letters and all bytes of other characters.
_LETTER = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])


def pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all words; no word reaches over a text's end."""
    inside = np.append(_LETTER[data], False)
    cut = np.zeros(len(inside), dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (cut | ~before))
    return starts, np.flatnonzero(before & (cut | ~inside)) - starts


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the pointers by their words, and whether each begins a run of equal ones.

    Equal words keep the order of their places. Only runs that agree so far and whose words
    go on are sorted by their next eight bytes.
    """
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def key(which: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[which] - depth, 0, 8)
        found = eight[np.where(left > 0, starts[which] + depth, 0)].astype(np.uint64)
        gone = (8 * (8 - left)).astype(np.uint64)
        return np.where(left > 0, found >> np.minimum(gone, 63) << np.minimum(gone, 63), 0)

    keys = key(np.arange(len(starts)), 0)
    order = np.argsort(keys, kind="stable")
    begins = np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(order)]
    depth, open_ = 8, np.arange(len(order))
    while len(open_):
        alone = begins[open_] & np.append(begins, True)[open_ + 1]
        open_ = open_[~alone & (lengths[order[open_]] >= depth)]
        run = np.cumsum(begins[open_])
        keys = key(order[open_], depth)
        by = np.lexsort((keys, run))
        order[open_], keys = order[open_[by]], keys[by]
        begins[open_[1:]] |= keys[1:] != keys[:-1]
        depth += 8
    return order, begins


def count_slice(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, whether it is new, group, occurrences, documents) of texts that are sorted by their group."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = lower_ascii(np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]])
    offsets = offsets - offsets[0]
    starts, lengths = pointers(data, offsets)
    order, begins = sort_pointers(data, starts, lengths)
    text = np.searchsorted(offsets, starts, side="right")[order] - 1
    group = groups[text]
    new_group = begins.copy()
    new_group[1:] |= group[1:] != group[:-1]
    first = np.flatnonzero(new_group)
    new_text = new_group.copy()
    new_text[1:] |= text[1:] != text[:-1]
    n = np.diff(np.append(first, len(order)))
    documents = np.add.reduceat(new_text, first, dtype=np.int64) if len(first) else n
    starts, lengths = starts[order[first]], lengths[order[first]]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    letters = data[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
    terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    return terms, begins[first], group[first], n, documents


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, documents, held) of a table (lang, source, text) without nulls; held has the occurrences by source.

    Each slice of the texts has rows of its own, which aren't added up yet.
    """

    def counted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        lang, source = (table.column(i).combine_chunks().dictionary_encode() for i in (0, 1))
        sources = max(1, len(source.dictionary))
        group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        terms, begins, group, n, documents = count_slice(table.column(2).combine_chunks().take(pa.array(order)), group[order])
        # Runs of one term lie together, sorted by language and source.
        begins[1:] |= group[1:] // sources != group[:-1] // sources
        first = np.flatnonzero(begins)
        held = pa.StructArray.from_arrays([source.dictionary.take(pa.array(group % sources)), pa.array(n)], ["source", "n"])
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group[first] // sources)), terms.take(pa.array(first)).cast(pa.string()),
             pa.array(np.add.reduceat(documents, first) if len(first) else documents), pa.ListArray.from_arrays(pa.array(np.append(first, len(group)), pa.int32()), held)],
            ["lang", "term", "documents", "held"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
            a = 0
            while a < len(batch):
                before = int(ends[a - 1]) if a else 0
                b = max(a + 1, int(np.searchsorted(ends, before + SLICE - size)))
                parts.append(batch.slice(a, b - a))
                size += int(ends[b - 1]) - before
                if size >= SLICE or b < len(batch):
                    yield counted(parts)
                    parts, size = [], 0
                a = b
        if parts:
            yield counted(parts)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, "lang string, term string, documents long, held array<struct<source: string, n: long>>")


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, in whole numbers of any size."""
    return F.expr(f"1 + (1000000000 * cast({n} + 5 as decimal(28,0))) div (cast({total} as decimal(28,0)) + 5 * {terms})")


def distances(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, more): by how much the shares of two sources a < b differ beyond their shares of absent terms.

    ``entries`` (lang, source, term, p) has the terms that a source holds; ``groups`` (lang,
    source, tiles, absent) its share of all others. A language with many sources is cut into
    tiles of them, and each two tiles meet in tasks of their own.
    """
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    heads = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("p"), "tiles", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("part"))
    held = entries.join(groups.select("lang", "source", "tiles"), ["lang", "source"]).select(
        "lang", "source", "term", "p", "tiles", F.pmod(F.xxhash64("term"), F.lit(SHARES)).cast("int").alias("part"))
    rows = heads.union(held).withColumn("tile", tile).select("*", other)
    key = ["lang", "part", "low", "high"]
    rows = rows.select("lang", "part", F.least("tile", "other").cast("int").alias("low"), F.greatest("tile", "other").cast("int").alias("high"), "term", "tile", "source", "p")
    # One row for each term, with no more entries than two tiles have sources.
    lists = rows.repartition(*key).groupBy(*key, "term").agg(F.collect_list(F.struct("source", "p", "tile")).alias("held")).sortWithinPartitions(*key, "term")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = absent = apart = total = lang = None

        def found() -> Iterator[pa.RecordBatch]:
            if names is not None:
                a, b = np.nonzero(np.triu(apart, 1))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(total[a, b])], ["lang", "a", "b", "more"])

        for batch in batches:
            lists = batch.column(5)
            heads = set(np.flatnonzero(batch.column(4).is_null().to_numpy(zero_copy_only=False)))
            edges = sorted({0, *heads, len(batch)})
            for i, j in zip(edges, edges[1:], strict=False):
                if i in heads:  # a new key begins
                    yield from found()
                    flat = lists.slice(i, 1).flatten()
                    flat = flat.take(pc.sort_indices(flat.field(0)))
                    names, absent, tiles = flat.field(0), flat.field(1).to_numpy(), flat.field(2).to_numpy()
                    lang, within = batch.column(0)[i].as_py(), batch.column(2)[i].as_py() == batch.column(3)[i].as_py()
                    apart = np.ones((len(names),) * 2, dtype=bool) if within else tiles[:, None] != tiles
                    total, i = np.zeros(apart.shape, dtype=np.int64), i + 1
                step = max(1, CELLS // max(1, 0 if names is None else len(names)))
                for at in range(i, j, step):
                    part = lists.slice(at, min(step, j - at))
                    flat = part.flatten()
                    table = np.tile(absent, (len(part), 1))
                    term = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                    table[term, pc.index_in(flat.field(0), value_set=names).to_numpy()] = flat.field(1).to_numpy()
                    for a in range(len(names)):
                        total[a] += np.abs(table - table[:, a:a + 1]).sum(0) - len(part) * np.abs(absent - absent[a])
        yield from found()

    parts = lists.mapInArrow(compare, "lang string, a string, b string, more long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("more").alias("more"))


def divergence(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """How the sources of each language differ in their words: lang, source, part, item, value, rank.

    ``docs`` has text, lang and source, whose nulls are read as empty. Terms are runs of
    letters (ASCII ones in lower case) that ``least`` documents of the language hold. Every
    source has a smoothed share of each term, in billionths. Part ``pair`` has a row for each
    other source of the language: the sum of the differences of all shares. Part ``term`` has
    the ``top`` terms whose share is most above that of the whole language. Ranks begin at 1,
    the largest value first, ties by the item's bytes. A source that is alone in its language
    has no pairs; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # One shuffle: the most frequent term has a row for each slice of the texts, and no more.
    own = Window.partitionBy("term", "lang")
    counts = count_terms(docs).repartition("term", "lang").withColumn("documents", F.sum("documents").over(own)).where(F.col("documents") >= least)
    counts = counts.select("term", "lang", F.explode("held").alias("one")).groupBy("term", "lang", "one.source").agg(F.sum("one.n").alias("n"))
    held = written(counts.withColumn("of_lang", F.sum("n").over(own)), "kept-terms")

    per_lang = held.groupBy("lang", "term").agg(F.max("of_lang").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct()
    groups = (groups.join(held.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")), "lang").join(per_lang, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    groups = written(groups.withColumn("absent", F.when(F.col("terms") > 0, share("0", "total", "terms"))), "term-groups")

    entries = held.join(groups, ["lang", "source"]).select("lang", "source", "term", share("n", "total", "terms").alias("p"), share("of_lang", "lang_total", "terms").alias("q"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))

    more = distances(entries.select("lang", "source", "term", "p"), groups.where("terms > 0").select("lang", "source", "tiles", "absent"))
    one, two = (groups.select("lang", F.col("source").alias(s), F.col("absent").alias(f"absent_{s}"), "terms") for s in ("a", "b"))
    pairs = one.join(two.drop("terms"), "lang").where("a < b").join(more, ["lang", "a", "b"], "left").select(
        "lang", "a", "b", F.coalesce(F.col("terms") * F.abs(F.col("absent_a") - F.col("absent_b")) + F.coalesce("more", F.lit(0)), F.lit(0)).cast("long").alias("value"))
    pairs = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("way"), "value")
    pairs = pairs.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.union(above)
