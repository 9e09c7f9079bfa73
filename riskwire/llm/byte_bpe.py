"""Byte-level BPE by dynamic programming over prefixes.

A sequence of tokens is what merging by rank gives exactly when each neighbouring pair
is. So every prefix of a piece of text has one last token that can stand in its encoding,
and a table of these is enough to encode: a longer text extends the table, and after an
edit only what follows the edit is worked out again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A piece always begins at white space that follows something else: long texts are cut there.
_CUT = regex.compile(r"(?<=\S)\s")
CUT_CHARS = 1 << 20
# Pieces and pairs of tokens that are remembered; beyond that the memory starts afresh.
REMEMBERED = 300_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder(dict):
    """Encodes pieces of text; as a mapping it gives a piece's tokens and remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        # Finds every token within a piece; it takes text, so each byte stands as one character.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or self.halves(rank):
                self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()

    def merged(self, data: bytes, stop: int = 1) -> list[int]:
        """Tokens by merging the neighbours of lowest rank first, down to ``stop`` of them."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > stop:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging never makes it."""
        if token not in self.parts:
            found = self.merged(self.tokens[token], 2)
            self.parts[token] = tuple(found) if len(found) == 2 else None
        return self.parts[token]

    def follows(self, left: int, right: int) -> bool:
        """Whether merging leaves ``right`` behind ``left`` as they are.

        Takes the merges at the boundary back, latest first. What met there would have
        merged across it if that had a lower rank than the merge taken back last. At equal
        ranks the merge further left comes first.
        """
        limit = 1 << 60
        while self.ranks.get(self.tokens[left] + self.tokens[right], limit) >= limit:
            if len(self.tokens[left]) == len(self.tokens[right]) == 1:
                return True
            if len(self.tokens[right]) == 1 or len(self.tokens[left]) > 1 and left > right:
                limit, left = left, self.halves(left)[1]
            else:
                limit, right = right + 1, self.halves(right)[0]
        return False

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data``, from where it ends."""
        known, pairs = len(last), self.pairs
        first = max(0, known - self.longest)
        last += [-1] * (len(data) - known)
        for end, (token, size) in self.finder.iter(data[first:].decode("latin-1")):
            end += first
            if last[end] >= 0:
                continue
            if end >= size:
                pair = last[end - size], token
                if (fits := pairs.get(pair)) is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = self.follows(*pair)
                if not fits:
                    continue
            last[end] = token
        return last

    def read(self, last: list[int]) -> list[int]:
        """The tokens of the whole piece, from its table of last tokens."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        data = piece.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        found = self.read(self.extend(data, [])) if whole is None else [whole]
        if len(piece) <= 64:
            self[piece] = found
        return found


class TextEncoder:
    """Encodes texts piece by piece, and edits encoded texts without encoding them anew."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.pieces = PieceEncoder(ranks)
        self.split = regex.compile(split)

    def encode(self, text: str) -> Iterator[list[int]]:
        """The text's tokens, in runs of bounded size."""
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + CUT_CHARS) if len(text) - start > CUT_CHARS else None
            end = cut.start() if cut else len(text)
            yield list(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text[start:end]))))
            start = end

    def split_encode(self, text: str) -> list[tuple[str, list[int]]]:
        """The text's pieces with their tokens: what ``edit`` and ``append`` take and give."""
        return [(p, self.pieces[p]) for p in self.split.findall(text)]

    def append(self, encoded: list[tuple[str, list[int]]], more: str) -> list[tuple[str, list[int]]]:
        """The encoding of the text with ``more`` at its end."""
        n = sum(len(p) for p, _ in encoded)
        return self.edit(encoded, n, n, more)

    def edit(self, encoded: list[tuple[str, list[int]]], start: int, end: int, new: str) -> list[tuple[str, list[int]]]:
        """The encoding after characters ``start`` to ``end`` become ``new``.

        Splits before the edit stay, apart from those whose match looked at it. Behind it,
        splitting goes on until it meets an old boundary; the rest is as before.
        """
        bounds = np.cumsum([0, *(len(p) for p, _ in encoded)])
        first = max(0, int(np.searchsorted(bounds, start - 1)) - 1)
        while first and not (bounds[first] < start - 1 and encoded[first - 1][0][-1:].strip()):
            first -= 1
        after = int(np.searchsorted(bounds, end))
        old = "".join(p for p, _ in encoded[first:])
        base, shift = int(bounds[first]), len(new) - (end - start)
        text = old[:start - base] + new + old[end - base:]
        known = {int(b) + shift: i for i, b in enumerate(bounds[after:], after)}
        out = encoded[:first]
        for match in self.split.finditer(text):
            if (at := match.start() + base) in known and at >= start + len(new):
                return out + encoded[known[at]:]
            out.append((match[0], self.pieces[match[0]]))
        return out


def encode_documents(docs: DataFrame, ranks_path: str, keep: list[str] | None = None) -> DataFrame:
    """Token ids of every whole text: the columns ``keep`` (doc_id) and ids, an array of ints.

    Null and empty texts have no tokens; bytes that aren't UTF-8 count as replacement characters.
    """
    keep = keep or ["doc_id"]
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": load_ranks(ranks_path)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps what it received for its next tasks, and so the encoder with its memory.
        at_hand = shared.value
        if "encoder" not in at_hand:
            at_hand["encoder"] = TextEncoder(at_hand["ranks"])
        encoder = at_hand["encoder"]
        for batch in batches:
            ids, sizes = [], [0]
            for text in batch.column(len(keep)):
                runs = [np.array(x, dtype=np.int32) for x in encoder.encode((text.as_py() or b"").decode("utf-8", "replace"))]
                ids += runs
                sizes.append(sum(map(len, runs)))
            flat = np.concatenate(ids) if ids else np.empty(0, dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], lists], [*keep, "ids"])

    rows = docs.select(*keep, F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, rows.drop("text").withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows with the column ``decoded``: the bytes that their ids stand for."""
    ranks = load_ranks(ranks_path)
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            bytes_of = table.take(ids.flatten())
            # A document's bytes lie together: only the offsets of its ends are needed.
            edges = np.frombuffer(bytes_of.buffers()[1], dtype=np.int64)[bytes_of.offset:bytes_of.offset + len(bytes_of) + 1] if len(bytes_of) else np.zeros(1, dtype=np.int64)
            ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            data = bytes_of.buffers()[2] if len(bytes_of) else None
            decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(edges[ends].astype(np.int64)), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)
