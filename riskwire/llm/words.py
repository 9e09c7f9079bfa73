"""Vectorised words of UTF-8 text: spans, 64-bit word hashes and rolling k-gram hashes.

Texts are handled as bytes. Every byte of a non-ASCII character is 0x80 or more, so a
character class that keeps or drops all of them is exact on bytes. A batch of texts is
joined with newlines, which no word class holds, and is worked on as one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

NEWLINE = 0x0A
# Bytes hashed at a time; bounds the memory of a very long text to a few numbers a word.
SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_class(inside) -> np.ndarray:
    return np.array([inside(b) for b in range(256)])


# Runs of anything but ASCII white space.
NON_SPACE = _byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Runs of digits, lower-case ASCII letters and non-ASCII characters.
ALPHANUMERIC = _byte_class(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def text_blocks(texts: pa.Array, max_bytes: int = SEGMENT) -> Iterator[list[bytes]]:
    """Cut an array of texts into runs of about ``max_bytes``; a longer text is a run of its own.

    Null texts come as empty ones.
    """
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        text = text.as_py() or b""
        if size and size + len(text) > max_bytes:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text) + 1
    if block:
        yield block


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts joined with newlines as bytes, and the offset at which each begins (one more for the end)."""
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return np.frombuffer(b"\n".join(texts), dtype=np.uint8), offsets


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes (ascending, disjoint spans), from differences of one running sum."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SEGMENT)))
        low, n = starts[i], int(ends[j - 1] - starts[i])
        up, down = _powers(_BASE, n), _powers(_INVERSE, n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data[low:low + n].astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
        out[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def hash_beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the ascending ``sizes``, the places of the longer spans and the hashes of their first bytes.

    Equal to ``hash_spans`` of these bytes. A size goes on where the last one stopped, so only
    the bytes of the beginnings are read, each once.
    """
    at = np.arange(len(starts))
    total = np.zeros(len(starts), dtype=np.uint64)
    done = 0
    for size in sizes:
        longer = ends[at] - starts[at] > size
        at, total = at[longer], total[longer]
        for i in range(done, size):
            total += (data[starts[at] + i].astype(np.uint64) + np.uint64(1)) * np.uint64(pow(_BASE, i, 1 << 64))
        done = size
        yield at, mix(total)


def grams(hashes: np.ndarray, k: int, gap: int = 0) -> np.ndarray:
    """Ordered hash of each k consecutive word hashes, ``gap`` words left out after the first of them."""
    n = max(0, len(hashes) - k - gap + 1)
    out = hashes[:n].copy()
    for i in range(1, k):
        out = mix(out * np.uint64(_BASE) + hashes[i + gap:i + gap + n])
    return out
