"""Word and word-window fingerprints of whole texts, computed per Arrow batch with numpy.

Words are the runs between ASCII white space (tab to carriage return, and
blank).  A word's 64-bit fingerprint is a polynomial (Karp-Rabin) hash of its bytes, and a
window's is one of its words: running sums hash all of them in one pass, whatever
the width.  The constants come from fixed
seeds: every executor, and every rerun, gets the same values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240531)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RADIX = 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_tables: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers (at least) of the radix's inverse and of the radix, modulo 2^64."""
    if not _tables or len(_tables[0]) < n:
        made = []
        for base in (pow(_RADIX, -1, 2**64), _RADIX):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _tables[:] = made
    return _tables


@dataclass
class Words:
    """The words of a batch of texts: fingerprints in text order, and each text's range in them."""

    hashes: np.ndarray
    first: np.ndarray  # one more entry than texts: text i has the words first[i]:first[i + 1]
    starts: np.ndarray  # byte where each word begins in ``data``
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_words(texts: pa.Array, lower: bool = False) -> Words:
    """Fingerprint every word of every text; a null text has no words.

    ``lower`` maps A-Z to a-z first and leaves all other characters alone.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    size = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, size + 1, texts.offset * 8)
    low, high = int(offsets[0]), int(offsets[-1])
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8, high - low, low) if buffer is not None and high > low else np.zeros(0, np.uint8)
    if lower:
        data = _LOWER[data]
    cuts = offsets - low
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    joints = cuts[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    begins[joints] = inside[joints]
    finishes[joints - 1] = inside[joints - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(_word_hashes(data, starts, ends), np.searchsorted(starts, cuts), starts, ends, data)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the words in blocks, so that the wide intermediates stay small."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES)))
        base = int(starts[at])
        out[at:to] = _runs(_BYTE[data[base : int(ends[to - 1])]], starts[at:to] - base, ends[at:to] - base)
        at = to
    return mixed(out + (ends - starts).astype(np.uint64))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair of bounds, from one running sum.

    The sum holds value[i] * r^-i, so a difference times r^start no longer
    depends on where the run lies.
    """
    down, up = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * down[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * up[starts]


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every run of ``width`` words within one text, and the index of its first word."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(words.first[1:], words.counts()) - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mixed(_runs(words.hashes, at, at + width)), at


def slices(batches, column: str = "text", limit: int = 8 << 20):
    """Cut Arrow batches into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def dealt(keys: np.ndarray, buckets: int):
    """Yield ``(bucket, indices)`` for every bucket that some fingerprint falls into."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    for chunk in np.split(order, edges) if len(order) else []:
        yield int(bucket[chunk[0]]), chunk


def anchors(words: Words, width: int, at: np.ndarray) -> np.ndarray:
    """For the windows that start ``at``: the smallest fingerprint of a short run of words inside.

    Equal windows have equal anchors, and neighbouring windows mostly share one,
    so dealing windows out by anchor keeps stretches of a text together.
    """
    short = max(1, width // 4)
    start = np.arange(max(0, len(words.hashes) - short + 1))
    least, covered, span = mixed(_runs(words.hashes, start, start + short)), 1, width - short + 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least[at]
