"""Whole batches of texts as NumPy arrays: code points, runs of characters and their hashes.

Operators that look at every word of every text would spend most of their
time in per-word Python.  The helpers here work on all texts of a bounded
block at once, so that Python touches only the distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 700_000
"""Texts are handled in blocks of about this many bytes; a longer text makes a block of its own."""

_WEIGHTS = np.random.default_rng(20260101).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs get unrelated outputs (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The named column as strings with 64-bit offsets, nulls as empty texts."""
    return batch.column(name).cast(pa.large_string()).fill_null("")


def blocks(batches: Iterable[pa.RecordBatch], name: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts add up to at most ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = byte_view(text_column(batch, name))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets that bound the texts."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, ends - ends[0]


@dataclass
class Texts:
    """All texts of a block as one string and as code points; text i is ``[bounds[i], bounds[i + 1])``."""

    string: str
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        data, ends = byte_view(texts)
        string = data.tobytes().decode("utf-8")
        if len(string) == len(data):
            bounds = ends
        else:
            seen = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=seen[1:])
            bounds = seen[ends]
        return cls(string, np.frombuffer(string.encode("utf-32-le"), np.uint32), bounds)


def flags(where: np.ndarray, n: int) -> np.ndarray:
    """A boolean array of length n that is true at the given places; places at n are left out."""
    out = np.zeros(n + 1, bool)
    out[where] = True
    return out[:n]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values, cut where a text ends."""
    n = len(inside)
    first = flags(bounds, n)
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (first | ~before))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:] & ~first[1:]
    return starts, np.flatnonzero(inside & ~after) + 1


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of code points, the same wherever the run stands.

    The runs must be in order and must not overlap.  Each character is
    multiplied by a random odd number that belongs to its place in the run.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(int(lengths.sum()), dtype=np.int64)
    heads = np.zeros(len(starts), np.int64)
    np.cumsum(lengths[:-1], out=heads[1:])
    shift = np.repeat(starts - heads, lengths)
    values = codes[place + shift].astype(np.uint64)
    values += np.uint64(1)
    place -= np.repeat(heads, lengths)
    values *= _WEIGHTS[place & 4095]
    if lengths.max() > 4096:
        values *= (np.uint64(2) * (place >> 12).astype(np.uint64)) + np.uint64(1)
    return mix(np.add.reduceat(values, heads) + lengths.astype(np.uint64))


def per_text(values: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values by text; ``at`` holds their places in ascending order."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    cut = np.searchsorted(at, bounds)
    return total[cut[1:]] - total[cut[:-1]]


def ragged(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``first, first + 1, ...`` of each stretch, one stretch after the other."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    heads = np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1], out=heads[1:])
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(firsts - heads, lengths)


def is_space() -> np.ndarray:
    """For each code point below 128 whether it is a space, tab or line break; others are not."""
    out = np.zeros(128, bool)
    out[[0x20, *range(0x09, 0x0E)]] = True
    return out


SPACES = is_space()


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without space, tab or line break."""
    codes = texts.codes
    return runs(~((codes < 128) & SPACES[np.minimum(codes, 127)]), texts.bounds)
