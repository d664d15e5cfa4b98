"""Stretches of a text in which the same words come round again and again.

Such runs are found exactly.  A run with period p has equal words p apart, so
it is enough to look at every period on a grid of starting points: from each
point the equal stretch is followed to both sides, and no run slips through a
grid that is finer than its shortest stretch.  How far two places of a text
agree is answered by a difference cover: only the suffixes at a few places of
every 31 words are sorted.  Any two places reach such places together after
fewer than 31 words, which are compared one by one; what follows is the
least common prefix among neighbours in the sorted order, from a sparse table.

All texts of a bounded block are handled at once as one sequence of word
numbers, in which every text ends with a number of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.llm.arrays import SPACES, blocks, byte_view, ragged, run_hashes, runs, text_column

COVER_SIZE = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
"""Places modulo 31 whose differences give every number from 0 to 30."""

MIN_WORDS = 6
MIN_REPEATS = 4

GRID_POINTS = 1_000_000
"""Pairs of places that are looked at together."""


def _meeting() -> np.ndarray:
    """For the remainders of two places, the steps after which both are in the cover."""
    steps = np.arange(COVER_SIZE)
    inside = np.isin((steps[:, None] + steps) % COVER_SIZE, COVER)
    return np.argmax(inside[:, None, :] & inside[None, :, :], axis=2)


MEETING = _meeting()


class CommonPrefixes:
    """How many elements two suffixes of a sequence have in common.

    The last element must occur only once, so that no comparison of two
    different places runs past the end.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal elements from the places on, compared one by one up to ``most``."""
        equal = np.zeros(len(a), np.int64)
        active = np.flatnonzero(most > 0)
        while len(active):
            active = active[self.sequence[a[active] + equal[active]] == self.sequence[b[active] + equal[active]]]
            equal[active] += 1
            active = active[equal[active] < most[active]]
        return equal

    @cached_property
    def _sampled(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Number of each sampled place, its rank among the sampled suffixes, and the table of shared lengths."""
        n = len(self.sequence)
        places = np.flatnonzero(np.isin(np.arange(n) % COVER_SIZE, COVER))
        number = np.full(n + 1, len(places))
        number[places] = np.arange(len(places))
        padded = np.concatenate([self.sequence, np.full(COVER_SIZE, -1)]).astype(">u4")
        words = np.lib.stride_tricks.sliding_window_view(padded, COVER_SIZE)[places]
        keys = np.ascontiguousarray(words).view(np.dtype((np.void, 4 * COVER_SIZE))).ravel()
        # Each level ranks stretches twice as long by the ranks of their halves, which are sampled places, too.
        levels, reach = [np.append(np.unique(keys, return_inverse=True)[1].ravel() + 1, 0)], COVER_SIZE
        while levels[-1].max(initial=0) < len(places):
            rank = levels[-1]
            later = rank[number[np.minimum(places + reach, n)]]
            levels.append(np.append(np.unique(rank[:-1] * (len(places) + 1) + later, return_inverse=True)[1] + 1, 0))
            reach *= 2
        order = np.argsort(levels[-1][:-1])
        a, b = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(a), np.int64)
        for level in reversed(range(len(levels))):
            rank, size = levels[level], COVER_SIZE << level
            same = rank[number[np.minimum(a + shared, n)]] == rank[number[np.minimum(b + shared, n)]]
            shared[same] += size
        shared += self._direct(a + shared, b + shared, np.full(len(a), COVER_SIZE))
        table = [shared]
        while 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return number, levels[-1] - 1, table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal elements from each pair of different places on."""
        steps = MEETING[a % COVER_SIZE, b % COVER_SIZE]
        # Places that would meet behind the end differ before it.
        equal = self._direct(a, b, np.minimum(steps, len(self.sequence) - np.maximum(a, b)))
        on = np.flatnonzero((equal == steps) & (np.maximum(a, b) + steps < len(self.sequence)))
        if len(on):
            number, rank, table = self._sampled
            ends = np.sort(np.stack([rank[number[a[on] + steps[on]]], rank[number[b[on] + steps[on]]]]), axis=0)
            low, high = ends
            level = np.frexp(high - low)[1] - 1
            for n in np.unique(level).tolist():
                here = level == n
                equal[on[here]] += np.minimum(table[n][low[here]], table[n][high[here] - (1 << n)])
        return equal


def _grid(begins: np.ndarray, sizes: np.ndarray, least: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, so that every run of every text is met at least once."""
    most = np.where(sizes >= least, sizes // repeats, 0)
    period = ragged(np.ones(len(sizes), np.int64), most)
    text = np.repeat(np.arange(len(sizes)), most)
    # A run has this many places, one after the other, whose word comes again a period later.
    step = np.maximum(least, repeats * period) - period
    points = -(-(sizes[text] - period) // step)
    cuts = np.searchsorted(np.cumsum(points), np.arange(GRID_POINTS, int(points.sum()) + GRID_POINTS, GRID_POINTS), side="right")
    for low, high in zip(np.append(0, cuts), np.append(cuts, len(points)), strict=True):
        part = slice(int(low), int(high))
        number = ragged(np.zeros(high - low, np.int64), points[part])
        yield np.repeat(begins[text[part]], points[part]) + number * np.repeat(step[part], points[part]), np.repeat(period[part], points[part])


def find_runs(sequence: np.ndarray, begins: np.ndarray, sizes: np.ndarray, least: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs, by start and then period.

    ``sequence`` holds all texts, each followed by an element that occurs
    nowhere else; ``begins`` and ``sizes`` say where they stand.
    """
    n = len(sequence)
    ahead = CommonPrefixes(sequence)
    back = CommonPrefixes(np.append(sequence[:-1][::-1], sequence[-1])) if n else ahead
    found = []
    for at, period in _grid(begins, sizes, least, repeats):
        some = sequence[at] == sequence[at + period]
        at, period = at[some], period[some]
        right = ahead(at, at + period)
        # In the reversed sequence, the element before place i stands at n - 1 - i.
        left = back(n - 1 - at, n - 1 - at - period)
        length = left + right + period
        long = length >= np.maximum(least, repeats * period)
        found.append(np.stack([at - left, length, period])[:, long])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # A run is met at several points and with multiples of its period; the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_text: np.ndarray) -> pa.Array:
    """The given words of every text, joined by one space."""
    sizes = ends - starts + 1
    flat = data[np.minimum(ragged(starts, sizes), max(len(data) - 1, 0))]
    closing = np.cumsum(sizes) - 1
    flat[closing] = 0x20
    heads = np.append(0, np.cumsum(per_text))
    last = heads[1:][per_text > 0] - 1
    kept = np.ones(len(flat), bool)
    kept[closing[last]] = False
    bounds = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))[heads]]
    return pa.LargeStringArray.from_buffers(len(per_text), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat[kept].tobytes()))


def _block_runs(block: pa.RecordBatch, least: int, repeats: int) -> list[pa.Array]:
    """Word counts, runs and collapsed texts of a block."""
    data, ends = byte_view(text_column(block))
    starts, stops = runs(~((data < 128) & SPACES[np.minimum(data, 127)]), ends)
    names = np.unique(run_hashes(data, starts, stops), return_inverse=True)[1].ravel()
    bounds = np.searchsorted(starts, ends)
    sizes, texts = np.diff(bounds), np.arange(len(ends) - 1)
    # One closing element for each text, numbered after all words.
    sequence = np.insert(names, bounds[1:], len(names) + texts)
    start, length, period = find_runs(sequence, bounds[:-1] + texts, sizes, least, repeats)
    text = np.searchsorted(bounds[1:] + texts, start, side="right")
    edge = np.bincount(start + period, minlength=len(sequence) + 1) - np.bincount(start + length, minlength=len(sequence) + 1)
    dropped = np.delete(np.cumsum(edge)[:-1] > 0, bounds[1:] + texts)
    kept = np.append(0, np.cumsum(~dropped))[bounds]
    fields = [pa.array(start - bounds[text] - text), pa.array(length), pa.array(period)]
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
    return [
        pa.array(sizes),
        pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
        _collapsed(data, starts[~dropped], stops[~dropped], np.diff(kept)).cast(pa.string()),
    ]


def collapse_runs(docs: DataFrame, least: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Find every periodic run of words, and leave only its first period in the text.

    A run is a stretch of at least ``least`` words and ``repeats`` periods in
    which words one period apart are equal, and which no neighbouring word
    continues; its period is the smallest possible.  Words are what spaces,
    tabs and line breaks separate.  Returns ``doc_id``, ``n_words``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``, the words that are left, joined by single spaces.

    One row per input row: repeated rows are treated alike, null ids are kept,
    and null texts count as empty.  Texts of any length are searched whole.
    Other columns take no part.
    """
    given = docs.select("doc_id", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *_block_runs(block, least, repeats)], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_run(found: str = "runs") -> F.Column:
    """The longest of the runs; of equally long ones the first, then the one with the smallest period."""
    ordered = F.transform(found, lambda x: F.struct(x["length"].alias("length"), (-x["start"]).alias("before"), (-x["period"]).alias("shorter")))
    best = F.array_max(ordered)
    return F.when(best.isNotNull(), F.struct((-best["before"]).alias("start"), best["length"].alias("length"), (-best["shorter"]).alias("period")))
