"""Exact removal of byte strings that an earlier document already holds.

The places of all documents are sorted into buckets of equal strings, as for
a suffix array, by refining buckets of short strings.  A place first has the
identifier of its byte; the identifiers of longer strings follow from those of
two shorter ones, at the place itself and at a later offset, so every level
reuses the one before.  Identifiers are 64-bit hashes instead of ranks, which
lets each task name its own buckets without a global sort.

Only few places need to be compared between documents.  Each window of the
wanted length is filed under the least identifier of the short strings in it,
so windows that are equal are filed alike, and neighbouring windows mostly
stand together as one run.  Runs are shuffled by this bucket.  A bucket whose
runs are all equal is settled at once.  In the others, runs overlap partly, as
happens at the edges of a repeated passage; only these are refined once more,
window by window.

Before anything is shuffled, each task settles what repeats within its own
blocks, so that a passage found everywhere is sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.llm.arrays import blocks, byte_view, flags, mix, ragged, text_column
from rankworks.llm.packed import pack, unpack
from rankworks.storage import stored

WINDOW = 50
SHORT = 20
"""Bytes of the strings whose least identifier files a window."""

SLICES = 4
"""Groups of buckets that a task settles one after the other, so that it unpacks only a share of its runs at a time."""

RANGES = "doc long, size long, checked boolean, ranges array<int>"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of strings made of a left and a right part."""
    out = left * np.uint64(0xD6E8FEB86659FD93)
    out += right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xA0761D6478BD642F)
    out ^= out >> np.uint64(29)
    return out


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the identifier of its window, and the bucket that the window is filed in."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    level = {1: data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)}
    for size in (2, 4, 8, 16):
        half = level[size // 2] if size == 8 else level.pop(size // 2)
        level[size] = _join(half[: -(size // 2)], half[size // 2 :])
    count = len(data) - SHORT + 1
    short = _join(level[16][:count], level[4][16 : 16 + count])
    double = _join(short[:-SHORT], short[SHORT:])
    window = _join(double[:n], level[16][WINDOW - 16 : WINDOW - 16 + n])
    least, reach, places = short, 1, WINDOW - SHORT + 1
    while reach < places:
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return window, least[:n]


def _whole(ends: np.ndarray, n: int) -> np.ndarray:
    """Places whose window lies within one text."""
    edge = np.zeros(n + WINDOW, np.int64)
    sizes = np.diff(ends)
    some = sizes >= WINDOW
    edge[ends[:-1][some]] += 1
    edge[ends[1:][some] - WINDOW + 1] -= 1
    return np.cumsum(edge)[:n] > 0


def _by_document(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pa.array(np.argsort(batch.column("doc").to_numpy(), kind="stable")))


def _entries(doc: np.ndarray, size: np.ndarray, ends: np.ndarray, start: np.ndarray, length: np.ndarray, name: np.ndarray, bucket: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Settle runs that repeat within the block, and send the others to the part of their bucket."""
    owner = np.searchsorted(ends, start, side="right") - 1
    _, first, of = np.unique(name, return_index=True, return_inverse=True)
    settled = doc[owner[first[of]]] < doc[owner]
    begin = start - ends[owner]
    yield _ranges(doc[owner[settled]], size[owner[settled]], begin[settled], begin[settled] + length[settled] + WINDOW - 1, False)
    rest = np.flatnonzero(~settled)
    home = (bucket[rest] >> np.uint64(40)).astype(np.int64) % parts * SLICES + ((bucket[rest] >> np.uint64(32)) % np.uint64(SLICES)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    rest, cut = rest[order], np.searchsorted(home[order], np.arange(parts * SLICES + 1))
    used = np.unique(home // SLICES).tolist()
    data = []
    for part in used:
        slices = []
        for n in range(part * SLICES, part * SLICES + SLICES):
            i = rest[cut[n] : cut[n + 1]]
            texts, of_text = np.unique(owner[i], return_inverse=True)
            slices.append(pack(doc[texts].view(np.uint64), size[texts], of_text, begin[i], length[i], name[i], bucket[i] & np.uint64(0xFFFFFFFF)) if len(i) else b"")
        data.append(slices)
    yield _row(used, data)


SHAPE = f"part int, data array<binary>, {RANGES}"
COLUMNS = ["part", "data", "doc", "size", "checked", "ranges"]


def _row(parts: list[int], data: list[list[bytes]]) -> pa.RecordBatch:
    n = len(parts)
    empty = [pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()))]
    return pa.record_batch([pa.array(parts, pa.int32()), pa.array(data, pa.list_(pa.binary())), *empty], names=COLUMNS)


def _ranges(doc: np.ndarray, size: np.ndarray, begin: np.ndarray, end: np.ndarray, checked: bool) -> pa.RecordBatch:
    """One row per document with its byte ranges, joined where they touch."""
    order = np.lexsort((begin, size, doc))
    doc, size, begin, end = doc[order], size[order], begin[order], end[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (size[1:] != size[:-1])
    # Lift each document above the one before, so that one running maximum serves all.
    lift = np.cumsum(new) * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + lift)
    opens = new.copy()
    opens[1:] |= (begin + lift)[1:] > reach[:-1]
    at = np.flatnonzero(opens)
    last = np.append(at[1:], len(doc)) - 1 if len(at) else at
    flat = np.column_stack([begin[at], (reach - lift)[last]]).astype(np.int32).ravel()
    heads = np.flatnonzero(new[at])
    offsets = np.append(2 * heads, len(flat)).astype(np.int32)
    n = len(heads)
    return pa.record_batch(
        [pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.binary())), pa.array(doc[at[heads]], pa.int64()), pa.array(size[at[heads]], pa.int64()), pa.array([checked] * n, pa.bool_()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
        names=COLUMNS,
    )


def _runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that are filed in the same bucket, for all texts."""
    for block in blocks(map(_by_document, batches)):
        data, ends = byte_view(text_column(block))
        window, bucket = buckets(data)
        whole = _whole(ends, len(window))
        new = whole & flags(ends[ends <= len(window)], len(window))
        new[1:] |= whole[1:] & (~whole[:-1] | (bucket[1:] != bucket[:-1]))
        start = np.flatnonzero(new)
        if not len(start):
            continue
        stop = np.append(start[1:], len(window))
        filled = np.concatenate([[0], np.cumsum(whole)])
        length = filled[stop] - filled[start]
        # Long runs are cut, so that the first and the last window of each cover all of it.
        pieces = -(-length // WINDOW)
        place = ragged(np.zeros(len(start), np.int64), pieces) * WINDOW
        length = np.minimum(np.repeat(length, pieces) - place, WINDOW)
        start = np.repeat(start, pieces) + place
        name = _join(window[start], window[start + length - 1] + length.astype(np.uint64))
        yield from _entries(block.column("doc").to_numpy(), np.diff(ends), ends, start, length, name, bucket[start], parts)


def _windows(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Single windows, for the ranges that are to be checked."""
    for block in blocks(map(_by_document, batches)):
        data, ends = byte_view(text_column(block))
        lists = block.column("ranges")
        pairs = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).astype(np.int64)
        counts = np.diff(lists.offsets.to_numpy()) // 2
        shift = np.repeat(ends[:-1], counts)
        window, bucket = buckets(data)
        start = np.unique(ragged(pairs[:, 0] + shift, pairs[:, 1] - pairs[:, 0] - WINDOW + 1))
        if len(start):
            yield from _entries(block.column("doc").to_numpy(), np.diff(ends), ends, start, np.ones(len(start), np.int64), window[start], bucket[start], parts)


def _settle(batches: Iterator[pa.RecordBatch], again: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Compare the runs of a part: copies of an earlier document's are removed, mixed buckets are checked again.

    The ranges are returned packed, one row for each part of the documents that they belong to.
    """
    sent, gone, unsure = [], [], []
    for batch in batches:
        data = batch.column("data")
        sent += data.drop_null().to_pylist()
        if data.null_count:
            gone.append(_flat(batch.filter(data.is_null())))
    for n in range(SLICES):
        held = []
        for data in sent:
            if data[n]:
                doc, size, of, begin, length, name, bucket = unpack(data[n], 7)
                held.append((doc.astype(np.uint64).view(np.int64)[of], size.astype(np.int32)[of], begin.astype(np.int32), length.astype(np.int32), name.astype(np.uint64), bucket.astype(np.uint32)))
        if held:
            _compare(held, gone, unsure if again else None)
    for found, checked in ((gone, False), (unsure, True)):
        if found:
            yield from _addressed(*(np.concatenate(c) for c in zip(*found, strict=True)), checked, parts)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Rows of ranges as one array each of documents, sizes, starts and ends."""
    lists = batch.column("ranges")
    pairs = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    counts = np.diff(lists.offsets.to_numpy()) // 2
    return np.repeat(batch.column("doc").to_numpy(), counts), np.repeat(batch.column("size").to_numpy().astype(np.int32), counts), pairs[:, 0], pairs[:, 1]


def _compare(held: list[tuple[np.ndarray, ...]], gone: list, unsure: list | None) -> None:
    """Settle one slice of a part's buckets; ranges are added to the two lists."""
    doc, size, begin, length, name, bucket = (np.concatenate(c) for c in zip(*held, strict=True))
    held.clear()
    order = np.lexsort((doc, name, bucket))
    doc, size, begin, length, name, bucket = (c[order] for c in (doc, size, begin, length, name, bucket))
    end = begin + length + WINDOW - 1
    new = np.ones(len(doc), bool)
    new[1:] = (name[1:] != name[:-1]) | (bucket[1:] != bucket[:-1])
    group = np.cumsum(new) - 1
    least = doc[np.flatnonzero(new)]
    copy = doc > least[group]
    gone.append((doc[copy], size[copy], begin[copy], end[copy]))
    if unsure is not None:
        heads = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        of_bucket = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(bucket))))
        mixed = np.add.reduceat(new.astype(np.int64), heads) > 1
        mixed &= np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads)
        check = ~copy & mixed[of_bucket]
        unsure.append((doc[check], size[check], begin[check], end[check]))


def _addressed(doc: np.ndarray, size: np.ndarray, begin: np.ndarray, end: np.ndarray, checked: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Ranges packed by the part that their document is dealt to."""
    home = (mix(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    cut = np.searchsorted(home[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cut)).tolist()
    rows = [order[cut[n] : cut[n + 1]] for n in used]
    data = [pack(doc[i].view(np.uint64), size[i], begin[i], end[i]) for i in rows]
    yield pa.record_batch([pa.array(used, pa.int32()), pa.array([checked] * len(used), pa.bool_()), pa.array(data, pa.binary())], names=["part", "checked", "data"])


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document with its ranges, and one with those to be checked."""
    found: dict[bool, list[tuple[np.ndarray, ...]]] = {False: [], True: []}
    for batch in batches:
        for checked, data in zip(batch.column("checked").to_pylist(), batch.column("data").to_pylist(), strict=True):
            doc, size, begin, end = unpack(data, 4)
            found[checked].append((doc.astype(np.uint64).view(np.int64), size.astype(np.int64), begin.astype(np.int64), end.astype(np.int64)))
    for checked, held in found.items():
        if held:
            yield _ranges(*(np.concatenate(c) for c in zip(*held, strict=True)), checked).select(["doc", "size", "checked", "ranges"])


def _compared(rows: DataFrame, parts: int, again: bool) -> DataFrame:
    """The ranges ``(doc, size, checked, ranges)`` that comparing all runs gives, at most two rows for each document."""
    home = F.coalesce("part", F.pmod(F.hash("doc"), F.lit(parts)))
    settled = rows.repartitionById(parts, home).mapInArrow(lambda b: _settle(b, again, parts), "part int, checked boolean, data binary")
    return settled.repartitionById(parts, F.col("part")).mapInArrow(_by_text, RANGES)


def repeated_ranges(texts: DataFrame, parts: int) -> DataFrame:
    """Byte ranges ``(doc, size, ranges)`` that are covered by windows of earlier documents."""
    first = stored(_compared(texts.select("doc", "text").mapInArrow(lambda b: _runs(b, parts), SHAPE), parts, True), "repeated-runs")
    joined = lambda rows: rows.groupBy("doc", "size").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    unsure = texts.join(joined(first.filter("checked")), ["doc", "size"], "left").select("doc", "text", F.coalesce("ranges", F.array().cast("array<int>")).alias("ranges"))
    second = _compared(unsure.filter(F.size("ranges") > 0).mapInArrow(lambda b: _windows(b, parts), SHAPE), parts, False)
    return joined(first.filter(~F.col("checked")).unionByName(second))


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Cut out every byte that is covered by a 50-byte string of a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes as they came, not as they are left, and
    strings never reach across documents.  Returns ``doc_id``, the columns in
    ``keep``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    stretches) and ``kept``, the remaining bytes.  One row per input row.  With
    ``whole_characters`` the bytes of characters that are cut apart go as well.

    Null texts count as empty.  A null ``doc_id`` counts as the largest.  Rows
    that share an id do not remove from each other; if they also have texts
    of equal length, what is repeated in one of them is cut from both.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    last = F.lit(2**63 - 1)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), F.octet_length(text).cast("long").alias("size"), text.alias("text"), *(F.col(c).alias(f"kept_{n}") for n, c in enumerate(keep))
    )
    found = repeated_ranges(texts, parts)
    joined = texts.join(found, ["doc", "size"], "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.drop("text", "ranges").schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, ends = byte_view(text_column(block))
            pairs = block.column("ranges").to_pylist()
            removed, spans, left = [], [], []
            for n, found in enumerate(pairs):
                own = data[ends[n] : ends[n + 1]]
                edge = np.zeros(len(own) + 1, np.int64)
                both = np.array(found or [], np.int64).reshape(-1, 2)
                np.add.at(edge, both[:, 0], 1)
                np.add.at(edge, both[:, 1], -1)
                gone = np.cumsum(edge)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0)
                rest = own[~gone].tobytes()
                left.append(rest.decode("utf-8", "ignore").encode() if whole_characters else rest)
            columns = {c: block.column(c) for c in block.schema.names if c not in ("text", "ranges")}
            yield pa.record_batch([*columns.values(), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(left, pa.binary())], names=[*columns, "n_removed", "n_spans", "kept"])

    out = joined.mapInArrow(cut, f"{schema}, n_removed long, n_spans long, kept binary")
    return out.select(
        F.when(F.col("doc") != last, F.col("doc")).alias("doc_id"), *(F.col(f"kept_{n}").alias(c) for n, c in enumerate(keep)), F.col("size").alias("n_bytes"), "n_removed", "n_spans", "kept"
    )
