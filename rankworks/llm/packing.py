"""Packing token sequences of documents into training sequences of fixed length.

``document_pieces`` cuts documents that are too long.  ``pack`` first fills
bins within each partition, largest pieces first, each piece into the fullest
bin that still takes it.  Bins that end up nearly full are finished.  The few
others become the items of further rounds over fewer and fewer partitions, in
which whole bins are again packed by best fit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.llm.arrays import Texts, blocks, text_column
from rankworks.llm.bpe import read_file
from rankworks.storage import stored
from rankworks.llm.whole_tokens import vocabulary

BIN_ITEMS = 200_000
"""Items that one task packs at a time."""

FAN_IN = 8
"""Partitions whose open bins meet in the next round."""


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number and offset of each item, and the fill of each bin, by best-fit decreasing.

    Open bins are kept by their free space, with one bit of ``free`` for each
    space that occurs, so that finding the tightest bin takes one step.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fills: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                free ^= 1 << space
        else:
            chosen, space = len(fills), capacity
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        if space > size:
            by_space[space - size].append(chosen)
            free |= 1 << (space - size)
    return bins, offsets, np.array(fills, np.int64)


def document_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``.  Only longer ones
    are cut; all their pieces but the first are full.  Returns
    ``(doc_id, piece, start, length, ids_crc32)``, where the checksum is that
    of the ids as little-endian 32-bit numbers.  Null and empty texts give one
    piece that holds only ``end_id``.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_file))  # a vocabulary of fixed size
    given = docs.select("doc_id", "text")
    kind = given.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(data.value)
        for block in blocks(batches):
            found = words.tokens(Texts.of(text_column(block)))
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, (a, b) in enumerate(zip(found.bounds.tolist(), found.bounds[1:].tolist(), strict=False)):
                ids = np.append(found.ids[a:b], np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    if piece == 0:
                        start = 0
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return given.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _packed(items: DataFrame, size: str, capacity: int, level: int) -> DataFrame:
    """Pack the items of each partition; adds ``bin``, ``place`` in it and its ``fill``.

    The round, the partition and a running number make up a bin's number.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in items.schema)}, bin long, place long, fill long"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (level << 56) + (TaskContext.get().partitionId() << 32)
        for group in _grouped(batches, BIN_ITEMS):
            bins, places, fills = best_fit(group.column(size).to_numpy(), capacity)
            columns = [*group.columns, pa.array(made + bins), pa.array(places), pa.array(fills[bins])]
            yield from pa.table(columns, names=[*group.column_names, "bin", "place", "fill"]).to_batches()
            made += len(fills)

    return items.mapInArrow(pack_partition, schema)


def _grouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join batches to tables of about the given number of rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def pack(pieces: DataFrame, capacity: int, nearly_full: float = 0.99) -> DataFrame:
    """Pack pieces with a ``length`` into sequences of at most ``capacity``.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``, the
    gapless place of the piece in its sequence.  A bin filled to the share
    ``nearly_full`` is finished; the others are packed again as whole items.
    """
    local = stored(_packed(pieces, "length", capacity, 0), "packed-pieces")
    limit = int(capacity * nearly_full)
    open_bins = local.filter(F.col("fill") < limit).groupBy("bin").agg(F.max("fill").alias("fill"))
    moves = stored(open_bins.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"), "fill"), "open-bins")
    left, parts, level = moves.count(), FAN_IN * local.rdd.getNumPartitions(), 0
    while left:
        # Fewer partitions each time, but never more than BIN_ITEMS bins for one of them.
        fewer = max(parts // FAN_IN, -(-left // BIN_ITEMS), 1)
        if fewer >= parts:
            break
        parts, level = fewer, level + 1
        # In a fixed order, so that a task that is run again after a loss gives the same bins.
        items = moves.filter(F.col("fill") < limit).groupBy("into").agg(F.max("fill").alias("size")).repartition(parts, "into").sortWithinPartitions("into")
        packed = _packed(items, "size", capacity, level).select("into", F.col("bin").alias("next"), "place", F.col("fill").alias("filled"))
        moved = moves.join(packed, "into", "left")
        shift = F.col("shift") + F.coalesce("place", F.lit(0))
        moves = stored(moved.select("bin", F.coalesce("next", "into").alias("into"), shift.alias("shift"), F.coalesce("filled", "fill").alias("fill")), "open-bins")
        left = moves.filter(F.col("fill") < limit).select("into").distinct().count()
    placed = local.join(moves.select("bin", "into", "shift"), "bin", "left")
    return placed.select(
        *pieces.columns,
        F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
