"""Byte-level BPE over a whole corpus, merging each distinct word of the corpus once.

``encode`` cuts the texts into pieces and keeps, for every segment of the
corpus, the distinct words and the order in which they stand.  The words are
shuffled by their hash, so that all occurrences of a word in the corpus meet
in one task, which merges it once.  The ids go back to the segments, where the
texts are put together again by position.  ``decode`` looks every id up in the
table of token bytes.

A frequent word travels once per segment, not once per occurrence, so no task
gets more than its share however often a word is used.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from rankworks.llm.arrays import Texts, blocks, ragged, text_column
from rankworks.llm.packed import pack, unpack
from rankworks.llm.pretokens import Pieces, merger, pieces, ranks_of_tiktoken

SEGMENT_BYTES = 1_200_000
"""Bytes of text whose distinct words travel together."""


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text: ``(<id_column>, ids array<int>)``, one row per input row.

    ``ranks_file`` is a ``.tiktoken`` file, read on the driver; special tokens
    are not used.  Null and empty texts get an empty array.  Repeated rows and
    ids stay as they are, and other columns are ignored.

    The input is read twice, once for its words and once for their order, so
    that the order is shuffled only once.  Both passes have to see the same
    rows in the same partitions, as they do for tables and files; a segment
    that differs fails the job.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = spark.sparkContext.broadcast(read_file(ranks_file))  # a vocabulary of fixed size
    given = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    kind = given.schema["id"].dataType.simpleString()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, block in _segments(batches):
            yield _words(segment, block, parts)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, block in _segments(batches):
            yield _order(segment, block, parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge(batches, ranks.value)

    sent = "segment long, part int, data binary"
    merged = given.mapInArrow(words, sent).repartition(parts, "part").mapInArrow(merge, sent)
    ordered = given.mapInArrow(order, f"{sent}, owners array<{kind}>")
    rows = ordered.unionByName(merged, allowMissingColumns=True)
    return rows.groupBy("segment").applyInArrow(_reassemble, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Blocks of rows, named by their partition and their place in it."""
    first = TaskContext.get().partitionId() << 32
    for n, block in enumerate(blocks(batches, size=SEGMENT_BYTES)):
        yield first + n, block


def _distinct(block: pa.RecordBatch, parts: int) -> tuple[Texts, Pieces, np.ndarray, np.ndarray]:
    """The pieces of a block, the part that each distinct one goes to, and their order by part."""
    texts = Texts.of(text_column(block))
    found = pieces(texts)
    home = (found.hashes % np.uint64(parts)).astype(np.int64)
    return texts, found, home, np.argsort(home, kind="stable")


def _words(segment: int, block: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """For each part a row with the distinct words of the segment that belong to it."""
    _, found, home, order = _distinct(block, parts)
    ends = np.searchsorted(home[order], np.arange(parts + 1))
    used = np.flatnonzero(np.diff(ends)).tolist()
    data = []
    for part in used:
        words = [found.distinct[i].encode() for i in order[ends[part] : ends[part + 1]].tolist()]
        data.append(pack(np.array([len(w) for w in words]), np.frombuffer(b"".join(words), np.uint8)))
    return pa.record_batch([pa.array([segment] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(data, pa.binary())], names=["segment", "part", "data"])


def _order(segment: int, block: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """One row (part -1) with the number of each word of the segment, in the order of the texts."""
    texts, found, _, order = _distinct(block, parts)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    words_of_text = np.diff(np.searchsorted(found.starts, texts.bounds))
    owners = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("id"))
    data = pack(words_of_text, np.array([len(order)]), number[found.of])
    return pa.record_batch([pa.array([segment], pa.int64()), pa.array([-1], pa.int32()), pa.array([data], pa.binary()), owners], names=["segment", "part", "data", "owners"])


@functools.lru_cache(maxsize=1)
def _merger(ranks: bytes) -> tiktoken.Encoding:
    return merger(ranks_of_tiktoken(ranks))


def _merge(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Replace words by token ids.  All rows of a part are in one task, so each word is merged once."""
    known: dict[bytes, np.ndarray] = {}
    encoding = _merger(ranks)
    for batch in batches:
        data = batch.column("data").to_pylist()
        for row in range(batch.num_rows):
            lengths, letters = unpack(data[row], 2)
            letters, ends = letters.tobytes(), np.cumsum(lengths).tolist()
            ids = []
            for start, end in zip([0, *ends], ends, strict=False):
                word = letters[start:end]
                if word not in known:
                    known[word] = encoding.encode_to_numpy(word.decode())
                ids.append(known[word])
            data[row] = pack(np.array([len(i) for i in ids]), np.concatenate(ids))
        yield batch.set_column(batch.schema.get_field_index("data"), "data", pa.array(data, pa.binary()))


def _reassemble(segment: pa.Table) -> pa.Table:
    """Put the ids of a segment's words in the order of its texts."""
    segment = segment.sort_by("part")
    owners, data = segment.column("owners").combine_chunks(), segment.column("data").to_pylist()
    words_of_text, known, order = unpack(data[0], 3)
    merged = [unpack(d, 2) for d in data[1:]]
    lengths = np.concatenate([np.zeros(0, np.int64), *(m[0] for m in merged)]).astype(np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *(m[1] for m in merged)]).astype(np.int32)
    if segment.column("part")[0].as_py() != -1 or len(lengths) != known[0]:
        raise ValueError("the two passes over the input differ; write it to a table first")
    firsts = np.cumsum(lengths, dtype=np.int64) - lengths
    taken = np.zeros(len(order) + 1, np.int64)
    np.cumsum(lengths[order], out=taken[1:])
    bounds = taken[np.concatenate([[0], np.cumsum(words_of_text, dtype=np.int64)])]
    tokens = pa.array(ids[ragged(firsts[order], lengths[order])])
    return pa.table({"id": owners.slice(0, 1).flatten(), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens)})


def decode(tokens: DataFrame, ranks_file: str, ids_column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, as the binary column ``into``.

    The other columns are kept.  A null array gives null; an id that is not in
    the vocabulary fails the job, since no text can be right without it.
    """
    table = tokens.sparkSession.sparkContext.broadcast(read_file(ranks_file))  # a vocabulary of fixed size
    wanted = tokens.drop(into)
    schema = StructType([*wanted.schema.fields, StructField(into, BinaryType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, firsts, lengths = _token_bytes(table.value)
        for batch in batches:
            lists = batch.column(ids_column)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            if len(ids) and (ids.min() < 0 or ids.max() >= len(lengths) or not lengths[ids].all()):
                raise ValueError("a token id is not in the vocabulary")
            ends = np.zeros(len(ids) + 1, np.int64)
            np.cumsum(lengths[ids], out=ends[1:])
            data = letters[ragged(firsts[ids], lengths[ids])].tobytes()
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            cuts = ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])].tolist()
            present = lists.is_valid().to_pylist()
            out = [data[a:b] if ok else None for a, b, ok in zip(cuts, cuts[1:], present, strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=schema.names)

    return wanted.mapInArrow(look_up, schema)


@functools.lru_cache(maxsize=1)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token bytes in a row, with the place and length of each id; length 0 marks an unused id."""
    tokens = {i: token for token, i in ranks_of_tiktoken(ranks).items()}
    listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(t) for t in listed], np.int64)
    return np.frombuffer(b"".join(listed), np.uint8), np.cumsum(lengths) - lengths, lengths
