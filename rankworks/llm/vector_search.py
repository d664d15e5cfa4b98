"""Nearest vectors by inner product, from one-bit codes and a second look at the close ones.

All vectors are turned by the same few random rotations, of which only the
signs are kept, packed to bits, with one factor that corrects the length and
one that bounds the error.  From these an inner product can be estimated.  The
best estimates of a query are compared exactly and set the bar; of the other
vectors only those are compared whose upper bound reaches it.

Rows travel in blocks.  The codes of a block are made once and stored with it.
Each block of queries meets each block of vectors, which reads the codes of all
and the vectors of the close ones; only the best of each meeting go on.  The
work is that of a stated query set against all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankworks.storage import stored

BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 1_024

CONFIDENCE = 4.0
"""Standard deviations that the error bound covers; the estimate fails it about once in 10,000."""

ROTATIONS = 8
"""Bits kept per dimension; more of them make the bounds tighter."""


def rotations(dimensions: int) -> np.ndarray:
    """Random rotations side by side, the same in every process."""
    random = np.random.default_rng(7)

    def rotation() -> np.ndarray:
        q, r = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
        return q * np.sign(np.diag(r))

    return np.hstack([rotation() for _ in range(ROTATIONS)])


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, the factor from sign products to inner products, and its error."""
    turned, length = vectors @ turn, np.linalg.norm(vectors, axis=1)
    bits, reached = turned > 0, np.abs(turned).sum(axis=1)
    # Cosine between a vector and the one that its signs, turned back, stand for.
    explained = np.minimum(reached / (length * np.linalg.norm(np.where(bits, 1.0, -1.0) @ turn.T, axis=1)), 1)
    error = length * np.sqrt((1 - explained**2) / max(vectors.shape[1] - 1, 1)) / explained
    return np.packbits(bits, axis=1), length**2 / reached, error


def usable(rows: DataFrame, id_column: str, vector_column: str, dimensions: int) -> DataFrame:
    """``(id, vector)`` of every id whose vector is finite, not zero and of the given size.

    An id that occurs more than once keeps the smallest of its vectors.
    """
    value = F.col(vector_column).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = rows.filter(F.col(id_column).isNotNull() & (F.size(vector_column) == dimensions) & ~bad & F.exists(value, lambda x: x != 0))
    return fine.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(value).alias("vector"))


def _blocks(vectors: DataFrame, rows: int, prefix: str, turn: np.ndarray | None = None) -> DataFrame:
    """Rows that each hold up to about ``rows`` ids and vectors, with their codes if ``turn`` is given."""
    parts = max(1, -(-vectors.count() // rows))
    names = [f"{prefix}_{part}" for part in ("ids", "vectors", "codes", "factors", "errors")[: 2 if turn is None else 5]]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            ids = table.column("id").to_numpy().astype("<i8")
            values = table.column("vector").combine_chunks().flatten().to_numpy().astype("<f8")
            codes = () if turn is None else one_bit_codes(values.reshape(len(ids), -1), turn)
            yield pa.record_batch([pa.array([part.tobytes()]) for part in (ids, values, *codes)], names=names)

    blocks = vectors.repartition(parts).mapInArrow(join, ", ".join(f"{name} binary" for name in names))
    return stored(blocks, f"{prefix}-blocks")


def nearest(
    candidates: DataFrame, queries: DataFrame, dimensions: int, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, itself excluded.

    Returns ``(query_id, rank, vec_id, score)``, nearest first and ties to the
    smaller id; ``score`` is the exact inner product in double precision.
    Null, zero, non-finite and wrongly sized vectors take no part.  With fewer
    than ``k`` candidates all of them are returned.
    """
    turn = rotations(dimensions)
    left = _blocks(usable(candidates, id_column, vector_column, dimensions), BLOCK_VECTORS, "candidate", turn)
    right = _blocks(usable(queries, id_column, vector_column, dimensions), BLOCK_QUERIES, "query")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["candidate_ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                vectors = np.frombuffer(row["candidate_vectors"], "<f8").reshape(len(ids), dimensions)
                asked = np.frombuffer(row["query_vectors"], "<f8").reshape(len(query_ids), dimensions)
                codes = np.frombuffer(row["candidate_codes"], np.uint8).reshape(len(ids), -1)
                factors, errors = np.frombuffer(row["candidate_factors"], "<f8"), np.frombuffer(row["candidate_errors"], "<f8")
                yield _best(ids, vectors, (codes, factors, errors), query_ids, asked, turn, k)

    found = left.crossJoin(right).mapInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def close_ones(estimate: np.ndarray, doubt: np.ndarray, exact: Callable[[np.ndarray], np.ndarray], k: int) -> np.ndarray:
    """Places of all vectors that may be among the best ``k``, judged by estimates and their doubt."""
    if len(estimate) <= k:
        return np.arange(len(estimate))
    first = np.argpartition(-estimate, k - 1)[:k]
    return np.union1d(first, np.flatnonzero(estimate + doubt >= exact(first).min()))


def _best(
    ids: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], query_ids: np.ndarray, asked: np.ndarray, turn: np.ndarray, k: int
) -> pa.RecordBatch:
    """The best candidates of one block for each query of another."""
    packed, factor, error = codes
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    turned, lengths = (asked @ turn).astype(np.float32), np.linalg.norm(asked, axis=1)
    for first in range(0, len(asked), 64):
        products = _sign_products(packed, turned[first : first + 64])
        for n in range(first, min(first + 64, len(asked))):
            exact = lambda places, q=asked[n]: (vectors[places] * q).sum(axis=1)
            # One more than k, because the query itself may be among the best.
            close = close_ones(products[:, n - first] * factor, CONFIDENCE * lengths[n] * error, exact, k + 1)
            close = close[ids[close] != query_ids[n]]
            scores = exact(close)
            top = np.lexsort((ids[close], -scores))[:k]
            out.append((np.full(len(top), query_ids[n]), ids[close][top], scores[top]))
    return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])


def _sign_products(packed: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Products of the signs in ``packed`` with turned queries, unpacking a few thousand codes at a time."""
    out = np.empty((len(packed), len(turned)), np.float32)
    for at in range(0, len(packed), 4096):
        bits = np.unpackbits(packed[at : at + 4096], axis=1, count=turned.shape[1]).astype(np.float32)
        out[at : at + 4096] = bits @ (2 * turned.T)
    return out - turned.sum(axis=1)
