"""Grouping vectors around centroids, with exact integer arithmetic.

Every vector remembers the numbers of its nearest and second nearest centroid
with bounds on both distances.  After the centroids have moved, most vectors
are settled by these bounds alone.  For the others the search starts from the
closer of the two remembered centroids and looks at the rest in order of their
distance from it.  By the triangle inequality it may stop at the edge of a
ball around that centroid, and the ball shrinks whenever a closer centroid
turns up.  Distances are compared as integers, so ties are true ties.

A vector takes part on its own, so that any split of the rows gives the same
result.  Only the centroids, a table of fixed size, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.storage import Scratch

LARGEST = 2**26
"""Components must stay below this size, so that squared distances and sums fit 64 bits."""

SLACK = 1e-9
"""Share that is added to each bound for the rounding of square roots."""

STATE = "cluster int, second int, upper double, lower double, distance long"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between vectors and centroids of the same rows."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, centroids: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second nearest centroid of each vector, with their squared distances.

    ``first`` and ``second`` are guesses.  Equally near centroids go by their
    number.
    """
    k = len(centroids)
    apart = centroids[:, None, :] - centroids[None, :, :]
    gaps = np.sqrt(np.einsum("ijk,ijk->ij", apart, apart).astype(np.float64))
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    best, next_best = first.copy(), second.copy()
    near, far = distances(vectors, centroids[first]), distances(vectors, centroids[second])
    turn = (far < near) | ((far == near) & (next_best < best))
    best[turn], next_best[turn], near[turn], far[turn] = next_best[turn], best[turn], far[turn], near[turn]
    start, radius = best.copy(), np.sqrt(near.astype(np.float64))
    given = np.stack([best, next_best])
    active = np.arange(len(vectors))
    for step in range(1, k):
        other = neighbours[start[active], step]
        # What lies beyond the ball is farther than the second nearest so far, as is all that follows.
        inside = gaps[start[active], other] <= (radius[active] + np.sqrt(far[active].astype(np.float64))) * (1 + SLACK)
        active, other = active[inside], other[inside]
        if not len(active):
            break
        fresh = (other != given[0, active]) & (other != given[1, active])
        row, other = active[fresh], other[fresh]
        found = distances(vectors[row], centroids[other])
        closest = (found < near[row]) | ((found == near[row]) & (other < best[row]))
        closer = ~closest & ((found < far[row]) | ((found == far[row]) & (other < next_best[row])))
        up = row[closest]
        next_best[up], far[up] = best[up], near[up]
        best[up], near[up] = other[closest], found[closest]
        next_best[row[closer]], far[row[closer]] = other[closer], found[closer]
    return best, next_best, near, far


def _assigned(rows: DataFrame, before: np.ndarray | None, centroids: np.ndarray, final: bool) -> DataFrame:
    """Assign every row to its nearest centroid.

    ``before`` are the centroids that the rows' state refers to.  Exact
    distances of settled rows are worked out in the ``final`` pass only.
    """
    k = len(centroids)
    moved = np.zeros(k) if before is None else np.sqrt(distances(centroids, before).astype(np.float64)) * (1 + SLACK)
    # For each centroid, the farthest that any other one has moved.
    others = np.array([np.delete(moved, c).max(initial=0) for c in range(k)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            if before is None:
                cluster, second = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, min(1, k - 1))
                upper, lower = np.full(batch.num_rows, np.inf), np.zeros(batch.num_rows)
            else:
                cluster, second, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "second", "upper", "lower"))
                cluster, second = cluster.astype(np.int64), second.astype(np.int64)
                upper += moved[cluster]
                lower -= others[cluster]
            distance = np.zeros(batch.num_rows, np.int64)
            open_rows = np.flatnonzero(upper >= lower)
            if len(open_rows):
                found = search(vectors[open_rows], centroids, cluster[open_rows], second[open_rows])
                cluster[open_rows], second[open_rows], distance[open_rows] = found[:3]
                upper[open_rows] = np.sqrt(found[2].astype(np.float64)) * (1 + SLACK)
                lower[open_rows] = np.sqrt(found[3].astype(np.float64)) * (1 - SLACK) if k > 1 else np.inf
            if final:
                distance = distances(vectors, centroids[cluster])
            columns = [batch.column("id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(second, pa.int32()), pa.array(upper), pa.array(lower), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "cluster", "second", "upper", "lower", "distance"])

    return rows.mapInArrow(assign, f"id {rows.schema['id'].dataType.simpleString()}, vector array<int>, {STATE}")


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean, component by component; empty clusters keep their centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
    return moved


def grid_vectors(rows: DataFrame, vector_column: str, dimensions: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless all ``dimensions`` are finite numbers.

    A finite component that is too large for exact sums ends the job with an
    error rather than with a wrong result.
    """
    value = F.col(vector_column).cast("array<double>")
    usable = (F.size(value) == dimensions) & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    large = F.exists(value, lambda x: F.abs(x * scale) >= LARGEST)
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("int"))
    return F.when(usable, F.when(large, F.raise_error(F.lit("a vector component is too large to be clustered")).cast("array<int>")).otherwise(whole))


def cluster_vectors(
    rows: DataFrame, dimensions: int, k: int, rounds: int, scale: int = 64, seed: str = "1", id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Assign vectors to ``k`` centroids after ``rounds`` rounds of moving these to their clusters' means.

    Components are rounded down to multiples of ``1 / scale`` and counted as
    integers.  The rows whose id, after ``seed`` and a colon, has the smallest
    SHA-256 digests are the first centroids.  Every vector goes to the nearest
    one, of several to that with the smallest number; means are rounded down.

    Returns ``id_column``, ``cluster``, ``distance`` (squared, on the integer
    grid) and ``centroid``, the final centroid as an array.  Vectors that are null, of
    another size or not finite are left out.  Repeated rows count as often as
    they occur.  With fewer than ``k`` usable rows there are as many clusters
    as rows, and none without a row.  Other columns take no part.
    """
    kept = rows.select(F.col(id_column).alias("id"), grid_vectors(rows, vector_column, dimensions, scale).alias("vector")).filter(F.col("vector").isNotNull())
    scratch = Scratch(rows.sparkSession)
    state = scratch.store(kept, "cluster-state")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = state.orderBy(order, "vector").select("vector").limit(k).collect()
    result = f"`{id_column}` {state.schema['id'].dataType.simpleString()}, cluster int, distance long, centroid array<int>"
    if not first:
        return rows.sparkSession.createDataFrame([], result)
    centroids, before = np.array([r["vector"] for r in first], np.int64), None
    for _ in range(rounds):
        state = scratch.store(_assigned(state, before, centroids, final=False), "cluster-state")
        scratch.free("cluster-state", keep=1)
        before, centroids = centroids, _means(state, centroids)
    state = scratch.store(_assigned(state, before, centroids, final=True).drop("vector"), "clusters")
    scratch.free("cluster-state")
    named = rows.sparkSession.createDataFrame([(n, c.tolist()) for n, c in enumerate(centroids)], "cluster int, centroid array<int>")
    return state.join(F.broadcast(named), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "centroid")
