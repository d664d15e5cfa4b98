"""Links between embeddings that are nearly the same, from a graph search within overlapping groups.

Equal vectors count as one.  The others are dealt to shards around centres,
each to its nearest few, so that vectors which nearly agree meet in at least
one shard.  Every shard gets a robustly pruned graph; a vector's links from
all its shards are united, and every vector then searches its shards for all
vectors within range.  What is found is verified with exact cosines, and a
pair counts in the first shard that both have in common.

A shard that is too large for one task, as around a vector with very many
near copies, is dealt over parts, and each part is searched for the vectors
of the others, too.  Pairs never leave a task: it returns a number of links
and one connecting link for each vector.

An audit compares a fixed number of vectors with all others.  If the search
has missed too many links, it is repeated with more shards for each vector and
more candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.llm import vector_graph
from rankworks.operators.components import connected_components
from rankworks.storage import stored

PART_VECTORS = 2_048
"""Vectors that are searched as one graph, about."""

MOST_CENTRES = 4_096
"""Centres of all shards together; with more vectors, shards have more parts instead."""

APART = 0.9
"""Centres are less similar than this, so that near copies share theirs."""

AUDITED = 256
QUERIES = 512

MEMBER = "pool string, id long, copies long, vector array<double>, shards array<int>, shard int"


def unit_rows(column: pa.Array, rows: int) -> np.ndarray:
    """Vectors of equal size as rows of length 1, also where squares would overflow."""
    vectors = column.flatten().to_numpy().reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def comparable(rows: DataFrame, vector_column: str, label_column: str) -> Column:
    """A name shared by vectors that may be linked: same label, same size; null for unusable ones."""
    value = F.col(vector_column).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & F.exists(value, lambda x: x != 0), F.concat(F.size(value), F.lit(":"), F.col(label_column).cast("string")))


def choose_centres(points: DataFrame, overlap: int) -> dict[str, np.ndarray]:
    """Centres for every pool that needs more than one shard, a table of bounded size."""
    sizes = stored(points.groupBy("pool").agg(F.count(F.lit(1)).alias("n")), "pool-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    each = max(PART_VECTORS, overlap * total / MOST_CENTRES)
    large = sizes.filter(F.col("n") > PART_VECTORS).select("pool", F.ceil(overlap * F.col("n") / F.lit(each)).cast("int").alias("k")).filter("k > 1")
    drawn = points.join(F.broadcast(large), "pool").groupBy("pool", F.pmod(F.xxhash64("id"), "k")).agg(F.min_by("vector", F.xxhash64(F.lit(1), "id")).alias("vector"))
    centres: dict[str, np.ndarray] = {}
    for pool, vector in sorted(drawn.select("pool", "vector").collect()):
        own, new = centres.get(pool), unit_rows(pa.array([vector]), 1)
        if own is None or (own @ new[0]).max() < APART:
            centres[pool] = new if own is None else np.concatenate([own, new])
    return centres


def _members(points: DataFrame, centres: dict[str, np.ndarray], overlap: int) -> DataFrame:
    """One row for each vector and shard that it belongs to."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pools = batch.column("pool").dictionary_encode()
            codes = pools.indices.to_numpy()
            for n, pool in enumerate(pools.dictionary.to_pylist()):
                part = batch.take(pa.array(np.flatnonzero(codes == n)))
                own = centres.get(pool)
                if own is None:
                    near = np.zeros((part.num_rows, 1), np.int32)
                else:
                    near = np.argsort(-(unit_rows(part.column("vector"), part.num_rows) @ own.T), axis=1, kind="stable")[:, :overlap].astype(np.int32)
                rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), near.shape[1])))
                shards = np.repeat(np.sort(near, axis=1), near.shape[1], axis=0)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(shards) + 1, dtype=np.int32) * near.shape[1]), pa.array(shards.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, pa.array(np.sort(near, axis=1).ravel())], names=["pool", "id", "copies", "vector", "shards", "shard"])

    return points.select("pool", "id", "copies", "vector").mapInArrow(assign, MEMBER)


def _shard_links(width: int):
    """A function that builds the graph of one part and returns every vector's links by id."""

    def build(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_numpy()
        links = vector_graph.build(unit_rows(rows.column("vector").combine_chunks(), len(ids)).astype(np.float32), width)
        offsets = np.append(0, np.cumsum((links >= 0).sum(axis=1))).astype(np.int32)
        return pa.table({"id": ids, "links": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[links[links >= 0]]))})

    return build


def _packed(rows: pa.Table) -> pa.Table:
    """All vectors of a part in one row, with the links that stay within it as places."""
    rows = rows.sort_by("id")
    ids, lists = rows.column("id").to_numpy(), rows.column("links").combine_chunks()
    targets, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    place = np.minimum(np.searchsorted(ids, targets), len(ids) - 1)
    here = ids[place] == targets
    place, of = place[here], of[here]
    column = np.arange(len(of)) - np.searchsorted(of, of)
    links = np.full((len(ids), int(column.max(initial=0)) + 1), -1, np.int32)
    links[of, column] = place
    shards = rows.column("shards").combine_chunks().flatten().to_numpy()
    values = [ids, rows.column("copies").to_numpy(), unit_rows(rows.column("vector").combine_chunks(), len(ids)), links, shards]
    first = rows.slice(0, 1)
    return pa.table({**{c: first.column(c) for c in ("pool", "shard", "part")}, "size": pa.array([len(ids)], pa.int32()), **{f"x{n}": pa.array([v.tobytes()], pa.binary()) for n, v in enumerate(values)}})


def _unpacked(row: dict, prefix: str) -> tuple[np.ndarray, ...]:
    kinds = ("<i8", "<i8", "<f8", "<i4", "<i4")
    n = row[f"{prefix}size"]
    ids, copies, vectors, links, shards = (np.frombuffer(row[f"{prefix}x{i}"], kind) for i, kind in enumerate(kinds))
    return ids, copies, vectors.reshape(n, -1), links.reshape(n, -1), shards.reshape(n, -1)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n places the smallest one that the pairs connect it with."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _search(width: int, similarity: float):
    """A ``mapInArrow`` function: links between the vectors of two parts of a shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                (row,) = batch.slice(n, 1).to_pylist()
                yield _pair_links(row, width, similarity)

    return search


def _pair_links(row: dict, width: int, similarity: float) -> pa.RecordBatch:
    ids, copies, vectors, links, shards = _unpacked(row, "")
    same = row["part"] == row["other_part"]
    other_ids, other_copies, queries, _, other_shards = _unpacked(row, "" if same else "other_")
    near, asked = vectors.astype(np.float32), queries.astype(np.float32)
    starts = vector_graph.medoids(near)
    found = np.zeros((len(queries), len(vectors)), bool)
    for at in range(0, len(queries), QUERIES):
        own = np.tile(starts, (len(asked[at : at + QUERIES]), 1))
        if same:
            own = np.concatenate([own, np.arange(at, at + len(own))[:, None]], axis=1)
        # Single precision decides what is looked at, with some room; the exact cosine decides what counts.
        found[at : at + QUERIES] = vector_graph.within(near, links, own, asked[at : at + QUERIES], width, similarity - 1e-5)
    if same:
        found = np.triu(found | found.T, 1)
    a, b = np.nonzero(found)
    step = vector_graph.PAIRS
    exact = [np.einsum("ij,ij->i", queries[a[i : i + step]], vectors[b[i : i + step]]) >= similarity for i in range(0, len(a), step)]
    exact = np.concatenate(exact) if exact else np.zeros(0, bool)
    a, b = a[exact], b[exact]
    shift = 0 if same else len(ids)
    root = _roots(a + shift, b, shift + len(queries) if not same else len(ids))
    # A pair counts in the first shard that both vectors belong to.
    first = np.full(len(a), np.iinfo(np.int32).max)
    for mine in range(shards.shape[1]):
        for theirs in range(other_shards.shape[1]):
            both = shards[b, mine] == other_shards[a, theirs]
            first = np.where(both, np.minimum(first, shards[b, mine]), first)
    counted = first == row["shard"]
    a, b = a[counted], b[counted]
    names = ids if same else np.concatenate([ids, other_ids])
    sums = np.bincount(b, other_copies[a], len(names)) + np.bincount(a + shift, copies[b], len(names))
    some = np.flatnonzero((sums > 0) | (root != np.arange(len(names))))
    columns = [pa.array(names[some]), pa.array(sums[some].astype(np.int64)), pa.array(names[root[some]])]
    return pa.RecordBatch.from_arrays(columns, names=["id", "links", "root"])


def find_links(points: DataFrame, similarity: float, overlap: int, width: int) -> DataFrame:
    """Numbers of links by vector: ``(id, links, root)``, one row for each part that found some.

    ``root`` names a vector that is reached by links within the part.
    """
    members = stored(_members(points, choose_centres(points, overlap), overlap), "shard-members")
    sizes = stored(members.groupBy("pool", "shard").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts")), "shard-sizes")
    dealt = members.join(sizes, ["pool", "shard"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    lists = dealt.groupBy("pool", "shard", "part").applyInArrow(_shard_links(width), "id long, links array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    packed = ", ".join(["pool string, shard int, part int, size int", *(f"x{n} binary" for n in range(5))])
    parts = stored(dealt.join(united, "id").groupBy("pool", "shard", "part").applyInArrow(_packed, packed), "shard-graphs")
    others = parts.select("pool", "shard", F.explode(F.sequence(F.lit(0), "part")).alias("part"), *(F.col(c).alias(f"other_{c}") for c in parts.columns[2:]))
    return parts.join(others, ["pool", "shard", "part"]).mapInArrow(_search(width, similarity), "id long, links long, root long")


def audit(points: DataFrame, found: DataFrame, similarity: float) -> float:
    """The share of links that was found for ``AUDITED`` vectors, drawn by a hash."""
    drawn = points.orderBy(F.xxhash64(F.lit(2), "least"), "id").select("pool", "id", "vector").limit(AUDITED).collect()
    pools: dict[str, np.ndarray] = {}
    for r in drawn:
        new = unit_rows(pa.array([r["vector"]]), 1)
        pools[r["pool"]] = np.concatenate([pools[r["pool"]], new]) if r["pool"] in pools else new

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            codes = batch.column("pool").to_numpy(zero_copy_only=False)
            for pool, audited in pools.items():
                part = batch.take(pa.array(np.flatnonzero(codes == pool)))
                if part.num_rows:
                    n += int(((unit_rows(part.column("vector"), part.num_rows) @ audited.T >= similarity).sum(axis=1) * part.column("copies").to_numpy()).sum())
        yield pa.record_batch([pa.array([n])], names=["n"])

    names = points.sparkSession.createDataFrame([(r["id"],) for r in drawn], "id long")
    # Every audited vector also agrees with itself and its copies.
    own = points.join(F.broadcast(names), "id").agg(F.sum("copies")).first()[0] or 0
    links = found.join(F.broadcast(names), "id").agg(F.sum("links")).first()[0] or 0
    there = (points.select("pool", "copies", "vector").mapInArrow(compare, "n long").agg(F.sum("n")).first()[0] or 0) - own
    return links / there if there > 0 else 1.0


def near_duplicate_vectors(
    rows: DataFrame, similarity: float = 0.98, recall: float = 0.99, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``, and find connected groups.

    Returns, for every row, ``id_column``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links lead to, the own one included) and
    ``kept``, true for the row that stands for its component.

    Vectors that are null, zero or not finite, and those without a label, have
    no links; nor have vectors of different sizes with each other.  Rows that repeat an id count as vectors of their own.
    A null id has a null component and is kept.  Other columns take no part.
    """
    pool = F.when(F.col(id_column).isNotNull(), comparable(rows, vector_column, label_column))
    given = rows.select(F.col(id_column).cast("long").alias("vec"), F.col(vector_column).cast("array<double>").alias("vector"), pool.alias("pool"))
    distinct = given.filter(F.col("pool").isNotNull()).groupBy("pool", "vector").agg(F.min("vec").alias("least"), F.count(F.lit(1)).alias("copies"))
    points = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    overlap, width = 2, 32
    while True:
        found = stored(find_links(points, similarity, overlap, width), "vector-links")
        if audit(points, found, similarity) >= recall:
            break
        overlap, width = overlap + 1, 2 * width
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = points.join(counts, "id", "left").join(groups, "id", "left").select("pool", "vector", "least", links.alias("n_links"), F.coalesce("component", "id").alias("group"))
    linked = stored(linked, "linked-vectors")
    names = linked.groupBy("group").agg(F.min("least").alias("component"))
    classes = stored(linked.join(names, "group").select("pool", "vector", "n_links", "component"), "vector-classes")
    component = F.coalesce("component", "vec")
    return given.join(classes, ["pool", "vector"], "left").select(
        F.col("vec").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec").eqNullSafe(component).alias("kept")
    )
