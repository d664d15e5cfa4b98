"""All pairs of near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with the same n-grams form one class and are compared once.  Classes
that agree in a band of MinHash values may be similar; the connected
components of these hints hold every pair to look at.  Within a component,
MinHash values are compared a few at a time.  After each step a pair is
dropped if, by Bayes' rule, its similarity reaches the threshold with a
probability below the tolerance.  Pairs that survive are verified exactly.

A large component is cut into blocks, and each pair of blocks is a group of
its own, so no task holds more than two blocks.  Pairs are counted where they
are found and never become rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.llm.arrays import Texts, blocks, mix, run_hashes, text_column, words
from rankworks.llm.packed import pack, unpack
from rankworks.operators.components import connected_components
from rankworks.storage import stored

WORDS = 5
THRESHOLD = 0.8

BANDS, BAND_VALUES = 24, 4
"""A pair at the threshold agrees in no band with a probability of 3 in a million."""

STEP = 16
"""MinHash values that are compared before pairs are dropped."""

TOLERANCE = 1e-9
"""Probability of reaching the threshold below which a pair is dropped."""

BLOCK_CLASSES = 256
"""Classes of a component that are compared with as many others at a time."""


@functools.cache
def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Equal MinHash values, of those compared, that a pair needs to stay.

    With all similarities equally likely beforehand, m matches of n leave a
    Beta(m + 1, n - m + 1) distribution, whose part above the threshold is the
    chance of at most m successes in n + 1 trials.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the n + 1 places that bound the texts.

    A text with fewer words has one run of all of them; one without words has none.
    """
    starts, ends = words(texts)
    hashes = run_hashes(texts.codes, starts, ends)
    cut = np.searchsorted(starts, texts.bounds)
    counts = np.diff(cut)
    runs = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - cut[:-1], runs)
    limit = np.repeat(cut[1:], runs)
    key = np.zeros(len(at), np.uint64)
    padded = np.append(hashes, np.zeros(WORDS, np.uint64))
    for k in range(WORDS):
        key = mix(key * np.uint64(3) + np.where(at + k < limit, padded[at + k], np.uint64(0)))
    return key, bounds


def _signatures(keys: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """MinHash values of each stretch of keys."""
    factors = np.random.default_rng(11).integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(heads), len(factors)), np.uint32)
    for n, factor in enumerate(factors):
        out[:, n] = np.minimum.reduceat((keys ^ (factor >> np.uint64(7))) * factor >> np.uint64(32), heads)
    return out


def _distinct(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of each text in ascending order, with their bounds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _contents(keys: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for each text's set of keys; none for texts without words."""
    some = np.diff(bounds) > 0
    names: list[bytes | None] = [None] * len(some)
    if some.any():
        heads = bounds[:-1][some]
        both = np.column_stack([np.add.reduceat(mix(keys + np.uint64(1)), heads), np.add.reduceat(mix(keys ^ np.uint64(0x5DEECE66D)), heads)])
        for n, pair in zip(np.flatnonzero(some).tolist(), both, strict=True):
            names[n] = pair.tobytes()
    return names


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        keys, bounds = _distinct(*shingles(Texts.of(text_column(block))))
        some = np.diff(bounds) > 0
        values: list[bytes | None] = [None] * len(some)
        if some.any():
            for n, row in zip(np.flatnonzero(some).tolist(), _signatures(keys, bounds[:-1][some]), strict=True):
                values[n] = row.tobytes()
        yield pa.record_batch([block.column("doc_id"), pa.array(_contents(keys, bounds), pa.binary()), pa.array(values, pa.binary())], names=["doc_id", "content", "signature"])


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach their n-grams to the texts that stand for a class."""
    for block in blocks(batches):
        keys, bounds = _distinct(*shingles(Texts.of(text_column(block))))
        mine = np.array([a == b for a, b in zip(_contents(keys, bounds), block.column("content").to_pylist(), strict=True)], bool)
        data = [pack(keys[a:b]) for a, b, ok in zip(bounds.tolist(), bounds[1:].tolist(), mine.tolist(), strict=False) if ok]
        kept = block.filter(pa.array(mine))
        yield pa.record_batch([*(kept.column(c) for c in ("content", "head", "copies", "signature", "component", "part", "parts")), pa.array(data, pa.binary())], names=[*COMPARED])


COMPARED = ("content", "head", "copies", "signature", "component", "part", "parts", "grams")


def _compare(group: pa.Table) -> pa.Table:
    """Links of the classes of one or two blocks: how many documents, and the smallest class they connect to."""
    first = np.unique(np.array(group.column("content").to_pylist(), object), return_index=True)[1]
    group = group.take(pa.array(first))
    part, copies = group.column("part").to_numpy(), group.column("copies").to_numpy()
    signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(len(part), -1)
    left, right = np.triu_indices(len(part), 1)
    # Pairs within a block are counted where the block meets itself.
    fresh = part[left] != part[right] if part.min() != part.max() else np.ones(len(left), bool)
    left, right = left[fresh], right[fresh]
    matches = np.zeros(len(left), np.int64)
    for seen in range(STEP, signatures.shape[1] + 1, STEP):
        now = slice(seen - STEP, seen)
        matches += (signatures[left, now] == signatures[right, now]).sum(axis=1)
        stays = matches >= least_matches(seen)
        left, right, matches = left[stays], right[stays], matches[stays]
    if len(left):
        similar = _similar([unpack(g, 1)[0] for g in group.column("grams").to_pylist()], left, right)
        left, right = left[similar], right[similar]
    links = np.bincount(left, copies[right], len(part)) + np.bincount(right, copies[left], len(part))
    root = np.arange(len(part))
    while True:  # each class takes the smallest number among its neighbours until none changes
        least = root.copy()
        np.minimum.at(least, left, root[right])
        np.minimum.at(least, right, root[left])
        least = least[least]
        if (least == root).all():
            break
        root = least
    content = group.column("content").combine_chunks()
    return pa.table({"content": content, "near": content.take(pa.array(root)), "links": pa.array(links.astype(np.int64))})


def _similar(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each pair reaches the threshold exactly, from products of 0/1 matrices, some columns at a time."""
    sizes = np.array([len(g) for g in grams])
    _, column, uses = np.unique(np.concatenate(grams).astype(np.uint64), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(grams)), sizes), uses > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(grams), len(grams)), np.float64)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(grams), 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    both = common[left, right]
    return both >= THRESHOLD * (sizes[left] + sizes[right] - both) - 1e-9


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate class and the links of every document.

    Two texts are linked if the sets of their runs of five words have a
    Jaccard similarity of at least 0.8.  Words are runs without space, tab or
    line break, compared as written.  Returns, one row per input row:
    ``doc_id``; ``class_id``, the smallest id that the document is connected
    to by links; ``n_links``, the documents it is linked to; and ``copy_of``,
    the smallest id with exactly the same runs.

    Null texts and texts without words have no links and are classes of their
    own.  Rows that share an id are counted as separate documents.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content binary, signature binary"), "text-sketches")
    classes = stored(
        sketches.filter("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("copies"), F.min("signature").alias("signature")),
        "text-classes",
    )
    width = 4 * BAND_VALUES
    keys = F.array(*(F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)))
    banded = classes.select("content", F.explode(keys).alias("band"))
    leaders = stored(banded.groupBy("band").agg(F.min("content").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "band-leaders")
    hints = banded.join(leaders, "band").filter("content != leader").select("content", "leader")
    found = _verified(docs, classes, connected_components(hints, "content", "leader"))
    near = connected_components(found, "content", "near").withColumnsRenamed({"node": "content", "component": "near"})
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    known = classes.select("content", "head", "copies").join(near, "content", "left").join(links, "content", "left")
    known = stored(known.withColumn("near", F.coalesce("near", "content")), "linked-classes")
    smallest = known.groupBy("near").agg(F.min("head").alias("class"))
    by_class = stored(known.join(smallest, "near").select("content", "head", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "class-links")
    return sketches.drop("signature").join(by_class, "content", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("head", "doc_id").alias("copy_of")
    )


def _verified(docs: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """``(content, near, links)`` of the classes in each component, for every pair of its blocks."""
    sizes = components.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).cast("int").alias("parts"))
    members = components.join(sizes, "component").withColumnRenamed("node", "content").join(classes, "content")
    placed = members.withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int"))
    kinds = {f.name: f.dataType.simpleString() for f in placed.schema}
    shape = ", ".join(f"{c} {kinds.get(c, 'binary')}" for c in COMPARED)
    with_grams = docs.select("doc_id", "text").join(stored(placed, "similar-classes"), F.col("doc_id").eqNullSafe(F.col("head"))).mapInArrow(_grams, shape)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    paired = with_grams.select("*", other).select(*COMPARED, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return stored(paired.groupBy("component", "low", "high").applyInArrow(_compare, "content binary, near binary, links long"), "verified-links")
