"""A flat graph over unit vectors that is searched by walking towards a query.

Each vector links to a few others.  Of the vectors near it, robust pruning
keeps only those that no kept one is clearly closer to, so that the links
lead in all directions and a walk gets anywhere in a few steps.  Vectors
are added in batches, each of which searches the graph built so far.

A search starts from the medoids of a few groups, keeps the best ``width``
vectors seen and follows their links.  From all vectors within the wanted
range it goes on in both directions of the links, however many there are:
among many vectors that are nearly the same, some have no link that leads to
them.
"""

from __future__ import annotations

import numpy as np

from rankworks.llm.arrays import ragged

DEGREE = 16
CANDIDATES = 48
STRETCH = 1.2
"""How many times farther a vector must be from every kept one than from the centre to be linked as well."""

PAIRS = 65_536
"""Pairs that are compared at a time."""

AT_ONCE = 4
"""Vectors of each search that are followed in one step."""


ENTRIES = 24
"""Groups whose medoids a search starts from."""


def medoids(vectors: np.ndarray, groups: int = ENTRIES) -> np.ndarray:
    """The most central vector of each of a few groups of similar vectors."""
    seeds = np.random.default_rng(11).choice(len(vectors), min(groups, len(vectors)), replace=False)
    group = np.argmax(vectors @ vectors[seeds].T, axis=1)
    members = [np.flatnonzero(group == n) for n in range(len(seeds))]
    return np.array([m[np.argmax(vectors[m] @ vectors[m].sum(axis=0))] for m in members if len(m)], np.int64)


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Each row with repeated numbers replaced by -1."""
    order = np.argsort(rows, axis=1, kind="stable")
    ranked = np.take_along_axis(rows, order, axis=1)
    repeated = np.zeros(rows.shape, bool)
    np.put_along_axis(repeated, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], axis=1)
    return np.where(repeated, -1, rows)


def _similarity(vectors: np.ndarray, queries: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own row of places; -inf at -1."""
    return np.where(places < 0, -np.inf, np.einsum("qcd,qd->qc", vectors[places], queries))


def walk(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` places found for each query, with their similarity, best first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    best = np.full((len(queries), width), -1)
    best[:, : starts.shape[1]] = _distinct(starts)
    seen[rows, best] = True
    value = _similarity(vectors, queries, best)
    followed = best < 0
    while not followed.all():
        # Follow the first few places that have not been followed yet.
        order = np.argsort(followed, axis=1, kind="stable")[:, :AT_ONCE]
        chosen = np.where(np.take_along_axis(followed, order, axis=1), -1, np.take_along_axis(best, order, axis=1))
        np.put_along_axis(followed, order, True, axis=1)
        near = np.where(chosen[:, :, None] < 0, -1, links[chosen]).reshape(len(queries), -1)
        near = _distinct(np.where(seen[rows, near], -1, near))
        seen[rows, near] = True
        places, values = np.concatenate([best, near], axis=1), np.concatenate([value, _similarity(vectors, queries, near)], axis=1)
        done = np.concatenate([followed, near < 0], axis=1)
        order = np.argsort(-values, axis=1, kind="stable")[:, :width]
        best, value, followed = (np.take_along_axis(x, order, axis=1) for x in (places, values, done))
    return best, value


def _both_ways(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All links and their reverse as one list, and where each vector's part of it begins."""
    source, target = np.repeat(np.arange(len(links)), links.shape[1]), links.ravel()
    source, target = source[target >= 0], target[target >= 0]
    ends = np.unique(np.concatenate([source * len(links) + target, target * len(links) + source]))
    return ends % len(links), np.searchsorted(ends, np.arange(len(links) + 1) * len(links))


def within(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int, least: float) -> np.ndarray:
    """For every query and vector, whether the vector was found and is at least ``least`` similar."""
    found = np.zeros((len(queries), len(vectors)), bool)
    best, value = walk(vectors, links, starts, queries, width)
    row, column = np.nonzero(value >= least)
    place = best[row, column]
    found[row, place] = True
    seen = found.copy()
    near, begins = _both_ways(links)
    while len(row):
        degree = begins[place + 1] - begins[place]
        key = np.unique(np.repeat(row, degree) * len(vectors) + near[ragged(begins[place], degree)])
        key = key[~seen.ravel()[key]]
        seen.ravel()[key] = True
        row, place = np.divmod(key, len(vectors))
        close = np.concatenate([np.einsum("ij,ij->i", vectors[place[n : n + PAIRS]], queries[row[n : n + PAIRS]]) >= least for n in range(0, len(row), PAIRS)] or [np.zeros(0, bool)])
        row, place = row[close], place[close]
        found[row, place] = True
    return found


def robust_prune(vectors: np.ndarray, centres: np.ndarray, places: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of the places for each centre, so that none lies much closer to a kept one than to the centre."""
    places = _distinct(np.where(places == centres[:, None], -1, places))
    value = _similarity(vectors, vectors[centres], places)
    order = np.argsort(-value, axis=1, kind="stable")[:, :CANDIDATES]
    places, value = np.take_along_axis(places, order, axis=1), np.take_along_axis(value, order, axis=1)
    given, open_places = vectors[places], places >= 0
    kept = np.full((len(centres), degree), -1)
    rows = np.arange(len(centres))
    for n in range(degree):
        first = np.argmax(open_places, axis=1)
        some = open_places[rows, first]
        if not some.any():
            break
        kept[some, n] = places[rows, first][some]
        open_places[rows, first] = False
        between = np.einsum("pcd,pd->pc", given, given[rows, first])
        covered = STRETCH**2 * (1 - between) <= 1 - value
        open_places &= ~(covered & some[:, None])
    return kept


def build(vectors: np.ndarray, width: int, degree: int = DEGREE) -> np.ndarray:
    """The links of every vector, padded with -1."""
    n = len(vectors)
    links = np.full((n, degree), -1)
    order = np.random.default_rng(5).permutation(n)
    starts = medoids(vectors)
    order = np.concatenate([starts, order[~np.isin(order, starts)]])
    links[starts] = robust_prune(vectors, starts, np.tile(starts, (len(starts), 1)), degree)
    done = len(starts)
    while done < n:
        batch = order[done : done + min(done, 512)]
        near, _ = walk(vectors, links, np.tile(starts, (len(batch), 1)), vectors[batch], width)
        # Vectors of the same batch see each other only now.
        same = np.argsort(-(vectors[batch] @ vectors[batch].T), axis=1, kind="stable")[:, : degree + 1]
        links[batch] = robust_prune(vectors, batch, np.concatenate([near, batch[same]], axis=1), degree)
        _link_back(vectors, links, batch)
        done += len(batch)
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray) -> None:
    """Let the neighbours of a batch link to it, and prune those that have too many links then."""
    source, target = np.repeat(batch, links.shape[1]), links[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    heads = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
    place = np.arange(len(target)) - np.repeat(heads, np.diff(np.append(heads, len(target))))
    some = place < CANDIDATES
    fresh = np.full((len(heads), CANDIDATES), -1)
    fresh[np.cumsum(place == 0)[some] - 1, place[some]] = source[some]
    touched = target[heads]
    links[touched] = robust_prune(vectors, touched, np.concatenate([links[touched], fresh], axis=1), links.shape[1])
