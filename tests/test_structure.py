"""Graph structure against plain searches, on chains, cycles, hubs and random links."""

import itertools
import random

import pytest

from rankworks.operators import structure


def small():
    return [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("d", "e"), ("e", "d"), ("e", "f"), ("g", "g"), ("a", "b")]


def mixed():
    """A chain, a long cycle, a hub that most pages touch, and random links."""
    rng = random.Random(3)
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(12)]
    cycle = [(f"r{i:02}", f"r{(i + 1) % 9:02}") for i in range(9)]
    hub = [("hub", f"n{i}") if i % 3 else (f"n{i}", "hub") for i in range(60)]
    loose = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(110)]
    return [*chain, *cycle, *hub, *loose, ("r00", "c03"), ("c12", "n1"), ("x", "x"), ("y", "z")]


def reach(links, start):
    """Distance from the start to every page that it leads to."""
    out, edge = {start: 0}, [start]
    while edge:
        edge = sorted({b for a, b in links if a in edge} - out.keys())
        out |= dict.fromkeys(edge, max(out.values()) + 1)
    return out


@pytest.fixture(params=[small(), mixed(), []], ids=["small", "mixed", "empty"])
def graph(request, spark):
    links = request.param
    return links, sorted(set(itertools.chain(*links))), spark.createDataFrame(links, "src string, dst string")


def near(links):
    out = {p: set() for p in itertools.chain(*links)}
    for a, b in links:
        if a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def test_components_and_bow_tie(graph):
    links, pages, edges = graph
    to = {p: reach(links, p) for p in pages}
    groups = {p: [q for q in pages if q in to[p] and p in to[q]] for p in pages}
    got = structure.strongly_connected_components(edges).collect()
    assert sorted(map(tuple, got)) == [(p, groups[p][0], len(groups[p])) for p in pages]
    core = min(groups.values(), key=lambda g: (-len(g), g[0]), default=[])
    joined = reach([*links, *((b, a) for a, b in links)], core[0]) if core else {}

    def part(p):
        if p in core:
            return "core"
        return "in" if core[0] in to[p] else "out" if p in to[core[0]] else "tendril" if p in joined else "island"

    assert sorted(map(tuple, structure.bow_tie(edges).collect())) == [(p, part(p)) for p in pages]


def test_distances(graph, spark):
    links, pages, edges = graph
    starts = [p for p in ("hub", "r04", "c", "f") if p in pages]
    to = {p: reach(links, p) for p in starts}
    want = []
    for p in pages:
        ways = [(to[s][p], n, s) for n, s in enumerate(starts) if p in to[s]]
        want.append((p, min(ways)[0], min(ways)[2]) if ways else (p, None, None))
    table = spark.createDataFrame([(s, n) for n, s in enumerate(starts)], "id string, position long")
    assert sorted(map(tuple, structure.link_distances(edges, table).collect())) == want


def test_core_numbers(graph):
    links, pages, edges = graph
    left, core, k = near(links), {}, 0
    while left:
        low = [p for p, others in left.items() if len(others) <= k]
        for p in low:
            core[p] = k
            del left[p]
        left = {p: others - set(low) for p, others in left.items()}
        k += not low
    assert sorted(map(tuple, structure.core_numbers(edges).collect())) == sorted(core.items())


def stored_tables(monkeypatch):
    """The tables that the operators write from now on, as (name, column types, rows)."""
    written, store = [], structure.Scratch.store

    def keep(self, df, name):
        table = store(self, df, name)
        written.append((name, dict(table.dtypes), table.count()))
        return table

    monkeypatch.setattr(structure.Scratch, "store", keep)
    return written


def test_core_rounds_look_only_at_pages_in_doubt(spark, monkeypatch):
    written = stored_tables(monkeypatch)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(6)]
    got = structure.core_numbers(spark.createDataFrame(chain, "src string, dst string")).collect()
    assert {r.core for r in got} == {1} and len(got) == 7
    assert all(types["id"] == "bigint" for _, types, _ in written)
    assert [rows for name, _, rows in written if name == "doubtful"] == [2, 1, 0]


def test_a_page_is_written_once_on_its_way_along_a_chain(spark, monkeypatch):
    written = stored_tables(monkeypatch)
    links = spark.createDataFrame([(i, i + 1) for i in range(4)], "src long, dst long")
    got = structure.spread_least(links, spark.createDataFrame([(0, 7)], "id long, label long")).collect()
    assert sorted(map(tuple, got)) == [(i, 7) for i in range(5)]
    assert sum(rows for name, _, rows in written if name == "labels") == 5


def test_triangles(graph):
    links, pages, edges = graph
    by, want = near(links), []
    for p in pages:
        d, n = len(by[p]), sum(b in by[a] for a, b in itertools.combinations(sorted(by[p]), 2))
        want.append((p, d, n, pytest.approx(2 * n / (d * (d - 1))) if d > 1 else None))
    assert sorted(map(tuple, structure.clustering_coefficients(edges).collect()), key=lambda r: r[0]) == want
