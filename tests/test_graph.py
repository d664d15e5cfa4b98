import math
import os

import pytest
from pyspark.sql import functions as F

from rankworks.operators import graph as G
from rankworks.session import checkpoint_dir

F4 = [("2", "3"), ("2", "4"), ("2", "3"), ("3", "4"), ("4", "2"), ("4", "6"), ("5", "4"), ("5", "5")]
STEP_17 = {"2": 0.094735501, "3": 0.070287186, "4": 0.152235811, "5": 0.052173984, "6": 0.094735501}
STEP_16 = {"2": 0.094793379, "3": 0.070323107, "4": 0.152318825, "5": 0.052174081, "6": 0.094793379}
STEP_2 = {"2": 0.18725, "3": 0.078875, "4": 0.2255, "5": 0.078875, "6": 0.18725}


def edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string")


def ranks_of(df):
    return {r.id: round(r.rank, 9) for r in df.collect()}


def test_five_page_graph_converges_after_17_steps(spark):
    out = G.pagerank(edges(spark, F4)).collect()
    assert {r.id: round(r.rank, 9) for r in out} == STEP_17
    assert {(r.iterations, r.converged) for r in out} == {(17, True)}


def test_previous_iterate(spark):
    out = G.pagerank(edges(spark, F4), result="previous")
    assert ranks_of(out) == STEP_16


def test_fixed_steps_and_cap(spark):
    out = G.pagerank(edges(spark, F4), tol=None, max_iter=2).collect()
    assert {r.id: round(r.rank, 9) for r in out} == STEP_2
    capped = G.pagerank(edges(spark, F4), max_iter=2).collect()
    assert {(r.iterations, r.converged) for r in capped} == {(2, False)}


@pytest.mark.parametrize(
    "rows",
    [[("2", "3"), ("3", "4"), ("4", "2")], [("0", "1"), ("1", "2"), ("2", "0")], [("a", "b"), ("b", "c"), ("c", "a")]],
)
def test_cycles_settle_at_one_third(spark, rows):
    out = G.pagerank(edges(spark, rows)).collect()
    assert all(math.isclose(r.rank, 1 / 3) for r in out)
    assert {r.iterations for r in out} == {2}


def test_single_edge(spark):
    out = G.pagerank(edges(spark, [("2", "3")])).collect()
    assert {r.id: round(r.rank, 6) for r in out} == {"2": 0.075, "3": 0.13875}
    assert {r.iterations for r in out} == {3}


def test_empty_graph(spark):
    out = G.pagerank(edges(spark, []))
    assert out.count() == 0
    assert out.columns == ["id", "rank", "iterations", "converged"]


def test_tolerance_is_strict(spark):
    deltas = spark.createDataFrame([("a", 0.0001), ("b", 0.00005), ("c", None)], "id string, delta double")
    row = G.convergence_check(deltas).first()
    assert (row.n_vertices, row.n_converged, row.converged) == (3, 1, False)


def test_links_of_a_page_dealt_over_buckets_give_the_same_ranks(spark):
    plain = ranks_of(G.pagerank(edges(spark, F4)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plain == ranks_of(G.pagerank(edges(spark, F4), hub_edges=1, num_partitions=3))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_resume_from_a_saved_step(spark):
    e = edges(spark, F4)
    fifth = G.pagerank(e, tol=None, max_iter=5)
    resumed = G.pagerank(e, start=fifth.select("id", "rank"), start_step=5).collect()
    assert {r.id: round(r.rank, 9) for r in resumed} == STEP_17
    assert {r.iterations for r in resumed} == {17}


def test_only_the_result_of_a_run_stays_in_the_checkpoint_folder(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    out = G.pagerank(edges(spark, F4))
    left = set(os.listdir(folder)) - before
    assert len(left) == 1 and next(iter(left)).startswith("ranks-")
    assert out.count() == 5
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("rankworks_")]


def test_structure_operators(spark):
    e = edges(spark, F4)
    assert G.vertex_count(e).first().n_vertices == 5
    adj = {r.id: list(r.links) for r in G.adjacency_lists(e).collect()}
    assert adj == {"2": ["3", "4"], "3": ["4"], "4": ["2", "6"], "5": ["4", "5"]}
    ins = {r.id: r.in_degree for r in G.in_degrees(e).collect()}
    assert ins == {"2": 1, "3": 1, "4": 3, "5": 1, "6": 1}
    assert [r.id for r in G.dangling_pages(e).collect()] == ["6"]
    assert G.orphan_pages(e).count() == 0
    contrib = G.rank_contributions(e, G.initial_ranks(e))
    sums = {r.src: r.s for r in contrib.groupBy("src").agg(F.sum("contribution").alias("s")).collect()}
    assert all(math.isclose(v, 0.2) for v in sums.values())
    step = ranks_of(G.pagerank_step(e, G.initial_ranks(e)))
    assert step == {"2": 0.115, "3": 0.115, "4": 0.37, "5": 0.115, "6": 0.115}


def test_ranking_order_and_summary(spark):
    e = edges(spark, F4)
    ranks = G.pagerank(e)
    order = [r.id for r in G.rank_pages(ranks).orderBy("position").collect()]
    assert order == ["4", "2", "6", "3", "5"]
    top = G.rank_pages(ranks, limit=2).collect()
    assert [(r.position, r.id) for r in top] == [(1, "4"), (2, "2")]
    s = G.graph_summary(e, ranks).first()
    assert (s.edge_rows, s.n_distinct_edges, s.n_pages, s.n_self_links, s.n_no_out, s.n_no_in, s.steps) == (
        8, 7, 5, 1, 1, 0, 17,
    )
    assert s.rank_sum < 1 and s.top_page == "4"


def brute_force_pagerank(pairs, tol=1e-4, max_iter=100):
    dist = sorted(set(pairs))
    pages = sorted({p for e in dist for p in e})
    n = len(pages)
    out = {}
    for s, d in dist:
        out.setdefault(s, []).append(d)
    r = {p: 1.0 / n for p in pages}
    k = 0
    while k < max_iter:
        k += 1
        inflow = {p: 0.0 for p in pages}
        for s, ds in out.items():
            for d in ds:
                inflow[d] += r[s] / len(ds)
        new = {p: 0.15 / n + 0.85 * inflow[p] for p in pages}
        done = k >= 2 and all(abs(new[p] - r[p]) < tol for p in pages)
        r = new
        if done:
            break
    return r, k


def test_matches_brute_force_on_the_link_table(spark, data_root):
    from rankworks.plans.link_jobs import link_edges

    e = link_edges(spark, f"{data_root}/sf0.001")
    pairs = [(r.src, r.dst) for r in e.select("src", "dst").collect()]
    want, steps = brute_force_pagerank(pairs)
    got = G.pagerank(e).collect()
    assert {r.iterations for r in got} == {steps}
    assert len(got) == len(want)
    assert all(math.isclose(r.rank, want[r.id], rel_tol=1e-9) for r in got)


def test_approx_pagerank_within_its_stated_error(spark, data_root):
    from rankworks.plans.link_jobs import link_edges

    for e in (edges(spark, F4), link_edges(spark, f"{data_root}/sf0.001")):
        exact = {r.id: r.rank for r in G.pagerank(e).collect()}
        approx = {r.id: r.rank_approx for r in G.approx_pagerank(e).collect()}
        n = len(exact)
        assert approx.keys() == exact.keys()
        for page, r in exact.items():
            allowed = 0.1 * r if r >= 10 / n else 1 / n
            assert abs(approx[page] - r) <= allowed


def test_approx_pagerank_where_ranks_settle_at_once(spark):
    # With so many pages every rank changes by less than the tolerance from the start.
    n = 60_000
    tree = spark.range(2, n + 1).select(F.col("id").alias("src"), F.floor(F.col("id") / 2).alias("dst"))
    exact = G.pagerank(tree)
    assert exact.first().iterations == 2
    both = exact.join(G.approx_pagerank(tree), "id").agg(F.max(F.abs(F.col("rank") - F.col("rank_approx"))), F.count("*")).first()
    assert both[1] == n and both[0] <= 1 / n


def test_pagerank_laws_on_the_link_table(spark, data_root):
    from rankworks.plans.link_jobs import link_edges

    e = link_edges(spark, f"{data_root}/sf0.001")
    ranks = {r.id: r.rank for r in G.pagerank(e).collect()}
    n = len(ranks)
    assert all(r >= 0.15 / n - 1e-15 for r in ranks.values())
    dangling = {r.id for r in G.dangling_pages(e).collect()}
    assert sum(ranks.values()) <= 1 and (not dangling or sum(ranks.values()) < 1)
    for r in G.orphan_pages(e).collect():
        assert math.isclose(ranks[r.id], 0.15 / n, rel_tol=1e-12)


def test_pagerank_steps_hold_numbers_instead_of_titles(spark, monkeypatch):
    kinds, store = [], G.Scratch.store

    def keep(self, df, name):
        if name == "ranks":
            kinds.append(df.schema["id"].dataType.simpleString())
        return store(self, df, name)

    monkeypatch.setattr(G.Scratch, "store", keep)
    edges = spark.createDataFrame([("b", "a"), ("c", "a"), ("a", "b")], "src string, dst string")
    ranks = {r.id: r.rank for r in G.pagerank(edges, tol=None, max_iter=2).collect()}
    assert kinds == ["bigint", "bigint", "string"]
    # From 1/3 each: a, b and c hold 0.05 + 0.85 * (2/3, 1/3, 0) after one step.
    assert ranks == pytest.approx({"a": 0.05 + 0.85 * (0.05 + 0.85 / 3 + 0.05), "b": 0.05 + 0.85 * (0.05 + 0.85 * 2 / 3), "c": 0.05})
