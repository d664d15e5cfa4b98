"""Link analysis: graph structure and PageRank iterated to convergence.

PageRank follows the classic update with lost rank:

    r0(v) = 1 / N
    rk(v) = (1 - d) / N + d * sum(r(k-1)(u) / out_degree(u) over distinct edges u -> v)

Rank held by pages without out-links leaks away; nothing is redistributed or
normalised.  The run stops at the first step k >= 2 where every page changed
by strictly less than the tolerance, or at ``max_iter``.

Execution plan of one step, the same at every size:

* Titles are replaced by numbers first, which every step moves in a fraction of
  the space.  Only states that ``store`` keeps for a later run hold titles.
* The weighted edges ``(src, dst, w = 1 / out_degree)`` are written once as a
  table bucketed by source and never move again.  The edges of a page with
  many links are dealt over several buckets by a salt, and its rank row is
  copied once per salt.
* The rank table is read from files, so Spark knows its size: it broadcasts
  the table while that is below ``spark.sql.autoBroadcastJoinThreshold`` and
  otherwise shuffles it, and only it, to the buckets.
* Contributions are summed per target together with the previous rank
  table, in one aggregate with map-side partial sums: a page that a third of
  all links point to costs one partial sum per task.
* Each new rank table carries the previous rank beside the new one and is
  written to the checkpoint folder, which cuts the lineage and survives lost
  executors; the convergence test is a one-row aggregate of it.  Tables that
  no later step reads are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rankworks.operators.ordering import number_rows, top_rows
from rankworks.storage import Scratch, stored

DAMPING = 0.85
TOLERANCE = 1e-4
MAX_ITER = 100
MIN_ITER = 2

# Out-links of a page that share a salt.
HUB_EDGES = 1_000_000


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)``, self-links kept."""
    return edges.select("src", "dst").distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Every page at either end of an edge: ``(id)``, in one scan of the edges."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def numbered(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> tuple[DataFrame, DataFrame]:
    """Distinct edges between page numbers, and the pages ``(id, number)``, each written once.

    Numbers follow the order of the ids, so the smallest id has the smallest number.
    Rounds that move a graph again and again move far less with numbers than with titles.
    """
    links = store(distinct_edges(edges), "named-edges")
    pages = store(number_rows(vertices(links), [F.col("id")], "number", store).select("id", "number"), "page-numbers")
    ends = links.join(pages.select(F.col("id").alias("src"), F.col("number").alias("a")), "src")
    ends = ends.join(pages.select(F.col("id").alias("dst"), F.col("number").alias("b")), "dst")
    return store(ends.select(F.col("a").alias("src"), F.col("b").alias("dst")), "numbered-edges"), pages


def vertex_count(edges: DataFrame) -> DataFrame:
    """``N``, the number of pages, as one row ``(n_vertices)``; 0 without edges."""
    return vertices(edges).agg(F.count(F.lit(1)).alias("n_vertices"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each page with out-links and its distinct targets in code-point order."""
    return (
        distinct_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.array_sort(F.collect_list("dst")).alias("links"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Distinct targets of each page that has out-links: ``(id, out_degree)``."""
    return (
        distinct_edges(edges)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Distinct sources linking to each page, 0 for none: ``(id, in_degree)``."""
    ins = (
        distinct_edges(edges)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )
    return vertices(edges).join(ins, "id", "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")
    )


def dangling_pages(edges: DataFrame) -> DataFrame:
    """Pages that are the source of no edge: ``(id)``."""
    return vertices(edges).join(
        edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti"
    )


def orphan_pages(edges: DataFrame) -> DataFrame:
    """Pages that are the target of no edge: ``(id)``."""
    return vertices(edges).join(
        edges.select(F.col("dst").alias("id")).distinct(), "id", "left_anti"
    )


def link_reciprocity(edges: DataFrame) -> DataFrame:
    """Per page with out-links: how many of its links are returned.

    ``(id, out_degree, n_reciprocal, share)``; a self-link is not counted as
    returned.  Both sides of the join are distinct edges keyed by the pair,
    so no page's links are gathered in one place.
    """
    dist = distinct_edges(edges)
    back = dist.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    marked = dist.join(back, ["src", "dst"], "left")
    return (
        marked.groupBy(F.col("src").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("out_degree"),
            F.count_if(F.col("back").isNotNull() & (F.col("src") != F.col("dst"))).alias("n_reciprocal"),
        )
        .select("id", "out_degree", "n_reciprocal", (F.col("n_reciprocal") / F.col("out_degree")).alias("share"))
    )


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Uniform start ``1 / N`` for every page: ``(id, rank)``."""
    verts = vertices(edges)
    n = verts.agg(F.count(F.lit(1)).alias("n"))
    return verts.crossJoin(F.broadcast(n)).select("id", (F.lit(1.0) / F.col("n")).alias("rank"))


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Share of rank sent along each distinct edge: ``(src, dst, contribution)``.

    Ranks and degrees meet first, page by page.  The stored shares are then
    joined to the edges once, with plain inputs on both sides, so that adaptive
    execution can split the edges of a hub.
    """
    dist = stored(distinct_edges(edges), "distinct-edges")
    degrees = dist.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    sent = degrees.join(ranks.select(F.col("id").alias("src"), "rank"), "src").select(
        "src", (F.col("rank") * (F.lit(1.0) / F.col("out_degree"))).alias("contribution")
    )
    return dist.join(stored(sent, "sent-shares"), "src").select("src", "dst", "contribution")


def rank_inflow(contributions: DataFrame) -> DataFrame:
    """Total contribution reaching each page with in-links: ``(id, inflow)``."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(
        F.sum("contribution").alias("inflow")
    )


def pagerank_step(
    edges: DataFrame, ranks: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """One update of every page of ``ranks``: ``(id, rank)``.

    Pages without in-links keep only the base share ``(1 - d) / N``.
    """
    n = ranks.agg(F.count(F.lit(1)).alias("n"))
    inflow = rank_inflow(rank_contributions(edges, ranks))
    return (
        ranks.select("id")
        .join(inflow, "id", "left")
        .crossJoin(F.broadcast(n))
        .select(
            "id",
            (
                F.lit(1.0 - damping) / F.col("n")
                + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
            ).alias("rank"),
        )
    )


def rank_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Absolute rank change per page; a page missing on one side has null delta."""
    b = before.select("id", F.col("rank").alias("rank_before"))
    a = after.select("id", F.col("rank").alias("rank_after"))
    return b.join(a, "id", "full").select(
        "id",
        "rank_before",
        "rank_after",
        F.abs(F.col("rank_after") - F.col("rank_before")).alias("delta"),
    )


def convergence_check(deltas: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """``(n_vertices, n_converged, converged)``: pages whose delta is below ``tol``.

    A null delta, or one equal to ``tol``, does not count as converged.
    """
    return deltas.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count_if(F.coalesce(F.col("delta") < F.lit(tol), F.lit(False))).alias("n_converged"),
    ).select(
        "n_vertices", "n_converged", (F.col("n_converged") == F.col("n_vertices")).alias("converged")
    )


def _last_change(state: DataFrame) -> tuple[float, float]:
    """The largest change of a page in the last step and the sum of all changes (one-row action)."""
    change = F.coalesce(F.abs(F.col("rank") - F.col("prev")), F.lit(float("inf")))
    return tuple(state.agg(F.max(change), F.sum(change)).first())


def _prepare(scratch: Scratch, edges: DataFrame, hub_edges: int, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Pages ``(id, salts)`` and bucketed edges ``(src, salt, dst, w)``, each written once."""
    dist = scratch.store(distinct_edges(edges), "edges")
    salts = F.ceil(F.col("out_degree") / F.lit(hub_edges)).cast("int").alias("salts")
    degrees = scratch.store(
        dist.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).select("src", "out_degree", salts), "degrees"
    )
    pages = scratch.store(
        vertices(dist).join(degrees.select(F.col("src").alias("id"), "salts"), "id", "left")
        .select("id", F.coalesce("salts", F.lit(1)).alias("salts")),
        "pages",
    )
    salted = dist.join(degrees, "src").select(
        "src", F.pmod(F.xxhash64("dst"), "salts").cast("int").alias("salt"), "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")
    )
    links = scratch.bucketed(salted, "weighted_edges", buckets, ["src", "salt"])
    scratch.free("edges")
    scratch.free("degrees")
    return pages, links


def _step(state: DataFrame, links: DataFrame, base: float, damping: float) -> DataFrame:
    """One update of ``(id, salts, rank, prev)``, not yet materialised."""
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    flows = links.join(state.select(F.col("id").alias("src"), "rank", salt), ["src", "salt"])
    # Contributions and the previous ranks meet in one aggregate, so a step
    # shuffles once; pages without in-links keep a zero inflow.
    shares = flows.select(F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("share"))
    previous = state.select("id", F.lit(0.0).alias("share"), "salts", F.col("rank").alias("prev"))
    return (
        previous.unionByName(shares, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("salts").alias("salts"), F.sum("share").alias("inflow"), F.max("prev").alias("prev"))
        .select("id", "salts", (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"), "prev")
    )


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float | None = TOLERANCE,
    max_iter: int = MAX_ITER,
    min_iter: int = MIN_ITER,
    start: DataFrame | None = None,
    start_step: int = 0,
    result: str = "latest",
    relative_tol: float | None = None,
    page_error: float | None = None,
    hub_edges: int = HUB_EDGES,
    num_partitions: int | None = None,
    store=None,
) -> DataFrame:
    """PageRank of every page: ``(id, rank, iterations, converged)``.

    ``tol=None`` runs exactly ``max_iter`` steps with no test.  With
    ``relative_tol`` the tolerance is ``relative_tol / N``.  ``start`` is a
    saved ``(id, rank)`` state after step ``start_step``; the run resumes
    from it and counts steps from there.  ``result="previous"`` returns the
    iterate before the final one.  With ``page_error`` the run also ends once
    no later step can change any page by more than ``page_error / N``.
    ``store(k, state)`` replaces the writing of a step's state: it must write
    it durably and return it read back, for example as a table that a stopped
    run resumes from; such states are never removed.
    """
    if result not in ("latest", "previous"):
        raise ValueError("result must be 'latest' or 'previous'")
    spark = edges.sparkSession
    scratch, names = Scratch(spark), None
    if store is None and isinstance(edges.schema["src"].dataType, StringType):
        edges, names = numbered(edges, scratch.store)
        if start is not None:
            start = start.join(names, "id").drop("id").withColumnRenamed("number", "id")
    pages, links = _prepare(scratch, edges, hub_edges, num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = pages.count()
    base = (1.0 - damping) / max(n, 1)
    first = F.lit(1.0 / max(n, 1))
    if relative_tol is not None:
        tol = relative_tol / max(n, 1)

    def settled(state: DataFrame) -> tuple[bool, bool]:
        """Whether every page changed by strictly less than ``tol``, and whether the run may end."""
        largest, total = _last_change(state)
        # All later changes add up to at most total * (d + d^2 + ...).
        near = page_error is not None and total * damping / (1.0 - damping) <= page_error / n
        return largest < tol, largest < tol or near

    k, converged = start_step, False
    if start is None:
        state = pages.select("id", "salts", first.alias("rank"), F.lit(None).cast("double").alias("prev"))
    else:
        prev = F.col("prev") if "prev" in start.columns else F.lit(None).cast("double")
        saved = pages.join(start.select("id", "rank", prev.alias("prev")), "id", "left")
        state = scratch.store(saved.select("id", "salts", F.coalesce("rank", first).alias("rank"), "prev"), "ranks")
        # A saved state that carries its previous ranks may already have settled.
        converged = n > 0 and tol is not None and k >= min_iter and settled(state)[0]
    ended = converged or n == 0
    while not ended and k < max_iter:
        k += 1
        step = _step(state, links, base, damping)
        state = store(k, step) if store else scratch.store(step, "ranks")
        scratch.free("ranks", keep=0 if store else 1)
        if tol is not None and k >= min_iter:
            converged, ended = settled(state)
    scratch.free("weighted_edges")
    if k > start_step or start is not None:
        scratch.free("pages")
    if names is not None:
        named = names.join(state.withColumnRenamed("id", "number"), "number").select("id", "rank", "prev")
        state = scratch.store(named, "ranks")
        scratch.free("ranks", keep=1)
        for used in ("named-edges", "numbered-rows", "page-numbers", "numbered-edges", "pages"):
            scratch.free(used)
    return state.select(
        "id",
        F.col("prev" if result == "previous" else "rank").alias("rank"),
        F.lit(k).cast("long").alias("iterations"),
        F.lit(converged).alias("converged"),
    )


def approx_pagerank(edges: DataFrame, damping: float = DAMPING, page_error: float = 1.0) -> DataFrame:
    """PageRank that is off by at most ``page_error / N`` on any page: ``(id, rank_approx)``.

    The error is that against ``pagerank`` with the same damping.  A step
    passes on at most the share ``damping`` of all change, so the sum of the
    last changes bounds what later steps can still do to a page.  The run ends
    once this bound is small enough, and at the latest where ``pagerank`` does.
    """
    return pagerank(edges, damping, page_error=page_error).select("id", F.col("rank").alias("rank_approx"))


def rank_equal_key(rank: str | Column = "rank") -> Column:
    """The rank rounded to 12 significant digits, so near-equal ranks tie."""
    c = F.col(rank) if isinstance(rank, str) else rank
    return F.format_string("%.11e", c).cast("double")


def page_order() -> list[Column]:
    return [rank_equal_key("rank").desc(), F.col("id").asc()]


def rank_pages(ranks: DataFrame, limit: int | None = None) -> DataFrame:
    """Pages by descending rank, then id: ``(position, id, rank)``."""
    cols = ranks.select("id", "rank")
    if limit is not None:
        return top_rows(cols, page_order(), limit)
    return number_rows(cols, page_order())


def graph_summary(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One-row profile of a link graph and its PageRank run."""
    links = distinct_edges(edges).agg(
        F.count(F.lit(1)).alias("n_distinct_edges"), F.count_if(F.col("src") == F.col("dst")).alias("n_self_links")
    )
    end = lambda page, leaves: F.struct(F.col(page).alias("id"), F.lit(leaves).alias("leaves"))
    ends = edges.select(F.inline(F.array(end("src", True), end("dst", False))))
    pages = ends.groupBy("id").agg(F.bool_or("leaves").alias("has_out"), F.bool_or(~F.col("leaves")).alias("has_in"))
    structure = pages.agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(~F.col("has_out")).alias("n_no_out"), F.count_if(~F.col("has_in")).alias("n_no_in")
    )
    run = ranks.agg(
        F.max("iterations").alias("steps"), F.sum("rank").alias("rank_sum")
    )
    top = rank_pages(ranks, limit=1).select(
        F.col("id").alias("top_page"), F.col("rank").alias("top_rank")
    )
    return (
        edges.agg(F.count(F.lit(1)).alias("edge_rows"))
        .crossJoin(links)
        .crossJoin(structure)
        .crossJoin(run)
        .join(top, how="left")
        .select(
            "edge_rows",
            "n_distinct_edges",
            "n_pages",
            "n_self_links",
            "n_no_out",
            "n_no_in",
            F.col("steps").cast("long").alias("steps"),
            "rank_sum",
            "top_page",
            "top_rank",
        )
    )

