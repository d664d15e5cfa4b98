"""Link-graph jobs over the ``link_lines`` table (one row per link-file line).

Each function takes the folder holding the tables and returns a DataFrame.
The SQL constants state the same results in plain SQL over the same tables;
the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.operators import components
from rankworks.operators import graph as G
from rankworks.operators.sketches import approx_distinct_count
from rankworks.plans import jobs
from rankworks.plans.tables import table
from rankworks.session import durable, scratch_path
from rankworks.sources.links import edges_from_lines
from rankworks.storage import stored


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_from_lines(table(spark, data_dir, "link_lines"))


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable link line as ``(path, line_no, src, dst)``."""
    return link_edges(spark, data_dir)


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertices(link_edges(spark, data_dir))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vertex_count(link_edges(spark, data_dir))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.distinct_edges(link_edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.adjacency_lists(link_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.out_degrees(link_edges(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.in_degrees(link_edges(spark, data_dir))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.initial_ranks(link_edges(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = link_edges(spark, data_dir)
    return G.rank_contributions(edges, G.initial_ranks(edges))


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = link_edges(spark, data_dir)
    return G.rank_inflow(G.rank_contributions(edges, G.initial_ranks(edges)))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = link_edges(spark, data_dir)
    return G.pagerank_step(edges, G.initial_ranks(edges))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank to convergence: ``(id, rank, iterations, converged)``."""
    return G.pagerank(link_edges(spark, data_dir))


def _two_step_state(edges: DataFrame) -> DataFrame:
    """Every page's rank after step 2, with its rank after step 1 as ``prev``."""
    states = {}

    def keep(step: int, state: DataFrame) -> DataFrame:
        states[step] = stored(state, "rank-steps")
        return states[step]

    G.pagerank(edges, tol=None, max_iter=2, store=keep)
    return states[2]


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank change of every page between steps 1 and 2."""
    state = _two_step_state(link_edges(spark, data_dir))
    return G.rank_delta(
        state.select("id", F.col("prev").alias("rank")), state.select("id", "rank")
    )


def convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.convergence_check(rank_delta(spark, data_dir))


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.rank_pages(pagerank(spark, data_dir))


def top_100_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.rank_pages(pagerank(spark, data_dir), limit=100)


def pagerank_previous_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The iterate one step before the one that passed the convergence test."""
    return G.pagerank(link_edges(spark, data_dir), result="previous").select(
        "id", "rank", "iterations"
    )


def pagerank_fixed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank after exactly ten steps, with no convergence test."""
    return G.pagerank(link_edges(spark, data_dir), tol=None, max_iter=10).select("id", "rank")


def pagerank_relative_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank stopping when every page changed by less than 0.01 / N."""
    return G.pagerank(link_edges(spark, data_dir), relative_tol=0.01)


def approx_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank within 10% for pages of rank at least 10 / N and 1 / N for the rest."""
    return G.approx_pagerank(link_edges(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the link graph and its PageRank run."""
    # The profile reads the edges five times: parse the link lines once.
    edges = durable(link_edges(spark, data_dir).select("src", "dst"))
    return G.graph_summary(edges, G.pagerank(edges))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without out-links with their PageRank: the rank they leak."""
    edges = link_edges(spark, data_dir)
    return G.dangling_pages(edges).join(G.pagerank(edges), "id").select("id", "rank")


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.orphan_pages(link_edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The island of the link graph that each page belongs to, and its number of pages."""
    found = stored(components.connected_components(link_edges(spark, data_dir), "src", "dst"), "page-components")
    sizes = stored(found.groupBy("component").agg(F.count(F.lit(1)).alias("n_pages")), "component-sizes")
    return found.join(sizes, "component").select(F.col("node").alias("id"), "component", "n_pages")


def link_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each page's distinct links that link back to it."""
    return G.link_reciprocity(link_edges(spark, data_dir))


def link_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the link files: edges and a quarantine table of unusable lines, both written."""
    root = scratch_path(spark, "link-validation")
    return jobs.validate_links(
        table(spark, data_dir, "link_lines"), os.path.join(root, "edges"), os.path.join(root, "quarantine")
    )


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count from a HyperLogLog sketch, beside the exact edge row count."""
    edges = link_edges(spark, data_dir)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return approx_distinct_count(ends, "id", "n_pages_approx").crossJoin(
        edges.agg(F.count(F.lit(1)).alias("edge_rows"))
    )


# ---------------------------------------------------------------------------
# The same results in SQL, over the tables as views of their own names.

EDGES_CTE = r"""
clean AS (
  SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS s
  FROM (SELECT DISTINCT path, line_no, line FROM link_lines)
),
parsed AS (
  SELECT path, line_no, line, instr(s, chr(9)) AS tab_at,
         CASE WHEN instr(s, chr(9)) > 0 THEN substr(s, 1, instr(s, chr(9)) - 1) END AS src,
         CASE WHEN instr(s, chr(9)) > 0 THEN substr(s, instr(s, chr(9)) + 1) END AS dst
  FROM clean
),
edges AS (
  SELECT path, line_no, src, dst FROM parsed WHERE tab_at > 0 AND src <> '' AND dst <> ''
),
dedges AS (SELECT DISTINCT src, dst FROM edges),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
deg AS (SELECT src, count(*)::BIGINT AS out_degree FROM dedges GROUP BY src),
nv AS (SELECT count(*)::BIGINT AS n FROM verts)
"""

READ_EDGES_SQL = "WITH " + EDGES_CTE + "SELECT path, line_no, src, dst FROM edges"
VERTICES_SQL = "WITH " + EDGES_CTE + "SELECT id FROM verts"
VERTEX_COUNT_SQL = "WITH " + EDGES_CTE + "SELECT n AS n_vertices FROM nv"
DISTINCT_EDGES_SQL = "WITH " + EDGES_CTE + "SELECT src, dst FROM dedges"
ADJACENCY_LISTS_SQL = (
    "WITH " + EDGES_CTE + "SELECT src AS id, list_sort(list(dst)) AS links FROM dedges GROUP BY src"
)
OUT_DEGREES_SQL = "WITH " + EDGES_CTE + "SELECT src AS id, out_degree FROM deg"
IN_DEGREES_SQL = (
    "WITH " + EDGES_CTE + "SELECT v.id, coalesce(i.n, 0)::BIGINT AS in_degree FROM verts v "
    "LEFT JOIN (SELECT dst, count(*) AS n FROM dedges GROUP BY dst) i ON v.id = i.dst"
)
INITIAL_RANKS_SQL = "WITH " + EDGES_CTE + "SELECT id, 1.0::DOUBLE / n AS rank FROM verts, nv"
RANK_CONTRIBUTIONS_SQL = (
    "WITH " + EDGES_CTE + "SELECT e.src, e.dst, (1.0::DOUBLE / nv.n) / d.out_degree AS contribution "
    "FROM dedges e JOIN deg d ON e.src = d.src, nv"
)
RANK_INFLOW_SQL = (
    "WITH " + EDGES_CTE + "SELECT e.dst AS id, sum((1.0::DOUBLE / nv.n) / d.out_degree) AS inflow "
    "FROM dedges e JOIN deg d ON e.src = d.src, nv GROUP BY e.dst"
)
PAGERANK_STEP_SQL = (
    "WITH " + EDGES_CTE + ", inflow AS (SELECT e.dst AS id, sum((1.0::DOUBLE / nv.n) / d.out_degree) AS x "
    "FROM dedges e JOIN deg d ON e.src = d.src, nv GROUP BY e.dst) "
    "SELECT v.id, 0.15::DOUBLE / nv.n + 0.85::DOUBLE * coalesce(i.x, 0.0) AS rank "
    "FROM verts v LEFT JOIN inflow i ON v.id = i.id, nv"
)
ORPHAN_PAGES_SQL = (
    "WITH " + EDGES_CTE + "SELECT id FROM verts WHERE id NOT IN (SELECT dst FROM edges)"
)
LINK_LINE_QUARANTINE_SQL = (
    "WITH " + EDGES_CTE + "SELECT path, line_no, line, CASE WHEN tab_at = 0 THEN 'no_tab' "
    "WHEN src = '' THEN 'empty_source' ELSE 'empty_target' END AS reason "
    "FROM parsed WHERE tab_at = 0 OR src = '' OR dst = ''"
)
LINK_RECIPROCITY_SQL = (
    "WITH " + EDGES_CTE + "SELECT e.src AS id, count(*)::BIGINT AS out_degree, "
    "count(*) FILTER (WHERE b.src IS NOT NULL AND e.src <> e.dst)::BIGINT AS n_reciprocal, "
    "count(*) FILTER (WHERE b.src IS NOT NULL AND e.src <> e.dst)::DOUBLE / count(*) AS share "
    "FROM dedges e LEFT JOIN dedges b ON e.src = b.dst AND e.dst = b.src GROUP BY e.src"
)


def pagerank_sql(steps: int, tol: str | None, select: str, edges_cte: str = EDGES_CTE) -> str:
    """PageRank unrolled over ``steps`` materialised steps, then ``select``.

    ``edges_cte`` defines ``edges``, ``dedges``, ``verts``, ``deg`` and ``nv``.
    ``states`` holds every step's ranks ``(k, id, rank, prev)``; ``run`` holds
    the chosen step ``k`` (the first step from 2 on where every page changed
    by less than ``tol``, else the last) and whether it converged.
    """
    ctes = [
        "w AS (SELECT e.src, e.dst, 1.0::DOUBLE / d.out_degree AS w FROM dedges e JOIN deg d ON e.src = d.src)",
        "r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / nv.n AS rank FROM verts, nv)",
    ]
    for k in range(1, steps + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT v.id, 0.15::DOUBLE / nv.n + 0.85::DOUBLE * coalesce(i.x, 0.0) AS rank, "
            f"p.rank AS prev FROM verts v JOIN r{k - 1} p ON v.id = p.id LEFT JOIN (SELECT w.dst AS id, "
            f"sum(q.rank * w.w) AS x FROM w JOIN r{k - 1} q ON w.src = q.id GROUP BY w.dst) i ON v.id = i.id, nv)"
        )
    ctes.append(
        "states AS (" + " UNION ALL ".join(f"SELECT {k} AS k, id, rank, prev FROM r{k}" for k in range(1, steps + 1)) + ")"
    )
    if tol is None:
        ctes.append(f"run AS (SELECT {steps} AS k, false AS converged)")
    else:
        ctes.append(
            f"checks AS (SELECT k, bool_and(abs(rank - prev) < {tol}) AS ok FROM states, nv WHERE k >= 2 GROUP BY k)"
        )
        ctes.append(
            f"run AS (SELECT coalesce(min(k) FILTER (WHERE ok), {steps}) AS k, "
            f"coalesce(min(k) FILTER (WHERE ok), 0) > 0 AS converged FROM checks)"
        )
    return "WITH " + edges_cte + ", " + ", ".join(ctes) + " " + select


FINAL_RANKS_SQL = "SELECT s.id, s.rank, s.prev, run.k::BIGINT AS iterations, run.converged FROM states s JOIN run ON s.k = run.k"
# Ranks that agree to 12 significant digits count as equal when ordering pages.
PAGE_ORDER_SQL = "ORDER BY printf('%.11e', rank)::DOUBLE DESC, id"

PAGERANK_SQL = pagerank_sql(100, "0.0001", f"SELECT id, rank, iterations, converged FROM ({FINAL_RANKS_SQL})")
PAGERANK_PREVIOUS_ITERATE_SQL = pagerank_sql(100, "0.0001", f"SELECT id, prev AS rank, iterations FROM ({FINAL_RANKS_SQL})")
PAGERANK_FIXED_STEPS_SQL = pagerank_sql(10, None, f"SELECT id, rank FROM ({FINAL_RANKS_SQL})")
RANK_DELTA_SQL = pagerank_sql(
    2, None, "SELECT id, prev AS rank_before, rank AS rank_after, abs(rank - prev) AS delta FROM states WHERE k = 2"
)
CONVERGENCE_CHECK_SQL = pagerank_sql(
    2, None,
    "SELECT count(*)::BIGINT AS n_vertices, count(*) FILTER (WHERE abs(rank - prev) < 0.0001)::BIGINT AS n_converged, "
    "count(*) = count(*) FILTER (WHERE abs(rank - prev) < 0.0001) AS converged FROM states WHERE k = 2",
)
RANK_PAGES_SQL = pagerank_sql(
    100, "0.0001",
    f"SELECT row_number() OVER ({PAGE_ORDER_SQL})::BIGINT AS position, id, rank FROM ({FINAL_RANKS_SQL})",
)
TOP_100_PAGES_SQL = pagerank_sql(
    100, "0.0001",
    f"SELECT row_number() OVER ({PAGE_ORDER_SQL})::BIGINT AS position, id, rank FROM ({FINAL_RANKS_SQL}) {PAGE_ORDER_SQL} LIMIT 100",
)
DANGLING_PAGES_SQL = pagerank_sql(
    100, "0.0001", f"SELECT f.id, f.rank FROM ({FINAL_RANKS_SQL}) f WHERE f.id NOT IN (SELECT src FROM dedges)"
)
PAGERANK_RELATIVE_TOLERANCE_SQL = pagerank_sql(
    100, "0.01 / nv.n", f"SELECT id, rank, iterations, converged FROM ({FINAL_RANKS_SQL})"
)
GRAPH_SUMMARY_SQL = pagerank_sql(
    100, "0.0001",
    f"SELECT (SELECT count(*) FROM edges)::BIGINT AS edge_rows, (SELECT count(*) FROM dedges)::BIGINT AS n_distinct_edges, "
    "(SELECT n FROM nv) AS n_pages, (SELECT count(*) FROM dedges WHERE src = dst)::BIGINT AS n_self_links, "
    "(SELECT count(*) FROM verts WHERE id NOT IN (SELECT src FROM dedges))::BIGINT AS n_no_out, "
    "(SELECT count(*) FROM verts WHERE id NOT IN (SELECT dst FROM dedges))::BIGINT AS n_no_in, "
    f"(SELECT any_value(iterations) FROM ({FINAL_RANKS_SQL})) AS steps, (SELECT sum(rank) FROM ({FINAL_RANKS_SQL})) AS rank_sum, "
    f"t.id AS top_page, t.rank AS top_rank FROM (SELECT id, rank FROM ({FINAL_RANKS_SQL}) {PAGE_ORDER_SQL} LIMIT 1) t",
)
