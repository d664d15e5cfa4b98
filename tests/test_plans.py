"""Physical plans: built-in expressions only, one tokenizing pass, pruned scans."""

import os

import pytest
from pyspark.sql import functions as F

from rankworks.operators import graph as G
from rankworks.operators import text as T
from rankworks.plans import corpus_jobs as C
from rankworks.plans import link_jobs as L
from rankworks.plans import record_jobs as R
from rankworks.storage import Scratch, stored


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small(root):
    return f"{root}/sf0.001"


def test_core_plans_have_no_python_functions(spark, data_root):
    d = small(data_root)
    for df in (C.tfidf(spark, d), L.read_edges(spark, d), R.station_report(spark, d), R.tree_height_by_year(spark, d)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scores_read_the_counts_without_tokenizing_again(spark, data_root):
    text = plan(C.tfidf(spark, small(data_root)))
    assert "Generate" not in text and "regexp_extract_all" not in text


def test_station_filters_reach_the_scan(spark, data_root):
    text = plan(R.station_report(spark, small(data_root)))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,22)]" in text
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in text


def test_top_terms_limit_each_task_before_the_shuffle(spark, data_root):
    text = plan(C.top_terms_per_document(spark, small(data_root)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_link_edges_are_read_in_their_buckets(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scratch = Scratch(spark)
    try:
        pages, links = G._prepare(scratch, L.link_edges(spark, small(data_root)), 10, 4)
        state = pages.selectExpr("id", "salts", "0.5D AS rank", "CAST(NULL AS DOUBLE) AS prev")
        assert "Bucketed: true" in plan(G._step(state, links, 0.15, 0.85))
    finally:
        scratch.free("weighted_edges")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture()
def shuffled_joins(spark):
    """No broadcasts, and partitions so small that a hot key of a small test stands out."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def half_hot(spark, hot, prefix):
    """Made-up rows ``(hot, other)``: half of them share one value of the first column."""
    name = F.when(F.col("id") % 2 == 0, hot).otherwise(F.concat(F.lit(prefix), "id"))
    return spark.range(200_000).select(name.alias("hot"), F.sha2(F.col("id").cast("string"), 512).alias("other"), F.lit(1).cast("long").alias("n"))


def test_a_term_in_half_the_rows_is_split(spark, shuffled_joins):
    rows = half_hot(spark, "the", "t").withColumnsRenamed({"hot": "term", "other": "doc"})
    scored = T.tfidf_from_counts(stored(rows, "counts"), 200_000)
    scored.collect()
    assert "skew=true" in plan(scored)


def test_a_document_with_half_the_rows_is_split(spark, shuffled_joins):
    rows = half_hot(spark, "long", "d").withColumnsRenamed({"hot": "doc", "other": "term"})
    measured = T.with_document_length(stored(rows, "counts"))
    assert {r["doc_len"] for r in measured.collect()} == {1, 100_000}
    assert "skew=true" in plan(measured)


def test_a_page_with_half_the_links_is_split(spark, shuffled_joins):
    edges = stored(half_hot(spark, "hub", "p").withColumnsRenamed({"hot": "src", "other": "dst"}), "edges")
    ranks = edges.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")).distinct()
    sent = G.rank_contributions(edges, ranks)
    assert {r["contribution"] for r in sent.collect()} == {1.0, 1 / 100_000}
    assert "skew=true" in plan(sent)


def test_spread_only_touches_scans_with_too_few_partitions(spark):
    from rankworks.session import spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(0, 100, numPartitions=1)
    many = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many) is many
