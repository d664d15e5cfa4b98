import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankworks.operators import text as T
from rankworks.operators.sketches import frequent_items


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc string, text string")


def terms_of(spark, text):
    return [r.term for r in T.tokenize(docs(spark, [("d", text)])).orderBy("pos").collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Don't re-use A_B, 10,000 times!", "don t re use a b 10 000 times"),
        ("a|b {c} ~d^ e\\f `g`", "a|b {c} ~d^ e\\f `g`"),
        ("Été ÜBER a@b.org", "été über a b org"),
        ("--- ... !!!", ""),
    ],
)
def test_tokenizer_delimiters(spark, text, expected):
    want = expected.split(" ") if expected else []
    assert terms_of(spark, text) == want


def test_no_break_space_and_dash_are_token_characters(spark):
    assert terms_of(spark, "x\u00a0y x\u2014y") == ["x\u00a0y", "x\u2014y"]


def test_tokens_lower_case_one_by_one(spark):
    # A capital sigma ending a token becomes a final sigma even when a
    # delimiter and a letter follow it in the line; dotted I keeps its dot.
    assert terms_of(spark, "ΟΔΟΣ.ΑΒ İx ΣΑΣ") == ["οδος", "αβ", "i̇x", "σας"]


def test_null_and_empty_text_give_no_tokens(spark):
    rows = T.tokenize(docs(spark, [("a", None), ("b", ""), ("c", "  ")])).count()
    assert rows == 0


def test_positions_count_tokens_in_line(spark):
    out = T.tokenize(docs(spark, [("d", "--a b,,c")])).select("pos", "term").collect()
    assert [(r.pos, r.term) for r in out] == [(1, "a"), (2, "b"), (3, "c")]


def scored(df):
    return {(r.term, r.doc): round(r.tfidf, 9) for r in df.collect()}


def test_two_documents(spark):
    s = T.tfidf(docs(spark, [("d1", "Red fish, red boat."), ("d2", "Blue fish!")]))
    assert scored(s) == {
        ("blue", "d2"): 0.34657359,
        ("red", "d1"): 0.34657359,
        ("boat", "d1"): 0.173286795,
        ("fish", "d1"): 0.0,
        ("fish", "d2"): 0.0,
    }
    ranked = T.rank_terms(s).orderBy("position").collect()
    assert [(r.position, r.term, r.doc) for r in ranked] == [
        (1, "blue", "d2"), (2, "red", "d1"), (3, "boat", "d1"), (4, "fish", "d1"), (5, "fish", "d2"),
    ]


def test_token_free_documents_count_in_n(spark):
    s = T.tfidf(
        docs(spark, [("d1", "Red fish, red boat."), ("d2", "Blue fish!"), ("d3", "fish boat"), ("d4", "--- !!!")])
    )
    assert scored(s) == {
        ("blue", "d2"): 0.693147181,
        ("red", "d1"): 0.693147181,
        ("boat", "d3"): 0.34657359,
        ("boat", "d1"): 0.173286795,
        ("fish", "d2"): 0.143841036,
        ("fish", "d3"): 0.143841036,
        ("fish", "d1"): 0.071920518,
    }


def test_spot_values_of_a_two_document_run(spark):
    counts = spark.createDataFrame(
        [("buck", "call", 360), ("x", "call", 32293 - 360), ("000", "defoe", 5),
         ("x", "defoe", 121994 - 5 - 185), ("friday", "defoe", 185)],
        "term string, doc string, n long",
    )
    got = {(r.term, r.doc): r.tfidf for r in T.tfidf_from_counts(counts, 2).collect()}
    assert got[("buck", "call")] == 0.007727154027237492
    assert got[("000", "defoe")] == 2.840906850172735e-05
    assert got[("friday", "defoe")] == 0.001051135534563912
    assert got[("x", "call")] == 0.0


def test_term_frequency_sums_to_one(spark):
    d = docs(spark, [("a", "x y y z"), ("b", "y"), ("c", "q q q")])
    tf = T.term_frequency(T.with_document_length(T.term_counts(T.tokenize(d))))
    sums = {r.doc: r.s for r in tf.groupBy("doc").agg(F.sum("tf").alias("s")).collect()}
    assert all(math.isclose(v, 1.0) for v in sums.values())


def test_splitting_a_document_over_rows_changes_nothing(spark):
    one = T.tfidf(docs(spark, [("a", "x y z y"), ("b", "y q")]))
    many = T.tfidf(docs(spark, [("a", "x y"), ("a", "z y"), ("b", "y"), ("b", "q")]))
    assert scored(one) == scored(many)


def test_per_group_scoring_keeps_a_null_group(spark):
    d = spark.createDataFrame(
        [(1, "x y", "en"), (2, "y", "en"), (3, "x", None), (4, "y y", None), (5, "z", "fr")],
        "doc long, text string, lang string",
    )
    got = {(r.lang, r.term, r.doc): round(r.tfidf, 9) for r in T.tfidf(d, by=["lang"]).collect()}
    assert got[("en", "x", 1)] == round(0.5 * math.log(2), 9)
    assert got[(None, "x", 3)] == round(math.log(2), 9)
    assert got[("fr", "z", 5)] == 0.0
    assert len(got) == 6


def test_top_terms_per_document(spark):
    d = docs(spark, [("a", " ".join(f"t{i}" for i in range(15))), ("b", "t1 zz"), ("c", "--")])
    top = T.top_terms_per_document(T.tfidf(d), 10).collect()
    ranks = {}
    for r in top:
        ranks.setdefault(r.doc, []).append(r.rank)
    assert sorted(ranks["a"]) == list(range(1, 11))
    assert sorted(ranks["b"]) == [1, 2]
    assert "c" not in ranks


def test_postings_and_lengths(spark):
    d = spark.createDataFrame(
        [("b", "/s1/b", 1, "x y"), ("a", "/s1/a", 1, "x"), ("a", "/s2/a", 1, "x z"), ("e", "/s1/e", 1, "--")],
        "doc string, path string, line_no long, text string",
    )
    counts = T.term_counts(T.tokenize(d))
    post = {r.term: (r.df, list(r.docs)) for r in T.term_postings(counts).collect()}
    assert post["x"] == (2, ["a", "b"])
    lens = {r.doc: (r.n_files, r.n_lines, r.doc_len, r.n_terms) for r in T.document_lengths(d, counts).collect()}
    assert lens == {"a": (2, 2, 3, 2), "b": (1, 1, 2, 2), "e": (1, 1, 0, 0)}
    merged = T.merged_documents(d).collect()
    assert [(r.doc, r.n_paths, list(r.paths)) for r in merged] == [("a", 2, ["/s1/a", "/s2/a"])]


def brute_force_similar(scores, k):
    vec = {}
    for r in scores:
        if r.tfidf != 0:
            vec.setdefault(r.doc, {})[r.term] = r.tfidf
    out = {}
    for a, va in vec.items():
        na = math.sqrt(sum(x * x for x in va.values()))
        sims = []
        for b, vb in vec.items():
            if a == b:
                continue
            dot = sum(x * vb.get(t, 0.0) for t, x in va.items())
            s = dot / (na * math.sqrt(sum(x * x for x in vb.values())))
            if round(s, 9) > 0:
                sims.append((-round(s, 9), b))
        out[a] = [b for _, b in sorted(sims)[:k]]
    return {a: v for a, v in out.items() if v}


def test_frequent_items_bounds(spark):
    # Made-up token stream: a few heavy terms over a long tail.
    rows = [("heavy",)] * 500 + [("mid",)] * 60 + [(f"t{i}",) for i in range(4000)] + [("edge",)] * 3
    items = spark.createDataFrame(rows, "term string").repartition(4)
    total = len(rows)
    got = {r.term: r.est_count for r in frequent_items(items, "term", 0.0075, 0.0005).collect()}
    assert "heavy" in got and "mid" in got
    assert all(n >= 0.005 * total for n in [500, 60])
    assert "t1" not in got and "edge" not in got
    assert abs(got["heavy"] - 500) <= 0.001 * total


def test_other_delimiters(spark):
    d = docs(spark, [("d", "a-b c|d ^e")])
    assert [r.term for r in T.tokenize(d, delimiters=" |").orderBy("pos").collect()] == ["a-b", "c", "d", "^e"]
    assert [r.term for r in T.tokenize(d, delimiters=" ^-").orderBy("pos").collect()] == ["a", "b", "c|d", "e"]


def test_documents_table_figures(spark, data_root):
    from rankworks.plans import corpus_jobs as C

    d = f"{data_root}/sf0.01"
    top = C.top_100_terms_documents(spark, d).filter("position = 1").first()
    assert (top.term, top.doc, top.tfidf) == ("osrañ", 909, 5.521460918)
    scores = C.tfidf_documents(spark, d)
    assert scores.count() == 250004
    assert scores.select("term").distinct().count() == 68845


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    from rankworks.plans import corpus_jobs as C

    d = f"{data_root}/sf0.001"
    base = {(r.term, r.doc): round(r.tfidf, 12) for r in C.tfidf(spark, d).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {(r.term, r.doc): round(r.tfidf, 12) for r in C.tfidf(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_sketch_queries_meet_their_error_bounds(spark, data_root):
    from rankworks.plans import corpus_jobs as C
    from rankworks.plans import link_jobs as L

    d = f"{data_root}/sf0.001"
    vocab = C.approx_vocabulary_size(spark, d).first()
    summary = C.corpus_summary(spark, d).first()
    assert abs(vocab.n_terms_approx / summary.n_terms - 1) <= 0.02 and vocab.n_tokens == summary.n_tokens
    pages = L.approx_distinct_pages(spark, d).first()
    assert abs(pages.n_pages_approx / L.vertex_count(spark, d).first().n_vertices - 1) <= 0.02
    totals = {r.term: r.n for r in C.vocabulary(spark, d).collect()}
    t = sum(totals.values())
    got = {r.term: r.est_count for r in C.approx_frequent_terms(spark, d).collect()}
    assert {term for term, c in totals.items() if c >= 0.001 * t} <= set(got)
    assert all(totals[term] >= 0.0005 * t and abs(n - totals[term]) <= 0.0001 * t for term, n in got.items())
