import os

import pytest
from pyspark.sql import functions as F
from rankworks.operators import text as T
from rankworks.sources.corpus import read_corpus_files
from rankworks.sources.links import read_edge_files


def write_file(path, lines, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + newline for line in lines))


def test_corpus_files_keep_base_names(spark, scratch):
    names = ["a b.txt", "a+b.txt", "a,b.txt", "x%20y.txt"]
    for name in names:
        write_file(os.path.join(scratch, "shelf-1", name), ["fish boat"])
    write_file(os.path.join(scratch, "shelf-2", "a b.txt"), ["red"])
    corpus = read_corpus_files(spark, scratch)
    assert {r.doc for r in corpus.select("doc").distinct().collect()} == set(names)
    paths = {r.path for r in corpus.filter(F.col("doc") == "a b.txt").collect()}
    assert paths == {"/shelf-1/a b.txt", "/shelf-2/a b.txt"}


def test_edge_files_drop_unusable_lines(spark, scratch):
    write_file(os.path.join(scratch, "links.tsv"), ["a\tb", "", "no tab", "\tx", "y\t", "c\td\te", "#c", "e\tf\r"])
    e = {(r.src, r.dst) for r in read_edge_files(spark, scratch).collect()}
    assert e == {("a", "b"), ("c", "d\te"), ("e", "f")}
    with pytest.raises(Exception):
        read_edge_files(spark, scratch, strict=True).collect()


def test_comment_lines_are_skipped_when_asked(spark, scratch):
    write_file(os.path.join(scratch, "links.tsv"), ["#a\tb", "c\td"])
    assert read_edge_files(spark, scratch).count() == 2
    assert [(r.src, r.dst) for r in read_edge_files(spark, scratch, comment="#").collect()] == [("c", "d")]


def test_record_files_by_layout_and_position(spark, scratch):
    from rankworks.sources.records import read_delimited, read_fixed_width

    preamble = [f"note {i}" for i in range(22)]
    line = "ABC123 99999 " + "NAME".ljust(30) + "NO " + " " * 28 + "+0012.5 "
    write_file(os.path.join(scratch, "st", "c1.txt"), preamble + [line, line[:50]], newline="\r\n")
    recs = {r.record_no: r for r in read_fixed_width(spark, os.path.join(scratch, "st")).collect()}
    assert recs[1].usaf == "ABC123 " and recs[1].height == "+0012.5 "
    assert recs[2].height is None and recs[2].name == "NAME".ljust(30)
    typed = read_fixed_width(
        spark, os.path.join(scratch, "st"), layout=[("site", 0, 6), ("alt", 74, 81, "double")], trim=True
    ).collect()
    assert [(r.site, r.alt) for r in typed if r.alt is not None] == [("ABC123", 12.5)]
    write_file(os.path.join(scratch, "tr", "t.csv"), ["h;h", "1;a;b;c;d;e;1999;4.5", "2;x"])
    rows = {r.record_no: (r.tree_id, r.year, r.height) for r in read_delimited(spark, os.path.join(scratch, "tr")).collect()}
    assert rows == {1: ("1", "1999", "4.5"), 2: ("2", None, None)}


def test_numbering_is_dense_across_many_partitions(spark):
    from rankworks.operators.ordering import number_rows

    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = number_rows(df.repartition(9), [F.col("v").desc()]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    assert all(r.position == 5000 - r.v for r in rows)
