import pytest
from pyspark.sql import functions as F

from rankworks.operators import records as R
from rankworks.sources.records import fixed_width_fields, skip_preamble

PREAMBLE = [f"preamble {i}" if i % 3 else "" for i in range(1, 23)]


def station_line():
    return "123456".ljust(7) + "99999".ljust(6) + "NORTH RIDGE".ljust(30) + "NO".ljust(3) + " " * 28 + "+0035.2".ljust(8)


def lines_df(spark, lines, path="/f/a.txt", loaded_at="2026-01-01 00:00:00"):
    rows = [(path, i + 1, line, loaded_at) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, line string, loaded_at string").withColumn(
        "loaded_at", F.to_timestamp("loaded_at")
    )


def test_station_record_keeps_padding(spark):
    line = station_line()
    assert len(line) == 82
    rep = R.station_report(lines_df(spark, PREAMBLE + [line])).collect()
    assert len(rep) == 1
    r = rep[0]
    assert (r.record_no, r.usaf, r.name, r.country, r.height) == (1, "123456 ", "NORTH RIDGE".ljust(30), "NO ", "+0035.2 ")
    assert r.report == (
        "Station 1 : USAF = 123456  , name = NORTH RIDGE" + " " * 19 + " , country = NO  , height = +0035.2 "
    )


def test_short_station_line_gives_null_fields(spark):
    line = station_line()[:81]
    r = R.station_report(lines_df(spark, PREAMBLE + [line])).first()
    assert r.height is None and r.report is None and r.usaf == "123456 "
    q = R.station_line_quarantine(lines_df(spark, PREAMBLE + [line])).first()
    assert q.reason == "short"


def test_strict_fixed_width_raises(spark):
    recs = skip_preamble(lines_df(spark, PREAMBLE + [station_line()[:81]]), 22)
    with pytest.raises(Exception):
        fixed_width_fields(recs, strict=True).collect()


def test_station_typing_and_quarantine(spark):
    good = station_line()
    blank_height = good[:74] + " " * 8
    missing = good[:74] + "-0999.9 "
    bad_id = "12345a" + good[6:]
    with_cr = good + "\r"
    df = lines_df(spark, PREAMBLE + [good, blank_height, missing, bad_id, with_cr, ""])
    q = {r.line_no: r.reason for r in R.station_line_quarantine(df).collect()}
    assert q == {26: "bad_site_id", 28: "short"}
    typed = {r.line_no: (r.site_id, r.name, r.country, r.height_m) for r in R.station_heights(df).collect()}
    assert typed[23] == ("123456", "NORTH RIDGE", "NO", 35.2)
    assert typed[24][3] is None and typed[25][3] is None
    assert typed[27] == typed[23]


def test_current_catalogue_equals_release_by_release_upsert(spark):
    old = station_line()
    new = old[:74] + "+0040.0 "
    other = "ABCDEF" + old[6:43] + "  " + old[45:]
    df = lines_df(spark, PREAMBLE + [old, other], "/r1/c.txt", "2026-01-01 00:00:00").unionByName(
        lines_df(spark, PREAMBLE + [new], "/r2/c.txt", "2026-02-01 00:00:00")
    )
    cur = {r.site_id: (r.height_m, r.path, r.n_listings, r.country) for r in R.station_catalogue_current(df).collect()}
    assert cur == {"123456": (40.0, "/r2/c.txt", 2, "NO"), "ABCDEF": (35.2, "/r1/c.txt", 1, None)}
    per = {r.country: (r.n_sites, r.n_with_height) for r in R.stations_per_country(R.station_catalogue_current(df)).collect()}
    assert per == {"NO": (1, 1), None: (1, 1)}


TREE_HEADER = "tree_id;site_kind;site_name;district;address;taxon;year_planted;height_m;girth_cm;stage;notable;position"


def tree_lines():
    filler = [f"{i};k;n;d;a;t;1999;5.0;1;s;no;1,2" for i in range(21)]
    return [TREE_HEADER] + filler + [
        "a;b;c;d;e;f;1935;13.0;x",
        "a;b;c;d;e;f;;20.0;x",
        '"a;b";c;d;e;f;1850;9.0',
        "a;b;c;d;e;f;1900;",
        "a;b",
    ]


def test_tree_report_skips_22_lines(spark):
    rep = {r.line_no: (r.year, r.height, r.report) for r in R.tree_report(lines_df(spark, tree_lines())).collect()}
    assert rep[23] == ("1935", "13.0", "Arbre 23 : year = 1935 , height = 13.0")
    assert rep[24][:2] == ("", "20.0")
    assert rep[25][:2] == ("1850", "9.0")
    assert rep[26] == ("1900", "", "Arbre 26 : year = 1900 , height = ")
    assert rep[27] == (None, None, None)
    assert len(rep) == 5


def test_tree_records_after_header(spark):
    recs = R.tree_records(lines_df(spark, tree_lines()))
    assert recs.count() == 26


def test_tree_quarantine_and_heights(spark):
    lines = [TREE_HEADER, "1;k;n;d;a;t;2001;12,5;1", "2;k;n;d;a;t; 2001 ;7.5", "x;k;n;d;a;t;2001;1", "",
             "3;k;n;d;a;t;01;3", "4;k;n;d;a;t;2001;unknown", TREE_HEADER, "5;k;n;d;a;t;2001;"]
    df = lines_df(spark, lines)
    q = {r.line_no: r.reason for r in R.tree_line_quarantine(df).collect()}
    assert q == {4: "bad_tree_id", 5: "too_few_fields", 8: "bad_tree_id"}
    by_year = {r.year: (r.n_trees, r.avg_height_m, r.max_height_m) for r in R.tree_height_by_year(df).collect()}
    assert by_year == {2001: (2, 10.0, 12.5)}
