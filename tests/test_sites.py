"""Catalogue releases and nearest places against plain computations."""

import math
import random

from rankworks.operators.places import nearest_places
from rankworks.operators.releases import release_changes, site_history


def record(site, name="HILL", country="FR", height="+0035.2"):
    line = [" "] * 99
    for at, value in ((0, site), (7, "99999"), (13, name), (43, country), (54, "+048.717"), (63, "+0002.384"), (74, height), (82, "20200101 20260101")):
        line[at : at + len(value)] = value
    return "".join(line)


def releases(spark):
    # Release 3 has no valid record; site BBBBBB stays away once and comes back unchanged.
    listed = {
        "r1": [record("AAAAAA"), record("BBBBBB")],
        "r2": [record("AAAAAA", height="-0999.9"), record("AAAAAA", height="       ")],
        "r3": ["cut short"],
        "r4": [record("AAAAAA", height="-0999.9"), record("BBBBBB") + "\r", record("CCCCCC", name="OLD"), record("CCCCCC", name="NEW")],
        "r5": [record("AAAAAA", height="-0999.9"), record("BBBBBB"), record("CCCCCC", name="NEW", country="  ")],
    }
    rows = [(f"/all/{r}/list.txt", 23 + i, line, 0) for r, lines in listed.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows + rows[:2], "path string, line_no long, line string, loaded_at int")


def test_changes_between_releases(spark):
    got = sorted((r.release[-2:], r.site_id[0], r.change) for r in release_changes(releases(spark)).collect())
    assert got == [
        ("r1", "A", "added"), ("r1", "B", "added"), ("r2", "A", "changed"), ("r2", "B", "removed"), ("r3", "A", "removed"),
        ("r4", "A", "added"), ("r4", "B", "added"), ("r4", "C", "added"), ("r5", "C", "changed"),
    ]


def test_periods_of_a_site(spark):
    got = sorted((r.site_id[0], r.first_release[-2:], r.last_release[-2:], r.n_releases, r.name, r.country, r.height_m) for r in site_history(releases(spark)).collect())
    assert got == [
        ("A", "r1", "r1", 1, "HILL", "FR", 35.2), ("A", "r2", "r2", 1, "HILL", "FR", None), ("A", "r4", "r5", 2, "HILL", "FR", None),
        ("B", "r1", "r1", 1, "HILL", "FR", 35.2), ("B", "r4", "r5", 2, "HILL", "FR", 35.2), ("C", "r4", "r4", 1, "NEW", "FR", 35.2), ("C", "r5", "r5", 1, "NEW", None, 35.2),
    ]


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_places_around_the_globe(spark):
    rng = random.Random(6)
    anywhere = lambda n: [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    # A dense group, the date line, both poles and two places that share a position.
    sites = [*anywhere(40), *((50 + i / 100, 8.0) for i in range(60)), (10.0, -179.9), (90.0, 0.0), (-89.0, 120.0), (-40.0, 20.0), (-40.0, 20.0)]
    trees = [*anywhere(150), (10.0, 179.95), (89.5, 175.0), (-90.0, 0.0), (-40.0, 20.0), (50.105, 8.0)]
    places = spark.createDataFrame([(f"s{i:03}", *at, None if i % 2 else float(i)) for i, at in enumerate(sites)], "name string, latitude double, longitude double, height double")
    points = spark.createDataFrame(trees + trees[:3], "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r for r in nearest_places(points, places, "name").collect()}
    assert got.keys() == set(trees)
    for at, r in got.items():
        km, best = min((round(kilometres(at, s), 6), i) for i, s in enumerate(sites))
        assert r.name == f"s{best:03}" and abs(r.distance_km - km) < 1e-5 and r.height == (None if best % 2 else float(best))
    assert nearest_places(points, places.limit(0), "name").count() == 0 and nearest_places(points.limit(0), places, "name").count() == 0
