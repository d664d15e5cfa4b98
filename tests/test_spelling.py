"""Spelling variants and related pages against plain comparisons of all pairs."""

import random
from itertools import combinations
from math import sqrt
from rankworks.operators.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    unlike = [i for i in range(len(a)) if a[i] != b[i]]
    return len(unlike) == 1 or (len(unlike) == 2 and unlike[1] == unlike[0] + 1 and a[unlike[0]] + a[unlike[1]] == b[unlike[1]] + b[unlike[0]])


def test_variants_equal_comparing_all_pairs(spark):
    # Made-up terms over few letters, so that many are one edit apart; some lie on both sides of the length limit.
    rng = random.Random(2)
    short = ["".join(rng.choices("abé😀", k=rng.randrange(1, 6))) for _ in range(200)]
    stem = "".join(rng.choices("abcé", k=12))
    long = [stem, stem[:11], stem[:10]]
    for _ in range(150):
        term, at = rng.choice(long), rng.randrange(9)
        long.append(rng.choice([term[:at] + term[at + 1 :], term[:at] + "x" + term[at:], term[:at] + "é" + term[at + 1 :], term[:at] + term[at : at + 2][::-1] + term[at + 2 :]]))
    terms = sorted({*short, *long, "y" * 5000, "y" * 4999, "y" * 4000 + "z" + "y" * 999, "é", "é"})
    table = spark.createDataFrame([*((t, i) for i, t in enumerate(terms)), (None, 5), ("", 5)], "term string, n long")
    place = {t: i for i, t in enumerate(terms)}
    wanted = sorted((a, b, place[a], place[b]) for a, b in combinations(terms, 2) if abs(len(a) - len(b)) < 2 and one_edit(a, b))
    for limit in (200, 8):
        assert sorted(map(tuple, spelling_variants(table, limit).collect())) == wanted
    assert spelling_variants(table.limit(0)).count() == 0


def test_variants_send_no_whole_table_to_all_tasks(spark):
    terms = spark.createDataFrame([("fish", 2), ("fisch", 1)], "term string, n long")
    assert "Broadcast" not in spelling_variants(terms)._jdf.queryExecution().toString()
