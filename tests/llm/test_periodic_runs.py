"""Periodic runs of words against a plain search of every period."""

import random

import pytest

from rankworks.llm.jobs import text_runs
from rankworks.llm.periodic_runs import collapse_runs


def runs_of(words, least=6, repeats=4):
    """Every run as (start, period, length), found by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, repeats * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def texts():
    rng = random.Random(1)
    out = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a b " * 4, "x " * 3000, "a b a b a b a b c c c c c c b", "é é " * 8]
    for _ in range(150):
        size, kinds = rng.choice([7, 60, 700]), rng.choice([1, 2, 3, 50])
        words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
        if rng.random() < 0.6:
            start = rng.randrange(size)
            period = rng.randint(1, max(1, (size - start) // 3))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        out.append(rng.choice([" ", "\t", " \n"]).join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "b b b b b b b", "", "")], "doc_id long, text string, runs string, n_words string").repartition(3)


def test_runs_and_collapsed_texts_equal_brute_force(docs):
    given = dict(enumerate(texts())) | {None: "b b b b b b b"}
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(given) + 1
    for r in rows:
        words = (given[r.doc_id] or "").split(None) if " " not in (given[r.doc_id] or "") else given[r.doc_id].split(" ")[:-1]
        want = runs_of(words)
        assert r.n_words == len(words) and [(x.start, x.period, x.length) for x in r.runs] == want
        dropped = {i for start, period, length in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_the_longest_run_is_reported(docs):
    got = {r.doc_id: r for r in text_runs(docs).collect()}
    assert got[0].n_runs == 0 and got[0].start is None and got[0].exponent_milli is None
    assert (got[8].n_runs, got[8].start, got[8].length, got[8].period, got[8].exponent_milli) == (2, 0, 8, 2, 4000)
    assert text_runs(docs.limit(0)).count() == 0
