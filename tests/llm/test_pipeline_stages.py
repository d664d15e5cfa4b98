"""Pipeline stages keep clean documents whole and act on the rest."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def without_strings_of(earlier, text, size=50):
    """``text`` without every letter that lies in a string of 50 letters found in ``earlier``."""
    cut = {i + k for i in range(len(text) - size + 1) if text[i : i + size] in earlier for k in range(size)}
    return "".join(c for i, c in enumerate(text) if i not in cut)


def test_stages_between_toxicity_and_packing(spark):
    shared = prose(1, 60)
    secret = "password = hunter2hunter2xyz"  # made up for the test
    texts = {
        1: prose(2, 120),
        2: prose(2, 120) + " end",  # a near copy of the first
        3: prose(3, 80) + " " + shared + " " + prose(4, 80),
        4: prose(5, 80) + " " + shared + " " + prose(6, 80),
        5: prose(7, 40) + " " + secret + " " + prose(8, 40),
        6: "",
        7: None,
        8: prose(3, 80)[:30],
    }
    rows = [(n, t, f"s{n}", len(t) if t is not None else None) for n, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)

    one = P.keep_one_of_near_duplicates(spark, docs, "")
    assert one.columns == docs.columns
    assert {r.doc_id: r.text for r in one.collect()} == {n: t for n, t in texts.items() if n != 2}

    cut = P.cut_repeated_passages(spark, docs.filter("doc_id != 2"), "")
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert all((left[n] or "") == (texts[n] or "") for n in (1, 3, 5, 6, 7, 8))
    assert left[4] == without_strings_of(texts[3], texts[4]) and shared not in left[4]

    blank = P.blank_live_secrets(spark, docs, "")
    assert blank.columns == docs.columns and blank.filter(F.length("text") != F.col("n_chars")).isEmpty()
    safe = {r.doc_id: r.text for r in blank.collect()}
    assert {n: t for n, t in safe.items() if n != 5} == {n: t for n, t in texts.items() if n != 5}
    assert "hunter2" not in safe[5] and safe[5].startswith(prose(7, 40)) and safe[5].endswith(prose(8, 40))
