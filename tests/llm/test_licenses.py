"""Licence notices against a plain search for every phrase at every word."""

import random
import re

from rankworks.llm.licenses import NOTICES, Notice, scan_licenses


def plain_search(text, notices):
    """Every notice tried at every word of the text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for notice in notices:
        key, every = notice.key.split(), notice.words.split()
        for at in range(len(words)):
            if words[at : at + len(key)] == key:
                first = at - notice.key_at
                hits = sum(0 <= first + i < len(words) and words[first + i] == w for i, w in enumerate(every))
                found.append((at, notice.label, notice.basic, round(hits / len(every), 9)))
    return len(words), sorted(found)


def invented_texts():
    """Made-up texts: odd ones, whole and broken notices, and random mixtures of licence words."""
    rng = random.Random(5)
    words = sorted({w for n in NOTICES for w in n.words.split()} | {"é", "中文", "other"})
    mixed = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(100)]
    whole = [" ".join(rng.choice([n.words, n.key, n.words.upper(), rng.choice(words)]) for n in rng.sample(NOTICES, 6)) for _ in range(100)]
    return [None, "", " \n", "cc", "by cc", "CC-BY", "cc by " * 3000, "x " * 50_000 + "All Rights Reserved.", *whole, *whole[:5], *mixed]


def as_found(rows):
    return {r.doc_id: (r.n_words, [(x.at, x.label, x.basic, round(x.share, 9)) for x in r.found]) for r in rows}


def test_scan_equals_plain_search(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string, found string")
    rows = scan_licenses(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    assert as_found(rows) == {i: plain_search(t, NOTICES) for i, t in enumerate(texts)}


def test_thousands_of_notices_leave_the_plan_as_it_is(spark):
    texts = invented_texts()[8:40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = [Notice(f"house-{i}", f"under house licence number{i} of ours", f"house licence number{i}") for i in range(3000)]
    steps = lambda df: re.findall(r"^\W*(?:\(\d+\) )?([A-Z]\w+)", df._jdf.queryExecution().optimizedPlan().toString(), re.M)
    few, many = scan_licenses(docs), scan_licenses(docs, [*NOTICES, *more])
    assert steps(few) == steps(many)
    assert as_found(few.collect()) == as_found(many.collect())
    own = spark.createDataFrame([(1, "Under house licence number2999 of ours")], "doc_id long, text string")
    assert [(x.label, x.at, x.share) for x in scan_licenses(own, more).first().found] == [("house-2999", 1, 1.0)]
