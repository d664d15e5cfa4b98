"""Each operator against a plain version of its definition, on small texts with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from rankworks.llm import bpe, packing, quality, toxicity, vector_search
from rankworks.llm.credentials import blank_secrets, scan_secrets
from rankworks.llm.licenses import scan_licenses
from rankworks.llm.near_duplicates import near_duplicates
from rankworks.llm.pretokens import SPLIT_PATTERN, ranks_of_tiktoken
from rankworks.llm.repeats import remove_repeats
from rankworks.llm.token_counts import token_counts
from rankworks.llm.vector_search import nearest

COLUMNS = "doc_id long, text string, lang string, source string, ids string, n_tokens string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


# Texts and credentials are made up for the test.
LONG = words(1, 400)
TEXTS = [
    None, "", " ", "\n\n", "one", "It's 2²  o'clock\t<|endoftext|> ñandú 中文 😀\x00", LONG, LONG, LONG.replace(LONG.split()[200], "changed"),
    LONG[:60] + words(2, 30), words(3, 30) + LONG[500:549], words(4, 30) + LONG[500:550], "from " * 500, "a" * 70_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"owner{i % 4}", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, empty):
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of_tiktoken(bpe.read_file(file)), special_tokens={})
    rows = bpe.decode(bpe.encode(docs, file), file).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.ids == whole.encode_ordinary(TEXTS[r.doc_id] or "") and bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()
    assert bpe.encode(empty, file).count() == 0


def test_token_counts_and_packing_agree_with_the_library(docs, empty):
    file = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert {r.doc_id: r.n_tokens for r in token_counts(docs, file).collect()} == dict(enumerate(sizes))
    pieces = packing.pack(packing.document_pieces(docs, file, 64, 0), 64).collect()
    assert sum(r.length for r in pieces) == sum(sizes) + len(sizes) + sizes[4] + 1
    bins = {}
    for r in pieces:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(held)])
        assert [at for at, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack(packing.document_pieces(empty, file, 64, 0), 64).count() == 0


def test_repeats_equal_brute_force(docs, empty):
    first = {}
    for i, t in enumerate(TEXTS):
        b = (t or "").encode()
        for at in range(len(b) - 49):
            first.setdefault(b[at : at + 50], i)
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        b = (TEXTS[r.doc_id] or "").encode()
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 49):
            if first[b[at : at + 50]] < r.doc_id:
                gone[at : at + 50] = True
        assert (r.n_removed, bytes(r.kept)) == (gone.sum(), np.frombuffer(b, np.uint8)[~gone].tobytes())
    assert remove_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    grams = []
    for t in [*TEXTS, TEXTS[4]]:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    for i in range(len(TEXTS)):
        assert got[i].n_links == sum(linked(grams[i], g) for k, g in enumerate(grams) if k != i)
    assert {got[i].class_id for i in (6, 7, 8)} == {6} and got[8].copy_of == 8 and got[0].class_id == 0
    assert near_duplicates(empty).count() == 0


def test_text_measures_and_verdicts(docs, empty):
    file = vocabulary("byte_bpe_50k.json")
    got = {r.doc_id: r for r in quality.judge(quality.measure_texts(docs, file)).collect()}
    assert got[12].n_repeat_words == 500 and got[12].base_failed and not got[12].kept
    assert got[6].n_words == 400 and not got[6].base_failed and got[0].n_words == 0
    assert quality.judge(quality.measure_texts(empty, file)).count() == 0


def test_noise_does_not_become_the_norm(spark):
    # Measures are made up: ordinary texts, one noisy text copied often, a large source of noise, and a language with two texts.
    rng = random.Random(5)
    good = [("en", f"s{i % 8}", i, rng.gauss(4, 0.05)) for i in range(400)]
    copied = [("en", f"s{i % 8}", 1000, 2.0) for i in range(300)]
    noisy = [("en", "noise", 2000 + i, rng.gauss(2, 0.05)) for i in range(400)]
    rare = [("xx", "s1", 3000, 4.0), ("xx", "s2", 3001, 2.0)]
    rows = [(i, *row, 100, 0, 0.0, 0.8, "LATIN") for i, row in enumerate(good + copied + noisy + rare)]
    columns = "doc_id int, lang string, source string, text_key long, chars_per_token double, n_words int, n_repeat_words int, fallback_share double, token_entropy double, script string"
    measured = spark.createDataFrame(rows, columns).selectExpr("*", "xxhash64(source) AS source_key")
    judged = quality.judge(measured).collect()
    assert len(judged) == len(rows) and all(r.kept == (r.chars_per_token > 3) for r in judged)


def test_license_notices(spark, empty):
    texts = ["CC-BY; all rights reserved", "GNU General Public License version 3", "general license public", None, "Licensed under the Apache License, Version 2.0"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r.doc_id: sorted((x.label, x.at) for x in r.found) for r in rows}
    assert found == {0: [("cc-by", 0), ("reserved", 2)], 1: [("gpl", 1), ("gpl-3.0", 1)], 2: [], 3: [], 4: [("apache-2.0", 3)]}
    assert scan_licenses(empty).count() == 0


def test_secrets_by_ownership(spark, empty):
    # All credentials here are made up.
    live, example = "token = 'zq81Lm20Xw77pp'", "password: changeme-please"
    rows = [(1, f"é {live} end", "a"), (2, example, "a"), (3, example, "b"), (4, example, "c"), (5, None, None), (6, "deadbeef" * 2, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [(x.kind, x.start, x.end, x.live) for x in r.spans] for r in scan_secrets(docs).collect()}
    assert found[1] == [("assign", 2, 25, True)] and found[2] == [("assign", 0, 25, False)]
    assert found[5] == [] and found[6] == [("hex", 0, 16, True)]
    texts = {r.doc_id: r.text for r in blank_secrets(docs).collect()}
    assert texts[1] == "é [secret]' end" and texts[2] == example and texts[5] is None
    assert scan_secrets(empty).count() == 0


def test_an_example_all_over_one_owner_is_not_live(spark):
    # All credentials here are made up.
    rows = [(i, "secret = tutorial-value-1", "big") for i in range(60)] + [(i, "secret = in-few-places-2", "big") for i in range(60, 70)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: [x.live for x in r.spans] for r in found} == {i: [i >= 60] for i in range(70)}


def plain_spans(text):
    """The basic kinds by regular expression: ``(start, kind, end)``."""
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    return sorted((m.start(), n, m.end()) for n, (p, group, least) in enumerate(kinds.values()) for m in re.finditer(p, text or "", re.A) if len(m[group]) >= least)


def test_basic_secrets_equal_plain_search(spark):
    # Texts and credentials are random pieces, made up for the test.
    rng = random.Random(11)
    pieces = ["password", "API_KEY", "apikey", "Token", "=", ": ", ' "', "'", "AKIA", "ABCDEF0123456789", "deadbeef", "0123456789abcdef", "é", "😀", "\n", " ", "x", "k+/_.=-"]
    texts = [None, "", "deadbeef" * 5000, "secret = abcdefabcdef " * 300, *("".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, *texts[:9]])], "doc_id long, text string, source string")
    order = {"assign": 0, "access": 1, "hex": 2}
    for row in scan_secrets(docs).collect():
        text = texts[row.doc_id] if row.doc_id < len(texts) else texts[row.doc_id - len(texts)]
        assert [(x.start, order[x.kind], x.end) for x in row.spans if x.kind in order] == plain_spans(text)


def test_codes_choose_few_vectors_and_miss_none(data_root):
    rows = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet", columns=["embedding"]).column(0).to_pylist()
    vectors = np.array([v for v in rows if v and len(v) == 64 and None not in v], "f8")
    vectors = vectors[np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)]
    turn = vector_search.rotations(64)
    packed, factor, error = vector_search.one_bit_codes(vectors, turn)
    shares = []
    for q in vectors[::50]:
        scores, estimate = vectors @ q, vector_search._sign_products(packed, (q @ turn)[None].astype("f4"))[:, 0] * factor
        close = vector_search.close_ones(estimate, vector_search.CONFIDENCE * np.linalg.norm(q) * error, lambda places, s=scores: s[places], 21)
        assert np.sort(scores[close])[-21:].tolist() == np.sort(scores)[-21:].tolist()
        shares.append(len(close) / len(vectors))
    assert np.mean(shares) < 0.3


def test_nearest_vectors_of_odd_tables(spark):
    columns = "vec_id long, embedding array<double>, id string, vector string, rank string"
    none = spark.createDataFrame([], columns)
    assert nearest(none, none, 2).count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0], "", "", ""), (2, [1.0, 0.0], "", "", ""), (3, [2.0, 0.0], "", "", "")], columns)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in nearest(few, few.filter("vec_id = 1"), 2).collect()) == [(1, 1, 3), (1, 2, 2)]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 16))
    vectors[5:40] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.filter("vec_id % 20 = 0"), 16, k=5).collect()
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        assert [r.vec_id for r in sorted(got) if r.query_id == q] == np.lexsort((np.arange(300), -scores))[:5].tolist()


def test_lexicon_catches_one_typing_error():
    find = toxicity.Automaton({"idiot\n": 1.0, "scum\n": 1.0, "lowei": 1.0}).find
    assert [find(w) is not None for w in ("idiot", "1diot", "idit", "idiiot", "ideots", "scum", "scam", "loweix", "lowex")] == [True, True, True, True, False, True, False, True, False]


def test_inflected_terms_are_found_misspelled(spark):
    # Abusive texts are made up from a few words.
    forms = ["idiot", "idiots", "idiotic"]
    rows = [(words(i, 60) + (f" {forms[i // 2 % 3]}" if i % 2 else ""), i % 2) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, y int"))
    find = toxicity.Automaton(lexicon).find
    assert all(find(w) for w in ("idiot", "idiots", "idiotically", "idjot", "idots", "idiiotic")) and not find("idea")
    assert toxicity.Automaton({"pathet": 1.0}).find("pahtetic") is None and toxicity.Automaton({"pathet": 1.0}).find("pathhetically")


def test_terms_of_a_small_language_are_learned(spark):
    # Abusive texts are made up from a few words; one in a hundred is German.
    abuse = lambda i: " blödmann" if i % 100 == 0 else " moron"
    rows = [(words(i, 10) + (abuse(i) if i < 1200 else ""), int(i < 1200)) for i in range(6000)]
    assert {"moron\n", "blödmann\n"} <= toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, y int")).keys()


def test_toxicity_on_held_out_texts(spark):
    # Abusive texts are made up from a few words.
    rows = [(i, words(i + 100, 60) + (" you pathetic moron" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id < 450").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = Counter((scores[i] >= 0.5) == bool(y) for i, _, y in rows[450:])
    assert right[True] >= 145
    assert toxicity.score(docs.limit(0), model).count() == 0
