"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: whole words, or the common start
of inflected words, that toxic texts use far more often than others.  A trie
of its entries is run together with a Levenshtein automaton, so that a word
one typing error away from a term is found in one pass over its letters.
Each hit is read in its context: between quotation marks it is likely to be
reported speech, and counts apart from open abuse.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.llm.arrays import Texts, blocks, mix, run_hashes, runs, text_column, words
from rankworks.llm.pretokens import LETTER, NUMBER, character_classes

TRAINING_TEXTS = 4_000
"""Toxic texts that a model is fitted on, at most about this many."""

CLEAN_TEXTS = 4 * TRAINING_TEXTS
"""The same for other texts; more of them tell rare terms from chance."""

FEWEST_TEXTS = 4
"""Distinct toxic texts that must hold a term, however many there are."""

LEXICON_ENTRIES = 1_000
SHORTEST_STEM, LONGEST_STEM = 4, 8
SHORTEST_FUZZY = 5
"""Terms with fewer letters have too many ordinary words one letter away."""

SHORTEST_FUZZY_STEM = 6
"""Stems need more letters than whole words, as any ending may follow them."""

CONTEXT = 60
"""Characters on each side of a hit in which quotation marks are sought."""

OPENING, CLOSING = "\"“„«‘‚‹", "\"”“»’‘›"
END = "\n"


class Automaton:
    """Words within one edit of an entry of the lexicon.

    A state is the set of places in the trie that the letters read so far can
    have reached, each with the edits used.  States and their transitions are
    made when a word first needs them, and kept.
    """

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.entry: dict[int, str] = {}
        self.deep_enough: set[int] = set()
        for term in lexicon:
            at = 0
            for letter in term:
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                at = self.children[at][letter]
            self.entry[at] = term
        self.loose = {t for t in lexicon if len(t) > (SHORTEST_FUZZY if t.endswith(END) else SHORTEST_FUZZY_STEM - 1)}
        self.fuzzy = self._fuzzy()
        self.states = [frozenset({(0, 0)})]
        self.number = {self.states[0]: 0}
        self.steps: dict[tuple[int, str], int] = {}

    def _fuzzy(self) -> set[int]:
        """Places on the way to words and stems that are long enough for misspellings."""
        on_way = set()
        for term in self.loose:
            at = 0
            on_way.add(at)
            for letter in term:
                at = self.children[at][letter]
                on_way.add(at)
        return on_way

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for at, edits in self.states[state]:
            following = self.children[at]
            if letter in following:
                reached.add((following[letter], edits))
            if not edits and at in self.fuzzy and letter != END:
                reached.add((at, 1))  # a letter too many
                for after in following.values():
                    if after in self.fuzzy:
                        reached.add((after, 1))  # another letter
            if not edits and at in self.fuzzy:
                for skipped, after in following.items():
                    if skipped != END and after in self.fuzzy and letter in self.children[after]:
                        reached.add((self.children[after][letter], 1))  # a letter left out
        new = frozenset(reached)
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
        self.steps[state, letter] = self.number[new]
        return self.number[new]

    def find(self, word: str) -> tuple[str, int] | None:
        """The entry that the word matches and the edits this takes; fewest edits, then longest entry."""
        state, steps, best = 0, self.steps, None
        for letter in word + END:
            state = steps.get((state, letter)) if (state, letter) in steps else self._step(state, letter)
            if not self.states[state]:
                break
            for at, edits in self.states[state]:
                if at in self.entry and (edits == 0 or self.entry[at] in self.loose) and (letter == END or not self.entry[at].endswith(END)):
                    found = (edits, -len(self.entry[at]), self.entry[at])
                    best = min(best, found) if best else found
        return (best[2], best[0]) if best else None


@dataclass
class Model:
    """A lexicon with the weight of each entry, and the weights of the features of a text."""

    lexicon: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))


FEATURES = 5


class Reader:
    """Finds the lexicon's terms in blocks of texts; one per task, since it remembers words."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon, self.automaton = lexicon, Automaton(lexicon)

    def features(self, texts: Texts) -> np.ndarray:
        """For each text: constant, strength and density of open hits, misspelled and quoted ones."""
        kinds = character_classes()[texts.codes]
        starts, ends = runs((kinds == LETTER) | (kinds == NUMBER), texts.bounds)
        n = len(texts.bounds) - 1
        n_words = np.maximum(np.diff(np.searchsorted(starts, texts.bounds)), 1)
        sums = np.zeros((n, 3))
        if len(starts) and self.lexicon:
            _, at, of = np.unique(run_hashes(texts.codes, starts, ends), return_index=True, return_inverse=True)
            find, string = self.automaton.find, texts.string
            found = [find(string[a:b].lower()) for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            hits = np.flatnonzero(np.array([f is not None for f in found])[of])
            owners = np.searchsorted(texts.bounds, starts[hits], side="right") - 1
            for hit, owner in zip(hits.tolist(), owners.tolist(), strict=True):
                term, edits = found[of[hit]]
                column = 2 if self._quoted(texts, owner, int(starts[hit]), int(ends[hit])) else min(edits, 1)
                sums[owner, column] += self.lexicon[term]
        density = 100 * sums / n_words[:, None]
        return np.column_stack([np.ones(n), np.log1p(sums[:, 0]), np.log1p(density[:, 0]), np.log1p(density[:, 1]), np.log1p(density[:, 2])])

    @staticmethod
    def _quoted(texts: Texts, owner: int, start: int, end: int) -> bool:
        """Whether the nearest mark before opens a quotation and one after closes it, on the same line."""
        before = texts.string[max(start - CONTEXT, int(texts.bounds[owner])) : start].rpartition("\n")[2]
        after = texts.string[end : min(end + CONTEXT, int(texts.bounds[owner + 1]))].partition("\n")[0]
        opened = max(before.rfind(c) for c in OPENING)
        if opened < 0 or not any(c in after for c in CLOSING):
            return False
        # A mark right after a letter or followed by a space closes an earlier quotation.
        return opened + 1 >= len(before) or not before[opened + 1].isspace()


def training_texts(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """A bounded sample of labelled texts, chosen by the hash of their ids: ``(text, y)``."""
    known = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y")).filter(F.col("y").isin(0, 1))
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    share = F.when(F.col("y") == 1, TRAINING_TEXTS / max(counts.get(1, 1), 1)).otherwise(CLEAN_TEXTS / max(counts.get(0, 1), 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about TRAINING_TEXTS and CLEAN_TEXTS ids and labels, whatever the corpus holds.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("y").cast("int").alias("y"))
    return texts.mapInArrow(_sketch, "text string, y int, sketch long").dropDuplicates(["sketch", "y"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of three words in a row, which near copies of a text mostly share."""
    for block in blocks(batches):
        texts = Texts.of(text_column(block))
        starts, ends = words(texts)
        hashes = run_hashes(texts.codes, starts, ends)
        three = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:]))) if len(hashes) > 2 else hashes
        cut = np.minimum(np.searchsorted(starts, texts.bounds), len(three)).tolist()
        least = [int(three[a:b].min() >> np.uint64(1)) if b > a else -1 for a, b in zip(cut, cut[1:], strict=False)]
        yield pa.record_batch([block.column("text"), block.column("y"), pa.array(least, pa.int64())], names=["text", "y", "sketch"])


def _usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words and their starts are used, and in how many toxic texts, by label."""
    used: tuple[Counter, Counter] = Counter(), Counter()
    texts_with: Counter = Counter()
    for block in blocks(batches):
        texts = Texts.of(text_column(block))
        kinds = character_classes()[texts.codes]
        starts, ends = runs(kinds == LETTER, texts.bounds)
        cut = np.searchsorted(starts, texts.bounds).tolist()
        starts, ends = starts.tolist(), ends.tolist()
        for n, y in enumerate(block.column("y").to_pylist()):
            used_words = Counter(texts.string[starts[i] : ends[i]].lower() for i in range(cut[n], cut[n + 1]))
            entries: Counter = Counter()
            for word, times in used_words.items():
                if len(word) >= SHORTEST_STEM:
                    entries[word + END] += times
                    for size in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                        entries[word[:size]] += times
            used[y].update(entries)
            used[y][""] += sum(used_words.values())
            if y:
                texts_with.update(entries.keys())
                texts_with[""] += 1
    names = list(used[0].keys() | used[1].keys())
    yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in (*used, texts_with))], names=["entry", "clean", "toxic", "texts"])


def learn_lexicon(sample: DataFrame, ratio: float = 15.0) -> dict[str, float]:
    """Entries that toxic texts use at least ``ratio`` times as often as others, with log ratios as weights.

    A start of words stands for all words that begin with it, unless nearly
    all its uses are one word; then that word is the entry.  The start is as
    long as its words allow, and the frequent ones of these are entries too,
    so that misspellings are found in short and inflected terms alike.
    """
    counts = sample.mapInArrow(_usage, "entry string, clean long, toxic long, texts long").groupBy("entry").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts")))
    total = counts.filter("entry = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return {}
    # A cautious estimate: uses in few toxic texts prove little, however often each repeats the term.
    surely = F.greatest(F.col("toxic") * (1 - 1.6 / F.sqrt("texts")), F.lit(0.1))
    rate = (surely / total["toxic"]) / ((F.col("clean") + 1) / total["clean"])
    kept = counts.filter((F.col("entry") != "") & (F.col("texts") >= FEWEST_TEXTS)).withColumn("rate", rate).filter(F.col("rate") >= ratio)
    rows = {r["entry"]: r for r in kept.orderBy(F.desc("texts"), "entry").limit(LEXICON_ENTRIES * 8).collect()}
    lexicon: dict[str, float] = {}
    whole = {e: r for e, r in rows.items() if e.endswith(END)}
    # Starts that a longer one replaces without losing a use.
    replaced = {e[:-1] for e, r in rows.items() if e not in whole and e[:-1] in rows and r["toxic"] == rows[e[:-1]]["toxic"]}
    for entry in sorted(rows, key=lambda e: (len(e.rstrip(END)), e)):
        stem = next((entry[:size] for size in range(SHORTEST_STEM, len(entry)) if entry[:size] in lexicon), None)
        if stem or entry in replaced:
            if stem and entry in whole:
                lexicon[entry] = lexicon[stem]
            continue
        if entry in whole or not any(w.startswith(entry) and r["toxic"] >= 0.9 * rows[entry]["toxic"] for w, r in whole.items()):
            lexicon[entry] = math.log(rows[entry]["rate"])
    return dict(sorted(lexicon.items(), key=lambda x: -rows[x[0]]["texts"])[:LEXICON_ENTRIES])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Learn the lexicon and the weights of a text's features from labelled texts.

    Without texts of both labels the model has no lexicon and scores every
    text alike, below one half.
    """
    sample = training_texts(docs, labels, label).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    # The weights come from other texts than the lexicon, so that chance entries get no credit.
    lexicon = learn_lexicon(sample.filter(F.col("sketch") % 2 == 0))
    if not lexicon:
        return Model({}, np.array([-3.0, 0, 0, 0, 0]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(lexicon)
        for block in blocks(batches):
            found = reader.features(Texts.of(text_column(block)))
            yield pa.record_batch([pa.array(found.tolist(), pa.list_(pa.float64())), block.column("y")], names=["x", "y"])

    rows = sample.filter(F.col("sketch") % 2 != 0).mapInArrow(describe, "x array<double>, y int").collect()  # a few numbers for each training text
    return Model(lexicon, _logistic(np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows], float)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, both labels counting the same.

    The weights start from a cautious guess and are drawn towards it, so that
    features which the sample lacks keep it: misspelled terms count like half
    a term, quoted ones like nothing.
    """
    guess = np.array([-3.0, 1.0, 2.0, 1.5, 0.0])
    weights, each = guess.copy(), np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))

    def loss(w: np.ndarray) -> float:
        return float(each @ np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)) + penalty / 2 * ((w - guess) ** 2).sum())

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (each * (p - y)) + penalty * (weights - guess)
        curve = (x * (each * p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return weights


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every whole text, from 0 to 1; one row per input row.

    Only the text is read.  Null and empty texts have no hits and get the
    lowest score that the model gives.
    """
    given = docs.select("doc_id", "text")
    kind = given.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.lexicon)
        for block in blocks(batches):
            raw = reader.features(Texts.of(text_column(block))) @ model.weights
            yield pa.record_batch([block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))], names=["doc_id", "score"])

    return given.mapInArrow(judge, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts score below the threshold, unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bar = Reader(model.lexicon), np.log(threshold / (1 - threshold))
        for block in blocks(batches):
            yield block.filter(pa.array(reader.features(Texts.of(text_column(block))) @ model.weights < bar))

    return docs.mapInArrow(keep, docs.schema)
