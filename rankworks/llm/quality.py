"""Quality rules: repetition within a text, and how well a public vocabulary fits it.

A vocabulary made from ordinary text cuts ordinary text into few, long and
varied tokens.  Noise, tables of fragments, shouting and wrong encodings give
short tokens, bytes that fit no token, or the same tokens again and again.
``measure_texts`` measures every text; ``judge`` compares it with the bulk of
its own language, since fertility differs between languages.  Languages with
few texts are compared with all texts of their script.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.llm.arrays import Texts, blocks, flags, mix, per_text, run_hashes, runs, text_column, words
from rankworks.llm.bpe import read_file
from rankworks.llm.pretokens import LETTER, character_classes
from rankworks.llm.whole_tokens import vocabulary
from rankworks.storage import stored

SIGNS = "#*$%&|<>"
WINDOW = 8
FERTILITY = ("chars_per_token", "fallback_share", "token_entropy")

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, fallback_share double, token_entropy double, script string"
)

ENOUGH_TEXTS = 50
"""Distinct texts from which on a language or script has a band of its own."""


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    return np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurred earlier."""
    _, first, of = np.unique(keys, return_index=True, return_inverse=True)
    return first[of] != np.arange(len(keys))


def _base(texts: Texts) -> dict[str, np.ndarray]:
    codes, bounds = texts.codes, texts.bounds
    starts, ends = words(texts)
    hashes = run_hashes(codes, starts, ends)
    cut = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(cut))
    signs = np.flatnonzero((codes < 128) & np.isin(codes, [ord(c) for c in SIGNS]))
    # Lines: runs between line breaks; those without a word are never counted.
    line_starts, line_ends = runs(codes != 10, bounds)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_of = np.searchsorted(bounds, line_starts, side="right").astype(np.uint64)
    again = _seen_before(mix(run_hashes(codes, line_starts, line_ends) + line_of))
    return {
        "n_words": np.diff(cut),
        "word_chars": per_text(ends - starts, starts, bounds),
        "n_symbols": per_text(np.ones(len(signs), np.int64), signs, bounds),
        "n_dup_lines": per_text(again, line_starts, bounds),
        "n_repeat_words": per_text(_in_repeated_window(hashes, owner), starts, bounds),
    }


def _in_repeated_window(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word whether it stands in a window of words found twice or more in its text."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(len(hashes), bool)
    key = owner[:n].astype(np.uint64)
    for k in range(WINDOW):
        key = mix(key * np.uint64(3) + hashes[k : k + n])
    whole = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])
    repeated = _repeated(key[whole])
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[whole[repeated]] += 1
    edge[whole[repeated] + WINDOW] -= 1
    return np.cumsum(edge)[:-1] > 0


def _fertility(texts: Texts, bounds: np.ndarray, ids: np.ndarray, partial: np.ndarray) -> dict[str, np.ndarray]:
    sizes, chars = np.diff(bounds), np.diff(texts.bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(ids))
    pairs, counts = np.unique(owner * len(partial) + ids, return_counts=True)
    holder = pairs // len(partial)
    share = counts / sizes[holder]
    entropy = np.bincount(holder, -share * np.log2(share), len(sizes))
    # A text of n tokens has at most log2(n) bits, so short texts are measured against that.
    most = np.log2(np.clip(sizes, 2, 1024))
    some = np.maximum(sizes, 1)
    return {
        "n_tokens": sizes,
        "chars_per_token": chars / some,
        "fallback_share": per_text(partial[ids], places, bounds) / some,
        "token_entropy": entropy / most,
    }


@functools.cache
def _scripts() -> tuple[np.ndarray, list[str]]:
    """For every code point the number of its script, and the scripts' names; other characters than letters have 0."""
    table, numbers = np.zeros(0x110000, np.uint16), {"": 0}
    for code in np.flatnonzero(character_classes() == LETTER).tolist():
        table[code] = numbers.setdefault(unicodedata.name(chr(code), "").partition(" ")[0], len(numbers))
    return table, list(numbers)


def _main_script(texts: Texts) -> pa.Array:
    """The script of most letters of each text."""
    table, names = _scripts()
    of = table[texts.codes]
    most, main = np.zeros(len(texts.bounds) - 1, np.int64), np.zeros(len(texts.bounds) - 1, np.int64)
    for script in np.flatnonzero(np.bincount(of, minlength=1)).tolist():
        if script:
            running = np.zeros(len(of) + 1, np.int32)
            np.cumsum(of == script, out=running[1:])
            letters = np.diff(running[texts.bounds])
            main[letters > most] = script
            most = np.maximum(most, letters)
    return pa.array([names[script] for script in main.tolist()], pa.string())


def measure_texts(
    docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", group_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """Counts of words and repetitions, and the fertility of the vocabulary, for every whole text.

    Words are runs without space, tab or line break.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    in windows of eight words that occur twice or more.  ``fallback_share`` is
    the share of tokens that are only a part of a character's bytes.  Null and
    empty texts have zeros throughout.  ``text_key`` and ``source_key`` are
    hashes that tell texts and sources apart.  One row per input row.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_file))  # a vocabulary of fixed size
    given = docs.selectExpr(f"`{id_column}` AS id", f"`{group_column}` AS category", f"xxhash64(`{source_column}`) AS source_key", "xxhash64(text) AS text_key", "text")
    passed = given.columns[:-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(data.value)
        for block in blocks(batches):
            texts = Texts.of(text_column(block))
            tokens = known.tokens(texts)
            found = _base(texts) | _fertility(texts, tokens.bounds, tokens.ids.astype(np.int64), known.partial)
            columns = [*map(block.column, passed), *map(pa.array, found.values()), _main_script(texts)]
            yield pa.record_batch(columns, names=[*passed, *found, "script"])

    kinds = {f.name: f.dataType.simpleString() for f in given.schema}
    measured = given.mapInArrow(measure, ", ".join([*(f"{c} {kinds[c]}" for c in passed), MEASURES]))
    return measured.withColumnsRenamed({"id": id_column, "category": group_column})


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def fertility_bands(measured: DataFrame, group_column: str = "lang", width: float = 4.0) -> DataFrame:
    """The accepted range of every fertility measure: ``(level, name, band)``.

    Level 0 has a band for each language, 1 for each script and 2 for all
    texts; the first two only with ``ENOUGH_TEXTS``.  A band reaches ``width``
    times the distance between the median and each quartile beyond the median,
    on its own side, and at least a twentieth of the median.

    Only texts that pass the base rules count, copies once, and every source
    weighs the same, so that neither a text copied many times nor a large
    source of noise becomes the norm.
    """
    one_each = measured.filter(~_base_failed()).groupBy(F.col(group_column).cast("string").alias("language"), "script", "text_key")
    texts = one_each.agg(F.min("source_key").alias("source"), *(F.round(F.first(m), 3).alias(m) for m in FERTILITY))
    level = lambda n, name: F.struct(F.lit(n).alias("level"), name.cast("string").alias("name"))
    each = texts.withColumn("of", F.explode(F.array(level(0, F.col("language")), level(1, F.col("script")), level(2, F.lit(None)))))
    measures = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in FERTILITY)))
    counts = each.select("of", "source", measures.alias("m")).groupBy("of", "source", "m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    # Rounded values are few, however many texts a source has.
    by_source = counts.groupBy("of", "source", "measure").agg(F.collect_list(F.struct("value", "n")).alias("values"), F.sum("n").alias("total"))
    weighed = by_source.select("of", "measure", "total", F.inline("values")).withColumn("weight", F.ceil(1_000_000 * F.col("n") / F.col("total")))
    quartiles = lambda m: F.percentile(F.when(F.col("measure") == m, F.col("value")), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("weight"))
    found = weighed.groupBy("of").agg(F.sum(F.when(F.col("measure") == FERTILITY[0], F.col("n"))).alias("n"), *(quartiles(m).alias(m) for m in FERTILITY))
    reach = lambda m, a, b: F.greatest(width * (F.col(m)[b] - F.col(m)[a]), 0.05 * F.col(m)[1], F.lit(0.02))
    limits = [c for m in FERTILITY for c in ((F.col(m)[1] - reach(m, 0, 1)).alias(f"{m}_low"), (F.col(m)[1] + reach(m, 1, 2)).alias(f"{m}_high"))]
    return found.filter((F.col("of.level") == 2) | (F.col("n") >= ENOUGH_TEXTS)).select("of.level", "of.name", F.struct(*limits).alias("band"))


def judge(measured: DataFrame, group_column: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    A text fails the base rules with fewer than 20 words, or if more than 30
    percent of its words stand in repeated windows.  Others are kept unless
    the vocabulary fits them worse than their language's band allows: fewer
    characters per token, more partial characters or less varied tokens.  A
    language with too few texts for a band takes that of the text's script,
    or else that of all texts.  ``measured`` is read twice; store it first.
    """
    bands = stored(fertility_bands(measured, group_column), "fertility-bands")
    joined = measured
    for level, name in enumerate((F.col(group_column).cast("string"), F.col("script"), F.lit(None).cast("string"))):
        # One row for each language or script.
        known = F.broadcast(bands.filter(F.col("level") == level).select(F.col("name").alias(f"name_{level}"), F.col("band").alias(f"band_{level}")))
        joined = joined.join(known, name.eqNullSafe(F.col(f"name_{level}")), "left")
    band = F.coalesce("band_0", "band_1", "band_2")
    fits = (
        (F.col("chars_per_token") >= band["chars_per_token_low"])
        & (F.col("fallback_share") <= band["fallback_share_high"])
        & (F.col("token_entropy") >= band["token_entropy_low"])
    )
    return joined.select(*measured.columns, _base_failed().alias("base_failed"), (~_base_failed() & fits).alias("kept"))
