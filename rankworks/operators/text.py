"""Text scoring: tokens, term counts, document frequency and TF-IDF.

Every step is a Spark aggregate or join.  The term counts feed three
branches (document length, document frequency and the scores themselves),
so they are written once to the checkpoint folder and all three branches
read that copy: the corpus is deduplicated and tokenized once.
Document frequency is joined back instead of computed with a window by term:
a common term occurs in most documents, and a window would put all of its
rows on one task, while adaptive execution can split a skewed join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankworks.functions.text import TOKEN_PATTERN, token_array, token_pattern
from rankworks.operators.ordering import number_rows, top_rows
from rankworks.storage import stored


def tokenize(corpus: DataFrame, pattern: str = TOKEN_PATTERN, delimiters: str | None = None) -> DataFrame:
    """One row per token occurrence: ``(doc, path, line_no, pos, term)``.

    Tokens are split first and lower-cased one by one afterwards, so that
    context-dependent mappings such as the Greek final sigma see only the
    token itself.  ``pos`` is the 1-based place of the token in its line.
    Extra columns of ``corpus`` other than ``text`` are carried along.
    ``delimiters`` replaces the default delimiter set.
    """
    if delimiters is not None:
        pattern = token_pattern(delimiters)
    keep = [c for c in corpus.columns if c != "text"]
    return corpus.select(
        *keep, F.posexplode(token_array("text", pattern)).alias("pos", "token")
    ).select(
        *keep, (F.col("pos") + 1).cast("long").alias("pos"), F.lower("token").alias("term")
    )


def term_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each term in each document: ``(*by, term, doc, n)``."""
    return tokens.groupBy(*by, "term", "doc").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Documents containing each term: ``(*by, term, df)``."""
    return counts.groupBy(*by, "term").agg(F.count("n").alias("df"))


def document_length(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tokens per document: ``(*by, doc, doc_len)``."""
    return counts.groupBy(*by, "doc").agg(F.sum("n").alias("doc_len"))


def with_document_length(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each term count with its document's token total: ``(*by, term, doc, n, doc_len)``.

    The lengths are stored first: joined as plain tables, the rows of a very
    long document can be split over several tasks.
    """
    lengths = stored(document_length(counts, by), "document-lengths")
    return _join(counts, lengths, [*by, "doc"], null_safe=by).select(*by, "term", "doc", "n", "doc_len")


def term_frequency(counts_with_length: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``tf = n / doc_len`` in double precision: ``(*by, term, doc, tf)``."""
    return counts_with_length.select(
        *by, "term", "doc", (F.col("n") / F.col("doc_len")).alias("tf")
    )


def document_count(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``N``: distinct documents, token-free ones included: ``(*by, n_docs)``."""
    return corpus.groupBy(*by).agg(F.countDistinct("doc").alias("n_docs"))


def inverse_document_frequency(
    doc_freq: DataFrame, n_docs: DataFrame | int, by: Sequence[str] = ()
) -> DataFrame:
    """``idf = ln(N / df)``, divided in floating point: ``(*by, term, df, idf)``.

    ``n_docs`` is a number or a frame ``(*by, n_docs)``; a one-row frame is
    broadcast, so no data moves to join it.
    """
    joined = _attach_n_docs(doc_freq, n_docs, by)
    return joined.select(
        *by, "term", "df", F.log(F.col("n_docs") / F.col("df")).alias("idf")
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``; in ``null_safe`` keys a null matches a null.

    Grouping columns may be null, and a null group is a group of its own.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [
        left[c].eqNullSafe(renamed[f"_r_{c}"]) if c in null_safe else left[c] == renamed[f"_r_{c}"]
        for c in keys
    ]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def _attach_n_docs(df: DataFrame, n_docs: DataFrame | int, by: Sequence[str]) -> DataFrame:
    if isinstance(n_docs, int):
        if n_docs < 1:
            raise ValueError("the number of documents must be at least 1")
        return df.withColumn("n_docs", F.lit(n_docs).cast("long"))
    if by:
        return _join(df, n_docs, list(by), null_safe=by)
    return df.crossJoin(F.broadcast(n_docs))


def tfidf_from_counts(
    counts: DataFrame, n_docs: DataFrame | int, by: Sequence[str] = ()
) -> DataFrame:
    """Score term counts: ``(*by, term, doc, n, doc_len, df, tfidf)``.

    ``tfidf = (n / doc_len) * ln(N / df)``, no smoothing, no normalisation.
    """
    # Stored tables are plain join inputs, so that adaptive execution can split a term found everywhere.
    freqs = stored(document_frequency(counts, by), "document-frequencies")
    scored = _join(with_document_length(counts, by), freqs, [*by, "term"], null_safe=by)
    scored = _attach_n_docs(scored, n_docs, by)
    return scored.select(
        *by,
        "term",
        "doc",
        "n",
        "doc_len",
        "df",
        (
            (F.col("n") / F.col("doc_len")) * F.log(F.col("n_docs") / F.col("df"))
        ).alias("tfidf"),
    )


def durable_term_counts(
    corpus: DataFrame, by: Sequence[str] = (), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Term counts of ``corpus``, written once to the checkpoint folder."""
    return stored(term_counts(tokenize(corpus.select(*by, "doc", "text"), pattern), by), "term-counts")


def tfidf(
    corpus: DataFrame,
    n_docs: DataFrame | int | None = None,
    by: Sequence[str] = (),
    pattern: str = TOKEN_PATTERN,
) -> DataFrame:
    """TF-IDF of every (term, document) pair of ``corpus`` (``doc``, ``text``).

    ``N`` is the number of distinct documents, including those without a
    token, unless ``n_docs`` gives it (a number, or a frame ``(*by, n_docs)``).
    With ``by``, each group of those columns is scored as a corpus of its
    own.  Returns ``(*by, term, doc, tfidf)``.
    """
    counts = durable_term_counts(corpus, by, pattern)
    n = n_docs if n_docs is not None else document_count(corpus, by)
    return tfidf_from_counts(counts, n, by).select(*by, "term", "doc", "tfidf")


def term_order(score: str = "tfidf") -> list[Column]:
    """Ranking order: score rounded to 9 places descending, then term, then doc."""
    return [F.round(score, 9).desc(), F.col("term").asc(), F.col("doc").asc()]


def rank_terms(scores: DataFrame, limit: int | None = None) -> DataFrame:
    """All (term, doc) pairs in ranking order, with a 1-based ``position``."""
    cols = scores.select("term", "doc", "tfidf")
    if limit is not None:
        return top_rows(cols, term_order(), limit)
    return number_rows(cols, term_order())


def top_terms_per_document(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best terms of each document: ``(doc, rank, term, tfidf)``.

    The row-number filter lets Spark keep only each task's best ``k`` rows
    per document before the shuffle, so a huge document costs no more than
    a small one on the reducing side.
    """
    w = Window.partitionBy("doc").orderBy(F.round("tfidf", 9).desc(), F.col("term").asc())
    return (
        scores.select("doc", "term", "tfidf")
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .filter(F.col("rank") <= k)
        .select("doc", "rank", "term", "tfidf")
    )


def vocabulary(counts: DataFrame, n_docs: DataFrame | int) -> DataFrame:
    """Corpus-wide statistics of every term: ``(term, n, df, idf)``."""
    stats = counts.groupBy("term").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("df")
    )
    return _attach_n_docs(stats, n_docs, ()).select(
        "term", "n", "df", F.log(F.col("n_docs") / F.col("df")).alias("idf")
    )


def term_postings(counts: DataFrame) -> DataFrame:
    """Inverted index: ``(term, df, docs)``, documents sorted by code point."""
    return counts.groupBy("term").agg(
        F.count("n").alias("df"), F.array_sort(F.collect_list("doc")).alias("docs")
    )


def document_lengths(corpus: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: files, distinct lines, tokens and distinct terms.

    Token-free documents are included with zeros.
    """
    files = corpus.groupBy("doc").agg(
        F.countDistinct("path").alias("n_files"), F.count(F.lit(1)).alias("n_lines")
    )
    tokens = counts.groupBy("doc").agg(
        F.sum("n").alias("doc_len"), F.count(F.lit(1)).alias("n_terms")
    )
    return files.join(tokens, "doc", "left").select(
        "doc",
        "n_files",
        "n_lines",
        F.coalesce("doc_len", F.lit(0)).cast("long").alias("doc_len"),
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
    )


def merged_documents(corpus: DataFrame) -> DataFrame:
    """Documents formed from several files sharing one base name."""
    paths = corpus.select("doc", "path").distinct()
    return (
        paths.groupBy("doc")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
        .filter(F.col("n_paths") > 1)
    )
