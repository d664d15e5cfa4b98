"""Text-scoring jobs over the ``corpus_lines`` and ``documents`` tables.

Each function takes the folder holding the tables and returns a DataFrame.
The SQL constants state the same results in plain SQL over the same tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.functions.text import base_name
from rankworks.operators import text as T
from rankworks.operators.similarity import similar_documents as cosine_neighbours
from rankworks.operators.sketches import approx_distinct_count, frequent_items
from rankworks.plans.tables import table
from rankworks.session import scratch_path, spread
from rankworks.sources import keyvalue as kv
from rankworks.sources.corpus import corpus_from_lines


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_from_lines(table(spark, data_dir, "corpus_lines"))


def corpus_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``N`` from the file paths alone: a scan of one column, no deduplication."""
    lines = table(spark, data_dir, "corpus_lines")
    return lines.select(base_name("path").alias("doc")).agg(
        F.countDistinct("doc").alias("n_docs")
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct corpus line tagged with its document (file base name)."""
    return corpus(spark, data_dir)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tokenize(corpus(spark, data_dir)).select("doc", "path", "line_no", "pos", "term")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_counts(T.tokenize(corpus(spark, data_dir).select("doc", "text")))


def with_document_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.with_document_length(T.durable_term_counts(corpus(spark, data_dir)))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.document_frequency(term_counts(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_frequency(with_document_length(spark, data_dir))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.inverse_document_frequency(
        document_frequency(spark, data_dir), corpus_document_count(spark, data_dir)
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every (term, document) pair of the corpus."""
    return T.tfidf(corpus(spark, data_dir), corpus_document_count(spark, data_dir))


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rank_terms(tfidf(spark, data_dir))


def top_100_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rank_terms(tfidf(spark, data_dir), limit=100)


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_terms_per_document(tfidf(spark, data_dir), 10)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus(spark, data_dir)
    return T.document_lengths(docs, T.durable_term_counts(docs))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term with its corpus-wide count, document frequency and idf."""
    return T.vocabulary(term_counts(spark, data_dir), corpus_document_count(spark, data_dir))


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_postings(term_counts(spark, data_dir))


def write_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the term counts as ``term,doc<TAB>n`` lines; return the lines read back."""
    out = scratch_path(spark, "term-counts")
    kv.write_key_value(T.durable_term_counts(corpus(spark, data_dir)), out, ["term", "doc"], ["n"])
    return spark.read.text(out).select(F.col("value").alias("line"))


def merged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "corpus_lines")
    return T.merged_documents(lines.select(base_name("path").alias("doc"), "path"))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: documents, tokens, pairs, terms, largest df, zero scores."""
    counts = T.durable_term_counts(corpus(spark, data_dir))
    n = corpus_document_count(spark, data_dir)
    freqs = T.document_frequency(counts)
    pairs = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    terms = freqs.crossJoin(F.broadcast(n)).agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.max("df"), F.lit(0)).cast("long").alias("max_df"),
        F.coalesce(F.sum(F.when(F.col("df") == F.col("n_docs"), F.col("df"))), F.lit(0))
        .cast("long")
        .alias("n_zero_scores"),
    )
    return n.crossJoin(pairs).crossJoin(terms).select(
        F.col("n_docs").alias("n_documents"), "n_tokens", "n_pairs", "n_terms", "max_df", "n_zero_scores"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar documents of each document, by TF-IDF cosine."""
    return cosine_neighbours(tfidf(spark, data_dir), k=5)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-term estimate from a HyperLogLog sketch, and the exact token count."""
    tokens = T.tokenize(corpus(spark, data_dir).select("doc", "text"))
    return tokens.agg(
        F.approx_count_distinct("term", 0.005).cast("long").alias("n_terms_approx"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all tokens, counted in bounded memory."""
    tokens = T.tokenize(corpus(spark, data_dir).select("doc", "text"))
    return frequent_items(tokens, "term")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        table(spark, data_dir, "documents").select(F.col("doc_id").alias("doc"), "text", "lang")
    )


def tfidf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over the shared ``documents`` table (doc is ``doc_id``)."""
    return T.tfidf(_documents(spark, data_dir).select("doc", "text"))


def top_100_terms_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms best distinguish individual documents: the top 100 pairs."""
    top = T.rank_terms(tfidf_documents(spark, data_dir), limit=100)
    return top.select("position", "term", "doc", F.round("tfidf", 9).alias("tfidf"))


def tfidf_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with every language (null included) scored as its own corpus."""
    return T.tfidf(_documents(spark, data_dir), by=["lang"])


# ---------------------------------------------------------------------------
# The same results in SQL, over the tables as views of their own names.
# Terms are lower-cased one token at a time with the full Unicode mapping:
# a capital sigma ending a word becomes a final sigma, and a dotted capital I
# becomes i followed by a combining dot above.

CORPUS_CTE = r"""
corpus AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS doc, path, line_no, text
  FROM (SELECT DISTINCT path, line_no, text FROM corpus_lines)
),
ndocs AS (
  SELECT count(DISTINCT regexp_extract(path, '([^/]*)$', 1))::BIGINT AS n FROM corpus_lines
),
raw_tokens AS (
  SELECT doc, path, line_no,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f,.:;?!\[\]''#()_"*/$%&<>+=@-]+')) AS tok,
         unnest(range(1, len(regexp_extract_all(text, '[^ \t\n\r\f,.:;?!\[\]''#()_"*/$%&<>+=@-]+')) + 1)) AS pos
  FROM corpus
),
tokens AS (
  SELECT doc, path, line_no, pos::BIGINT AS pos,
         lower(regexp_replace(replace(tok, 'İ', 'i̇'),
               '(\p{L}\p{M}*)Σ(\p{M}*)(\P{L}|$)', '\1ς\2\3', 'g')) AS term
  FROM raw_tokens
),
counts AS (SELECT term, doc, count(*)::BIGINT AS n FROM tokens GROUP BY term, doc),
lens AS (SELECT doc, sum(n)::BIGINT AS doc_len FROM counts GROUP BY doc),
freqs AS (SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term),
scores AS (
  SELECT c.term, c.doc, (c.n::DOUBLE / l.doc_len) * ln(ndocs.n::DOUBLE / f.df) AS tfidf
  FROM counts c JOIN lens l ON c.doc = l.doc JOIN freqs f ON c.term = f.term, ndocs
)
"""

READ_CORPUS_SQL = "WITH " + CORPUS_CTE + "SELECT doc, path, line_no, text FROM corpus"
TOKENIZE_SQL = "WITH " + CORPUS_CTE + "SELECT doc, path, line_no, pos, term FROM tokens"
TERM_COUNTS_SQL = "WITH " + CORPUS_CTE + "SELECT term, doc, n FROM counts"
WITH_DOCUMENT_LENGTH_SQL = (
    "WITH " + CORPUS_CTE + "SELECT c.term, c.doc, c.n, l.doc_len FROM counts c JOIN lens l ON c.doc = l.doc"
)
DOCUMENT_FREQUENCY_SQL = "WITH " + CORPUS_CTE + "SELECT term, df FROM freqs"
TERM_FREQUENCY_SQL = (
    "WITH " + CORPUS_CTE + "SELECT c.term, c.doc, c.n::DOUBLE / l.doc_len AS tf "
    "FROM counts c JOIN lens l ON c.doc = l.doc"
)
INVERSE_DOCUMENT_FREQUENCY_SQL = (
    "WITH " + CORPUS_CTE + "SELECT term, df, ln(ndocs.n::DOUBLE / df) AS idf FROM freqs, ndocs"
)
TFIDF_SQL = "WITH " + CORPUS_CTE + "SELECT term, doc, tfidf FROM scores"
RANK_TERMS_SQL = (
    "WITH " + CORPUS_CTE + "SELECT row_number() OVER (ORDER BY round(tfidf, 9) DESC, term, doc)::BIGINT "
    "AS position, term, doc, tfidf FROM scores"
)
TOP_100_TERMS_SQL = (
    "WITH " + CORPUS_CTE + "SELECT row_number() OVER (ORDER BY round(tfidf, 9) DESC, term, doc)::BIGINT "
    "AS position, term, doc, tfidf FROM scores ORDER BY position LIMIT 100"
)
TOP_TERMS_PER_DOCUMENT_SQL = (
    "WITH " + CORPUS_CTE + "SELECT doc, rank, term, tfidf FROM (SELECT doc, term, tfidf, "
    "row_number() OVER (PARTITION BY doc ORDER BY round(tfidf, 9) DESC, term)::BIGINT AS rank "
    "FROM scores) WHERE rank <= 10"
)
DOCUMENT_LENGTHS_SQL = (
    "WITH " + CORPUS_CTE + "SELECT d.doc, d.n_files, d.n_lines, coalesce(l.doc_len, 0)::BIGINT AS doc_len, "
    "coalesce(t.n_terms, 0)::BIGINT AS n_terms FROM (SELECT doc, count(DISTINCT path)::BIGINT AS n_files, "
    "count(*)::BIGINT AS n_lines FROM corpus GROUP BY doc) d LEFT JOIN lens l ON d.doc = l.doc "
    "LEFT JOIN (SELECT doc, count(*)::BIGINT AS n_terms FROM counts GROUP BY doc) t ON d.doc = t.doc"
)
TERM_POSTINGS_SQL = (
    "WITH " + CORPUS_CTE + "SELECT term, count(*)::BIGINT AS df, list_sort(list(doc)) AS docs "
    "FROM counts GROUP BY term"
)
VOCABULARY_SQL = (
    "WITH " + CORPUS_CTE + "SELECT c.term, sum(c.n)::BIGINT AS n, count(*)::BIGINT AS df, "
    "ln(any_value(ndocs.n)::DOUBLE / count(*)) AS idf FROM counts c, ndocs GROUP BY c.term"
)
MERGED_DOCUMENTS_SQL = (
    "SELECT doc, count(*)::BIGINT AS n_paths, list_sort(list(path)) AS paths FROM "
    "(SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS doc, path FROM corpus_lines) "
    "GROUP BY doc HAVING count(*) > 1"
)
CORPUS_SUMMARY_SQL = (
    "WITH " + CORPUS_CTE + "SELECT ndocs.n AS n_documents, "
    "(SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS n_tokens, "
    "(SELECT count(*)::BIGINT FROM counts) AS n_pairs, "
    "(SELECT count(*)::BIGINT FROM freqs) AS n_terms, "
    "(SELECT coalesce(max(df), 0)::BIGINT FROM freqs) AS max_df, "
    "(SELECT count(*)::BIGINT FROM scores WHERE tfidf = 0) AS n_zero_scores FROM ndocs"
)

DOCUMENTS_CTE = r"""
ndocs AS (SELECT count(DISTINCT doc_id)::BIGINT AS n FROM documents),
raw_tokens AS (
  SELECT doc_id AS doc,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f,.:;?!\[\]''#()_"*/$%&<>+=@-]+')) AS tok
  FROM documents WHERE text IS NOT NULL
),
tokens AS (
  SELECT doc, lower(regexp_replace(replace(tok, 'İ', 'i̇'),
               '(\p{L}\p{M}*)Σ(\p{M}*)(\P{L}|$)', '\1ς\2\3', 'g')) AS term
  FROM raw_tokens
),
counts AS (SELECT term, doc, count(*)::BIGINT AS n FROM tokens GROUP BY term, doc),
lens AS (SELECT doc, sum(n)::BIGINT AS doc_len FROM counts GROUP BY doc),
freqs AS (SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term),
scores AS (
  SELECT c.term, c.doc, (c.n::DOUBLE / l.doc_len) * ln(ndocs.n::DOUBLE / f.df) AS tfidf
  FROM counts c JOIN lens l ON c.doc = l.doc JOIN freqs f ON c.term = f.term, ndocs
)
"""

TFIDF_DOCUMENTS_SQL = "WITH " + DOCUMENTS_CTE + "SELECT term, doc, tfidf FROM scores"
TOP_100_TERMS_DOCUMENTS_SQL = (
    "WITH " + DOCUMENTS_CTE + "SELECT row_number() OVER (ORDER BY round(tfidf, 9) DESC, term, doc)::BIGINT "
    "AS position, term, doc, round(tfidf, 9) AS tfidf FROM scores ORDER BY position LIMIT 100"
)
WRITE_KEY_VALUE_SQL = (
    "WITH " + CORPUS_CTE + "SELECT term || ',' || doc || chr(9) || CAST(n AS VARCHAR) AS line FROM counts"
)

LANGUAGE_CTE = r"""
ndocs AS (SELECT lang, count(DISTINCT doc_id)::BIGINT AS n FROM documents GROUP BY lang),
raw_tokens AS (
  SELECT lang, doc_id AS doc,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f,.:;?!\[\]''#()_"*/$%&<>+=@-]+')) AS tok
  FROM documents WHERE text IS NOT NULL
),
tokens AS (
  SELECT lang, doc, lower(regexp_replace(replace(tok, 'İ', 'i̇'),
               '(\p{L}\p{M}*)Σ(\p{M}*)(\P{L}|$)', '\1ς\2\3', 'g')) AS term
  FROM raw_tokens
),
counts AS (SELECT lang, term, doc, count(*)::BIGINT AS n FROM tokens GROUP BY lang, term, doc),
lens AS (SELECT doc, sum(n)::BIGINT AS doc_len FROM counts GROUP BY doc),
freqs AS (SELECT lang, term, count(*)::BIGINT AS df FROM counts GROUP BY lang, term)
"""

TFIDF_PER_LANGUAGE_SQL = (
    "WITH " + LANGUAGE_CTE + "SELECT c.lang, c.term, c.doc, (c.n::DOUBLE / l.doc_len) * ln(d.n::DOUBLE / f.df) AS tfidf "
    "FROM counts c JOIN lens l ON c.doc = l.doc "
    "JOIN freqs f ON c.term = f.term AND c.lang IS NOT DISTINCT FROM f.lang "
    "JOIN ndocs d ON c.lang IS NOT DISTINCT FROM d.lang"
)
SIMILAR_DOCUMENTS_SQL = (
    "WITH " + CORPUS_CTE + ", nz AS (SELECT doc, term, tfidf FROM scores WHERE tfidf <> 0), "
    "norms AS (SELECT doc, sqrt(sum(tfidf * tfidf)) AS norm FROM nz GROUP BY doc), "
    "v AS (SELECT nz.doc, nz.term, nz.tfidf / norms.norm AS w FROM nz JOIN norms ON nz.doc = norms.doc), "
    "sims AS (SELECT a.doc AS doc, b.doc AS other_doc, sum(a.w * b.w) AS similarity "
    "FROM v a JOIN v b ON a.term = b.term AND a.doc <> b.doc GROUP BY a.doc, b.doc), "
    "ranked AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(similarity, 9) DESC, other_doc) "
    "AS rank, other_doc, least(similarity, 1.0) AS similarity FROM sims WHERE round(similarity, 9) > 0) "
    "SELECT doc, rank::BIGINT AS rank, other_doc, similarity FROM ranked WHERE rank <= 5"
)
