"""Text-corpus jobs over the tables of a folder, each with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.llm import bpe, packing, quality, toxicity
from rankworks.llm.centroids import cluster_vectors
from rankworks.llm.licenses import scan_licenses
from rankworks.llm.near_duplicates import near_duplicates
from rankworks.llm.periodic_runs import collapse_runs, longest_run
from rankworks.llm.repeats import remove_repeats
from rankworks.llm.credentials import BASIC_KINDS, scan_secrets
from rankworks.storage import stored
from rankworks.llm.token_counts import token_counts
from rankworks.llm.vector_duplicates import near_duplicate_vectors
from rankworks.llm.vector_search import nearest
from rankworks.plans.tables import table


def vocabulary(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


BATCH_BYTES = "8m"
"""Texts that are handed to a Python worker at a time; two workers share an executor's spare memory."""


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches by their bytes, since 10,000 long texts would fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(bounded_batches(spark), folder, "documents")


def encode_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    The second digest equals that of the text itself, which proves the round
    trip without moving the texts.
    """
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(documents(spark, folder), ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


TOKEN_LIMIT = 512
"""Tokens that a short-context model takes at once."""

SEQUENCE_TOKENS = 2048
"""Length of a training sequence."""


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the short-context limit."""
    counts = token_counts(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Documents as pieces of full training sequences, each document ended by token 0."""
    pieces = packing.document_pieces(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and vocabulary fit of every document, and whether it is kept."""
    measured = quality.measure_texts(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return quality.judge(stored(measured, "text-measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *quality.FERTILITY
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), dimensions=64)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learned from the labels outside the held-out fifth."""
    bounded_batches(docs.sparkSession)
    return toxicity.fit(docs, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = documents(spark, folder)
    scores = toxicity.score(docs, toxicity_model(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the basic phrases."""
    found = scan_licenses(documents(spark, folder))
    basic = F.filter("found", lambda x: x["basic"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(basic, lambda x: x["at"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(basic).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(basic).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document by kind, and where they stand."""
    found = scan_secrets(documents(spark, folder))
    basic = F.filter("spans", lambda x: x["kind"].isin(list(BASIC_KINDS)))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(number(k).cast("long").alias(f"n_{k}") for k in BASIC_KINDS),
        F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    found = remove_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(documents(spark, folder))


def text_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every text, with digests of all runs and of what is left without them."""
    found = collapse_runs(docs).withColumn("longest", longest_run())
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 16, with how far its members lie from the centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"), dimensions=64, k=16, rounds=3)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that nearly agree, and the one that stays of each group."""
    return near_duplicate_vectors(table(bounded_batches(spark), folder, "embeddings"))
