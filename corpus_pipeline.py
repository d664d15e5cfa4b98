"""From raw documents to training sequences, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
passages that earlier documents hold are cut out, live credentials are
blanked, and what is left is packed into sequences.  Each stage works on all
rows that the stage before it kept, and decides from these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.llm import jobs
from rankworks.llm.credentials import blank_secrets
from rankworks.llm.near_duplicates import near_duplicates
from rankworks.llm.repeats import remove_repeats
from rankworks.llm.toxicity import without_toxic
from rankworks.plans.tables import table
from rankworks.storage import stored


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with the length of the new texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return without_toxic(docs, jobs.toxicity_model(docs, table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    first = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that a document with a smaller id holds."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    left = remove_repeats(docs, keep=others, whole_characters=True)
    return _like(docs, left.withColumn("text", F.col("kept").cast("string")))


def blank_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live by a mark."""
    return _like(docs, blank_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", blank_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every result is a Parquet table before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
