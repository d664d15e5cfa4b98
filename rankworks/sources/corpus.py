"""Corpus sources: document lines tagged with their document.

A document is identified by the base name of its file, so files with the same
base name in different folders form one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.functions.text import base_name
from rankworks.sources.lines import read_numbered_lines


def corpus_from_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Tag every distinct (path, line_no, text) line with its document.

    ``lines`` holds one row per line as a line reader returns it, possibly
    loaded more than once.  Returns ``(doc, path, line_no, text)``.
    """
    return (
        lines.select("path", "line_no", F.col(text).alias("text"))
        .dropDuplicates(["path", "line_no", "text"])
        .select(base_name("path").alias("doc"), "path", "line_no", "text")
    )


def read_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` line by line: ``(doc, path, line_no, text)``.

    ``path`` is the file's path relative to ``folder``, with a leading '/'.
    """
    lines = read_numbered_lines(spark, folder, relative=True)
    return lines.select(base_name("path").alias("doc"), "path", "line_no", F.col("line").alias("text"))


def document_ids(corpus: DataFrame) -> DataFrame:
    """The distinct documents of a corpus, token-free ones included."""
    return corpus.select("doc").distinct()
