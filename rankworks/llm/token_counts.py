"""Token counts of whole texts, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankworks.llm.arrays import Texts, blocks, byte_view, text_column
from rankworks.llm.bpe import read_file
from rankworks.llm.whole_tokens import vocabulary


def token_counts(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """``(<id_column>, n_bytes, n_tokens)`` of every text, one row per input row.

    ``vocabulary_file`` is a byte-level BPE ``.json`` file, read on the driver.
    A special token that stands in a text counts as one token, and none is
    added.  Null and empty texts have zero bytes and tokens.  Other columns
    are ignored.  No row leaves its partition.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_file))  # a vocabulary of fixed size
    given = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column_name}` AS text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(data.value)
        for block in blocks(batches):
            column = text_column(block)
            found = words.tokens(Texts.of(column), ids=False)
            n_bytes = np.diff(byte_view(column)[1])
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(n_bytes), pa.array(np.diff(found.bounds))], names=["id", "n_bytes", "n_tokens"])

    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
