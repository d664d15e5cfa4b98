"""Column expressions that cut fields out of record lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankworks.functions.text import col_of


def cut(line: str | Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` of a line, 0-based and end-exclusive.

    Positions count Unicode code points.  A field that the line does not
    fully contain is null; a present blank field keeps its spaces.
    """
    c = col_of(line)
    return F.when(F.char_length(c) >= end, F.substring(c, start + 1, end - start))


def split_fields(line: str | Column, sep: str) -> Column:
    """Split at every literal ``sep``, keeping empty fields, trailing ones too."""
    return F.split(col_of(line), _quote_regex(sep), -1)


def field(fields: str | Column, index: int) -> Column:
    """0-based field of a split array; null when the line has fewer fields."""
    return F.get(col_of(fields), index)


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
