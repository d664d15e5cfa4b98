"""Record-file sources: fixed-width and delimited lines after a preamble.

Each works on numbered lines ``(path, line_no, line)`` (see
``read_numbered_lines``), so every file keeps its own numbering however the
files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.functions.fields import cut, field, split_fields
from rankworks.functions.text import strip_trailing_cr
from rankworks.sources.lines import read_numbered_lines

# The station catalogue's fields: (name, start, end), 0-based, end-exclusive.
STATION_LAYOUT = [("usaf", 0, 7), ("name", 13, 43), ("country", 43, 46), ("height", 74, 82)]
# The tree inventory's fields: (name, 0-based index) after splitting at ';'.
TREE_COLUMNS = [("tree_id", 0), ("year", 6), ("height", 7)]


def clean_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(path, line_no, line)`` rows with one trailing CR removed.

    ``keep`` names columns (such as a load time) carried along; a line that
    was loaded more than once has their smallest values.
    """
    key = ["path", "line_no", "line"]
    distinct = lines.groupBy(key).agg(*(F.min(c).alias(c) for c in keep)) if keep else lines.select(key).distinct()
    return distinct.select("path", "line_no", strip_trailing_cr("line").alias("line"), *keep)


def skip_preamble(lines: DataFrame, n: int = 22, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the first ``n`` lines of each file and number the rest from 1.

    Returns ``(path, line_no, record_no, line, *keep)``.
    """
    return (
        clean_lines(lines, keep)
        .filter(F.col("line_no") > n)
        .select("path", "line_no", (F.col("line_no") - n).alias("record_no"), "line", *keep)
    )


def _checked(df: DataFrame, names: Sequence[str], strict: bool) -> DataFrame:
    if not strict:
        return df
    missing = F.exists(F.array(*[F.col(c).isNull() for c in names]), lambda x: x)
    error = F.raise_error(
        F.concat(F.lit("record too short: "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"))
    )
    # The filter keeps every row; evaluating it raises on the first short record.
    return df.filter(F.when(missing, error).isNull())


def fixed_width_fields(
    records: DataFrame,
    layout: Sequence[tuple] = STATION_LAYOUT,
    trim: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Cut named fields from character ranges of each record's ``line``.

    ``layout`` holds ``(name, start, end[, type])``.  A field that the line
    does not fully contain is null (an error with ``strict``); padding is
    kept unless ``trim``; a type converts with ``try_cast``.
    """
    keep = [c for c in records.columns if c != "line"]
    cols = []
    for spec in layout:
        name, start, end = spec[:3]
        c = cut("line", start, end)
        if trim:
            c = F.trim(c)
        if len(spec) > 3:
            c = c.try_cast(spec[3])
        cols.append(c.alias(name))
    out = records.select(*keep, *cols)
    return _checked(out, [s[0] for s in layout], strict)


def delimited_fields(
    records: DataFrame,
    columns: Sequence[tuple] = TREE_COLUMNS,
    sep: str = ";",
    strict: bool = False,
) -> DataFrame:
    """Pick fields by 0-based position after splitting at a literal ``sep``.

    No quoting: quotes are ordinary characters.  Empty fields are kept,
    trailing ones included; a position beyond the last field is null.
    ``columns`` holds ``(name, index[, type])``.
    """
    keep = [c for c in records.columns if c != "line"]
    parts = split_fields("line", sep)
    cols = []
    for spec in columns:
        name, index = spec[:2]
        c = field(parts, index)
        if len(spec) > 2:
            c = c.try_cast(spec[2])
        cols.append(c.alias(name))
    out = records.select(*keep, *cols)
    return _checked(out, [s[0] for s in columns], strict)


def read_fixed_width(
    spark: SparkSession,
    path: str,
    layout: Sequence[tuple] = STATION_LAYOUT,
    skip: int = 22,
    trim: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Fixed-width records of every file under ``path``."""
    records = skip_preamble(read_numbered_lines(spark, path), skip)
    return fixed_width_fields(records, layout, trim, strict)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[tuple] = TREE_COLUMNS,
    sep: str = ";",
    skip: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Delimited records of every file under ``path``, after ``skip`` lines."""
    records = skip_preamble(read_numbered_lines(spark, path), skip)
    return delimited_fields(records, columns, sep, strict)
