"""Link sources: tab-separated ``source<TAB>target`` lines into edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.functions.text import strip_trailing_cr
from rankworks.sources.lines import read_numbered_lines


def _parts(line: Column, sep: str) -> tuple[Column, Column, Column]:
    """``(has_sep, src, dst)``: split at the first ``sep``, the rest kept whole."""
    at = F.instr(line, sep)
    src = F.substring(line, F.lit(1), at - 1)
    dst = F.substring(line, at + len(sep), F.lit(2147483647))
    return F.coalesce(at > 0, F.lit(False)), src, dst


def parse_link_line(line: str | Column = "line", sep: str = "\t") -> tuple[Column, Column, Column]:
    """``(src, dst, reason)`` of a link line, with one trailing CR removed.

    ``reason`` is null for a usable link, else ``no_tab`` (also for a null
    line), ``empty_source`` or ``empty_target``.
    """
    clean = strip_trailing_cr(line)
    has_sep, src, dst = _parts(clean, sep)
    reason = (
        F.when(~has_sep, F.lit("no_tab"))
        .when(src == "", F.lit("empty_source"))
        .when(dst == "", F.lit("empty_target"))
    )
    return F.when(has_sep, src), F.when(has_sep, dst), reason


def classify_link_lines(lines: DataFrame, sep: str = "\t", keep: tuple[str, ...] = (), loaded_once: bool = False) -> DataFrame:
    """Every distinct line with its parse: ``(path, line_no, line, *keep, src, dst, reason)``.

    Repeated loads of a line (equal path, line number and text) count once;
    with ``loaded_once`` there are none, and no line is shuffled to find them.
    """
    src, dst, reason = parse_link_line("line", sep)
    distinct = lines.select("path", "line_no", "line", *keep)
    if not loaded_once:
        distinct = distinct.dropDuplicates(["path", "line_no", "line"])
    return distinct.select(
        "path", "line_no", "line", *keep, src.alias("src"), dst.alias("dst"), reason.alias("reason")
    )


def edges_from_lines(
    lines: DataFrame, sep: str = "\t", strict: bool = False, comment: str | None = None, loaded_once: bool = False
) -> DataFrame:
    """Usable links of ``(path, line_no, line)`` rows: ``(path, line_no, src, dst)``.

    Repeated loads of a line count once; repeated links on different lines
    are kept.  Titles are exact strings: nothing is trimmed or case-folded.
    With ``strict`` an unusable line raises an error instead of being dropped.
    Lines starting with ``comment``, when given, are skipped first.
    """
    if comment is not None:
        lines = lines.filter(~F.col("line").startswith(comment))
    parsed = classify_link_lines(lines, sep, loaded_once=loaded_once)
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(F.lit("not a link: "), "line"))),
        )
    return parsed.filter(F.col("reason").isNull()).select("path", "line_no", "src", "dst")


def link_line_quarantine(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Every line that is not a usable link, with its reason."""
    return (
        classify_link_lines(lines, sep)
        .filter(F.col("reason").isNotNull())
        .select("path", "line_no", "line", "reason")
    )


def read_edge_files(
    spark: SparkSession, folder: str, sep: str = "\t", strict: bool = False, comment: str | None = None
) -> DataFrame:
    """Edges of every link file under ``folder``: ``(path, line_no, src, dst)``."""
    return edges_from_lines(read_numbered_lines(spark, folder), sep, strict, comment, loaded_once=True)
