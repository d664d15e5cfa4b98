"""Column expressions for text lines, all built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, LF, CR, form feed and these 25 punctuation
# marks: , . : ; ? ! [ ] ' # ( ) _ " * / $ % & < > + = @ -
# Everything else, including every non-ASCII character, is a token character.
DELIMITERS = " \t\n\r\f,.:;?![]'#()_\"*/$%&<>+=@-"

# A token is a maximal run of non-delimiter characters (Java regex syntax,
# which Spark's regexp functions use).
TOKEN_PATTERN = r"""[^ \t\n\r\f,.:;?!\[\]'#()_"*/$%&<>+=@-]+"""


# How control characters are written inside a regex character class.
_CLASS_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\f": "\\f"}


def token_pattern(delimiters: str) -> str:
    """The token pattern for another delimiter set: runs of any other character."""
    escaped = "".join(
        "\\" + ch if ch in "\\[]^-" else _CLASS_ESCAPES.get(ch, ch) for ch in delimiters
    )
    return "[^" + escaped + "]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """All tokens of a line, in order, as an array (null text gives [])."""
    return F.coalesce(
        F.regexp_extract_all(col_of(text), F.lit(pattern), F.lit(0)),
        F.array().cast("array<string>"),
    )


def base_name(path: str | Column) -> Column:
    """Everything after the last '/' of a path, exactly as written."""
    return F.regexp_extract(col_of(path), r"([^/]*)\z", 1)


def strip_trailing_cr(line: str | Column) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(col_of(line), r"\r\z", "")
