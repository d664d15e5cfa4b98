"""Credentials in whole texts, told apart by who uses them.

Candidates are found by pattern in every text.  A value that occurs with many
owners, or throughout the repositories of a few, was copied from documentation
or a tutorial; one that stays in a few places of one owner looks like a live
credential.  The hashes of all candidates are therefore counted over the whole
corpus, by distinct repositories and owners.

All steps are built-in column functions and aggregates.  Values are counted
per owner first, so that an example found everywhere reaches no task as more
than a few partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.storage import stored

#: Kinds of candidates in order: the pattern, the group that holds the value, and the value's least length.
BASIC_KINDS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}

#: Further kinds, kept only where their use does not mark them as copied examples.
ISSUED_KINDS = {
    "issued": (r"(?:gh[opsru]_|xox[abprs]-|sk_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
    "bearer": (r"[Bb]earer\x20+([A-Za-z0-9+/_.=-]{20,})", 1, 20),
}

SPAN = "struct<start:int,order:int,end:int,kind:string,value:string>"

COPIED_BY = 3
"""Distinct owners from which on a value counts as a copied example."""

SPREAD_OVER = 50
"""Distinct repositories from which on it does so with any number of owners."""


def _spans(text: Column, kind: str, order: int) -> Column:
    """Leftmost non-overlapping matches as ``(start, order, end, kind, value)``, in characters from 0.

    The text between the matches and the matches themselves alternate, so a
    running sum of their lengths gives the positions.
    """
    pattern, group, least = (BASIC_KINDS | ISSUED_KINDS)[kind]
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(
        F.slice(between, 1, F.size(between) - 1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), F.sha2(part["value"], 256).alias("value"))
        long_enough = F.length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(parts, first, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidates of a text in the order of their start and kind; values only as hashes."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans(text, kind, n) for n, kind in enumerate(BASIC_KINDS | ISSUED_KINDS))))


def ownership(found: DataFrame) -> DataFrame:
    """``(value, repositories, owners)`` of candidate rows ``(value, repository, owner)``."""
    by_repository = found.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("places"))
    by_owner = by_repository.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def scan_secrets(
    docs: DataFrame, repository_column: str = "doc_id", owner_column: str = "source", text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The credentials of every text, one row per input row.

    Returns the columns in ``keep`` and ``spans``, an array of ``(start, end,
    kind, live)`` in characters from 0, ordered by start.  ``live`` is false
    for values found with ``COPIED_BY`` or more owners, or in ``SPREAD_OVER`` or
    more repositories; such spans stay only if they are of a basic kind.  A null owner or repository counts as one of its
    own.  Null and empty texts have no spans.
    """
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            *(F.col(c).alias(f"kept_{n}") for n, c in enumerate(keep)),
            F.col(repository_column).alias("repository"),
            F.col(owner_column).alias("owner"),
            candidates(F.col(text_column)).alias("spans"),
        ),
        "secret-candidates",
    )
    each = scanned.select("row", "repository", "owner", F.explode("spans").alias("span")).select("*", F.col("span.value").alias("value"))
    widely = (F.col("owners") >= COPIED_BY) | (F.col("repositories") >= SPREAD_OVER)
    copied = stored(ownership(each).filter(widely).select("value", F.lit(False).alias("live")), "copied-values")
    judged = each.join(copied, "value", "left").select("row", "span", F.coalesce("live", F.lit(True)).alias("live"))
    stays = judged.filter(F.col("live") | (F.col("span.order") < len(BASIC_KINDS)))
    spans = stays.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("span.start", "span.order", "span.end", "span.kind", "live"))).alias("judged")
    )
    joined = scanned.drop("spans", "owner", "repository").join(spans, "row", "left")
    final = F.transform(F.coalesce("judged", F.array()), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["live"].alias("live")))
    return joined.select(*(F.col(f"kept_{n}").alias(c) for n, c in enumerate(keep)), final.alias("spans"))


def blank_secrets(docs: DataFrame, mark: str = "[secret]", owner_column: str = "source") -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mark``; copied examples stay."""
    found = scan_secrets(docs, owner_column=owner_column, keep=tuple(docs.columns))
    text = F.col("text")

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.concat(state["out"], F.when(span["start"] >= state["at"], F.concat(before, F.lit(mark))).otherwise(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), fresh.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    live = F.filter("spans", lambda s: s["live"])
    return found.withColumn("text", F.when(F.size(live) > 0, F.aggregate(live, first, replace, rest)).otherwise(text)).drop("spans")
