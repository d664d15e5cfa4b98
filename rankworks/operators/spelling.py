"""Terms that differ by a single edit, as misspellings do.

Two terms are variants if inserting, removing or replacing one character, or
swapping two neighbouring ones, turns one into the other.  Nothing is compared
all with all:

* replaced: both terms are equal once the character at the same place is cut
  out, so they meet in a join on that rest and place;
* inserted or removed: one term is the rest of the other;
* swapped: one term is the other with two neighbours exchanged.

Cutting a term at every place takes the square of its length.  Pairs with a
term beyond ``CUT_LENGTH`` characters meet in another way: one edit leaves the
first or the last part of a term as it is, so they meet on either and are then
compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.storage import stored

CUT_LENGTH = 200


def spelling_variants(terms: DataFrame, cut_length: int = CUT_LENGTH) -> DataFrame:
    """Pairs of ``(term, n)`` rows one edit apart: ``(term_a, term_b, n_a, n_b)``, ``term_a`` the smaller.

    Terms have to be distinct; null and empty ones are left out.  Characters are
    code points, and nothing is normalised.
    """
    every = stored(terms.filter(F.length("term") > 0).select("term", "n", F.length("term").alias("size")), "terms")
    short = every.filter(F.col("size") <= cut_length)
    return _short_pairs(short).unionByName(_long_pairs(every.filter(F.col("size") >= cut_length), cut_length))


def _pair(left: str, right: str) -> list[Column]:
    """Both terms and their counts, the smaller term first."""
    a, b = (F.struct(F.col(f"{side}.term").alias("term"), F.col(f"{side}.n").alias("n")) for side in (left, right))
    first, second = F.least(a, b), F.greatest(a, b)
    return [first["term"].alias("term_a"), second["term"].alias("term_b"), first["n"].alias("n_a"), second["n"].alias("n_b")]


def _other(terms: DataFrame) -> DataFrame:
    """The right side ``b`` of a join, which is sorted and never sent whole to every task.

    The stored terms are small as files, but several times larger as a table
    that the driver would have to hold for each join.
    """
    return terms.alias("b").hint("merge")


def _short_pairs(terms: DataFrame) -> DataFrame:
    """Variants found by cutting out and exchanging characters."""
    places = terms.select("term", "n", "size", F.explode(F.sequence(F.lit(1), "size")).alias("at"))
    before, after = F.expr("left(term, at - 1)"), F.expr("substring(term, at + 1)")
    cut = places.select("term", "n", "at", F.concat(before, after).alias("rest"))
    replaced = cut.alias("a").join(_other(cut), ["rest", "at"]).filter(F.col("a.term") < F.col("b.term"))
    # The same rest can come from several places, as with either l of "all".
    shorter = cut.select("term", "n", "rest").distinct()
    removed = shorter.alias("a").join(_other(terms), F.col("a.rest") == F.col("b.term"))
    exchanged = F.expr("concat(left(term, at - 1), substring(term, at + 1, 1), substring(term, at, 1), substring(term, at + 2))")
    turned = places.filter(F.col("at") < F.col("size")).select("term", "n", exchanged.alias("turned")).filter(F.col("term") < F.col("turned"))
    swapped = turned.alias("a").join(_other(terms), F.col("a.turned") == F.col("b.term"))
    return replaced.select(*_pair("a", "b")).unionByName(removed.select(*_pair("a", "b"))).unionByName(swapped.select(*_pair("a", "b")))


def _long_pairs(terms: DataFrame, cut_length: int) -> DataFrame:
    """Variants of which the longer has more than ``cut_length`` characters."""
    # The longer term of a pair has the length of this one, or one character more.
    longer = terms.select("term", "n", "size", F.explode(F.array("size", F.col("size") + 1)).alias("longest")).filter(F.col("longest") > cut_length)
    # Leaves at least two characters between the parts of the shorter term, which a swap cannot bridge.
    part = F.greatest(F.floor((F.col("longest") - 3) / 2), F.lit(0)).cast("int")
    ends = F.array(F.struct(F.lit(0).alias("end"), F.left("term", part).alias("part")), F.struct(F.lit(1).alias("end"), F.right("term", part).alias("part")))
    keyed = longer.select("term", "n", "size", "longest", F.explode(ends).alias("key")).select("term", "n", "size", "longest", F.xxhash64("key.end", "key.part").alias("key"))
    met = keyed.alias("a").join(_other(keyed), ["key", "longest"]).filter(
        (F.col("a.term") < F.col("b.term")) & (F.greatest("a.size", "b.size") == F.col("longest"))
    )
    pairs = met.select(*_pair("a", "b")).distinct()
    both = F.arrays_zip(F.split("term_a", "").alias("a"), F.split("term_b", "").alias("b"))
    unlike = F.filter(F.transform(both, lambda x, i: F.struct(i.alias("at"), x["a"].alias("a"), x["b"].alias("b"))), lambda x: x["a"] != x["b"])
    first, second = F.get("unlike", F.lit(0)), F.get("unlike", F.lit(1))
    swapped = (F.size("unlike") == 2) & (second["at"] == first["at"] + 1) & (first["a"] == second["b"]) & (first["b"] == second["a"])
    same_size = F.length("term_a") == F.length("term_b")
    one_edit = F.when(same_size, (F.size("unlike") == 1) | swapped).otherwise(F.levenshtein("term_a", "term_b", 1) == 1)
    return pairs.withColumn("unlike", F.when(same_size, unlike)).filter(one_edit).drop("unlike")
