"""Licence notices in whole texts, found through an index of their rarest words.

A notice is a short run of words, and its key phrase is what it cannot do
without.  The index has a posting for the rarest word of every key phrase: the
notice, and the place of the word in it.  How rare a word is gets counted over
the whole corpus.

A text is searched for indexed words only.  Each place of such a word is looked
up in the index and gives the notices that would start at a certain word there.
The key phrase's second-rarest word has to stand at the right distance, then the
whole phrase is compared.  A text thus costs as much as it has licence words,
however many notices the index holds.

All steps are built-in column functions, joins and aggregates.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.storage import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

FOUND = "array<struct<label:string,basic:boolean,at:bigint,share:double>>"


@dataclass(frozen=True)
class Notice:
    """Words that announce a licence; ``key`` are those that have to stand there exactly."""

    label: str
    words: str
    key: str
    basic: bool = False

    @property
    def key_at(self) -> int:
        """The place of the key phrase's first word in the notice."""
        key, every = self.key.split(), self.words.split()
        return next(i for i in range(len(every)) if every[i : i + len(key)] == key)


NOTICES = (
    Notice("cc-by", "cc by", "cc by", basic=True),
    Notice("gpl", "general public license", "general public license", basic=True),
    Notice("reserved", "all rights reserved", "all rights reserved", basic=True),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use in source and binary forms"),
    Notice("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "nor the names of its contributors may be used to endorse or promote products"),
    Notice("zlib", "this software is provided as is without any express or implied warranty", "provided as is without any express or implied warranty"),
    Notice("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("epl-2.0", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    Notice("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution"),
    Notice("cc0", "creative commons zero v1 0 universal", "creative commons zero"),
)


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def document_frequencies(words: DataFrame, notices: Sequence[Notice]) -> dict[str, int]:
    """In how many rows each word of the key phrases occurs; the result is as small as the notices."""
    wanted = sorted({w for n in notices for w in n.key.split()})
    held = words.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(wanted)))).alias("word"))
    return {w: 0 for w in wanted} | {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def index_of(spark: SparkSession, notices: Sequence[Notice], frequency: dict[str, int]) -> DataFrame:
    """One posting per notice, under the rarest word of its key phrase.

    ``place`` is the word's place in the key phrase; ``second`` stands
    ``distance`` words after it (before it, if negative) and is the phrase's
    next rarest word.
    """
    postings = []
    for n in notices:
        key = n.key.split()
        rare = sorted(range(len(key)), key=lambda i: (frequency[key[i]], i))
        first, second = rare[0], rare[min(1, len(rare) - 1)]
        postings.append((key[first], first, key[second], second - first, key, n.words.split(), n.key_at, n.label, n.basic))
    return spark.createDataFrame(
        postings,
        "word string, place int, second string, distance int, key array<string>, notice array<string>, key_at int, label string, basic boolean",
    )


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All licence notices of every text, one row per input row.

    Returns the id, ``n_words`` and ``found``, an array of ``(label, basic,
    at, share)`` in the order of ``at`` and label: the label, whether it is a
    basic phrase, the word from 0 at which its key phrase starts, and the share
    of the notice's words that stand in their places.  Null and empty texts have
    no words and nothing found.  Repeated rows are searched one by one.  Other
    columns are ignored.
    """
    words = docs.select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    index = index_of(docs.sparkSession, notices, document_frequencies(words, notices))
    indexed = [r["word"] for r in index.select("word").distinct().collect()]
    reach = max((len(n.words.split()) for n in notices), default=0)

    # Each place of an indexed word, with the words around it that a notice could cover.
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(indexed), i)), lambda i: i.isNotNull())
    around = lambda i: F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1)
    hits = F.transform(places, lambda i: F.struct(i.alias("at"), F.least(i, F.lit(reach)).alias("here"), around(i).alias("near")))
    scanned = stored(
        words.select(F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")), "licence-words"
    )

    each = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").withColumn("word", F.get("near", F.col("here")))
    start = F.col("here") - F.col("place")
    met = (
        each.join(F.broadcast(index), "word")
        .filter((start >= 0) & (F.get("near", F.greatest(F.col("here") + F.col("distance"), F.lit(0))) == F.col("second")))
        .filter(F.slice("near", F.greatest(start, F.lit(0)) + 1, F.size("key")) == F.col("key"))
    )
    there = F.filter("notice", lambda w, i: F.coalesce(F.get("near", start - F.col("key_at") + i) == w, F.lit(False)))
    notice = F.struct("label", "basic", (F.col("at") - F.col("place")).cast("long").alias("at"), (F.size(there) / F.size("notice")).alias("share"))
    found = met.select("row", notice.alias("found")).groupBy("row").agg(F.collect_list("found").alias("found"))
    ordered = F.array_sort(F.transform("found", lambda x: F.struct(x["at"], x["label"], x["basic"], x["share"])))
    listed = F.transform(ordered, lambda x: F.struct(x["label"].alias("label"), x["basic"].alias("basic"), x["at"].alias("at"), x["share"].alias("share")))
    return scanned.drop("hits").join(found, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce(listed, F.array().cast(FOUND)).alias("found")
    )
