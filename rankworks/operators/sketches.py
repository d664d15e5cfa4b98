"""Bounded-memory estimates: distinct counts and frequent items.

* Distinct counts use Spark's HyperLogLog++ aggregate with a relative
  standard deviation of 0.5%, so 99% of estimates fall within about 1.3%.
* Frequent terms use Misra-Gries summaries: each task keeps at most ``k``
  counters over its own tokens (exact counts of each Arrow batch are folded
  in, then the summary is cut back to ``k``); the summaries are added up by
  an ordinary aggregate.  A term's summed counter undercounts it by at most
  ``T / (k + 1)`` in total, ``T`` being the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.storage import stored

DISTINCT_RSD = 0.005


def approx_distinct_count(df: DataFrame, column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: the HyperLogLog++ estimate of the distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(name))


def _shrink(summary: pd.Series, k: int) -> pd.Series:
    """Cut a counter set back to at most ``k`` counters (the Misra-Gries step)."""
    if len(summary) <= k:
        return summary
    cut = summary.nlargest(k + 1).iloc[-1]
    summary = summary - cut
    return summary[summary > 0]


def misra_gries(column: str, k: int):
    """A ``mapInPandas`` function: one summary per task as ``(term, count, tokens)``.

    The extra row with a null term carries the task's exact token count.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            summary = _shrink(summary, k)
        out = pd.DataFrame({"term": summary.index.astype(object), "count": summary.values.astype("int64")})
        out["tokens"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"term": [None], "count": [0], "tokens": [total]})],
            ignore_index=True,
        )

    return summarise


def frequent_items(
    items: DataFrame,
    column: str,
    report_share: float = 0.00075,
    error_share: float = 0.00005,
) -> DataFrame:
    """Items whose estimated share of all rows is at least ``report_share``.

    With ``k = 1 / error_share`` counters per task, each estimate is below
    the true count by at most ``error_share * T``.  With the defaults, every
    item holding 0.1% of the rows is reported, no item under 0.05% is, and
    every estimate is within 0.01% of ``T``.  Returns ``(term, est_count)``.
    """
    k = int(round(1 / error_share))
    summaries = items.select(column).mapInPandas(
        misra_gries(column, k), "term string, count long, tokens long"
    )
    # Stored, because the total and the counters are both read from it.
    totals = stored(
        summaries.groupBy("term").agg(F.sum("count").alias("est_count"), F.sum("tokens").alias("tokens")),
        "frequent-items",
    )
    t = totals.filter(F.col("term").isNull()).select(F.col("tokens").alias("t"))
    return (
        totals.filter(F.col("term").isNotNull())
        .crossJoin(F.broadcast(t))
        .filter(F.col("est_count") >= F.lit(report_share) * F.col("t"))
        .select("term", F.col("est_count").cast("long").alias("est_count"))
    )
