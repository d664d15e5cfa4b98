"""Global orderings with a dense 1-based position column.

A window without a partition would number rows on one task.  Instead the
rows are range-sorted across all partitions, materialised once so the order
is fixed, and each partition's first position comes from a running count of
the partitions before it, a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankworks.storage import stored


def number_rows(
    df: DataFrame, order: Sequence[Column], position: str = "position", store: Callable[[DataFrame, str], DataFrame] = stored
) -> DataFrame:
    """Every row of ``df`` with its 1-based place in ``order`` (a total order).

    ``store`` writes the sorted rows and reads them back.
    """
    cols = df.columns
    tagged = store(
        df.orderBy(*order).select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "numbered-rows",
    )
    parts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    offsets = parts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(position),
        *cols,
    )


def top_rows(
    df: DataFrame, order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1.

    Each task keeps only its own best ``k`` rows before anything moves, so
    the cost does not grow with the input beyond one scan.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias(position),
        *df.columns,
    )
