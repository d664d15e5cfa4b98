"""Loading the line tables that the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankworks.storage import exists


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder and file name pattern of a table, to read it as a stream.

    A table is a single Parquet file or a folder of them.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    return (path, "*") if exists(spark, os.path.join(path, "*")) else (data_dir, f"{name}.parquet")
