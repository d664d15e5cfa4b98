"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankworks.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    Everything built on the result starts from the files, so ``df`` is not
    computed again, also after the loss of an executor.  Since the result is a
    plain scan, adaptive execution can split a skewed key when it is joined.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern, on any storage that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has written itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Scratch:
    """Intermediate tables of one job, which removes those that it no longer needs.

    Only tables that this object has written itself are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, list[str]] = defaultdict(list)
        self._tables: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet below the checkpoint folder and read it back."""
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        self._paths[name].append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def bucketed(self, df: DataFrame, name: str, buckets: int, keys: Sequence[str]) -> DataFrame:
        """Write ``df`` as a table bucketed by ``keys``, which a join on them reads in place."""
        path = scratch_path(self.spark, name)
        table = "rankworks_" + path.rpartition("/")[2].replace("-", "_")
        df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
        self._paths[name].append(path)
        self._tables[path] = table
        return self.spark.table(table)

    def free(self, name: str, keep: int = 0) -> None:
        """Remove the tables stored under ``name``, except the last ``keep``."""
        paths = self._paths[name]
        while len(paths) > keep:
            path = paths.pop(0)
            if path in self._tables:
                self.spark.sql(f"DROP TABLE {self._tables.pop(path)}")
            delete(self.spark, path)
