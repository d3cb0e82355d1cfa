"""A Parquet table in key order with a sparse index: the first and last key of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SortedTable:
    """The table under ``root``, sorted by the text column ``key``. The index has one row per file."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def write(self, rows: DataFrame, rows_per_file: int = 1_000_000) -> None:
        """Replace the table with ``rows`` in files of at most ``rows_per_file``. Rows without a key sort first."""
        (rows.repartitionByRange(self.key).sortWithinPartitions(self.key)
         .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(f"{self.root}/rows"))
        files = self.rows().select(F.col("_metadata.file_path").alias("file"), F.col(self.key).alias("key"))
        files.groupBy("file").agg(F.min("key").alias("first"), F.max("key").alias("last")).write.mode("overwrite").parquet(f"{self.root}/index")

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows")

    def with_prefix(self, prefix: str) -> DataFrame:
        """The rows whose key begins with ``prefix``, read only from files that can hold such keys."""
        # Cut to the prefix's length, keys that begin with it equal it, and others keep their order.
        can_hold = (F.left("first", F.lit(len(prefix))) <= prefix) & (F.col("last") >= prefix)
        files = [r["file"] for r in self.spark.read.parquet(f"{self.root}/index").where(can_hold).select("file").collect()]
        everything = self.rows()
        found = self.spark.read.schema(everything.schema).parquet(*files) if files else everything.limit(0)
        return found.where(F.col(self.key).startswith(prefix))
