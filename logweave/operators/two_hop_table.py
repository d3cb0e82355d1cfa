"""Stored two-hop pairs that stay current while edges arrive in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import path_exists


class TwoHopTable:
    """Edges and their grandchild and grandparent pairs under ``root``, both stored by batch.

    A batch adds the paths that its own edges complete: with each other and with stored edges, as the
    first or the second step. It never touches pairs of earlier batches, and reads them only when asked
    for. Batches are applied in order; applying the newest again replaces what it wrote.
    """

    EDGES = "child string, parent string, lines bigint, batch_id int"
    PAIRS = "grandchild string, grandparent string, paths bigint, batch_id int"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.root}/{table}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def apply(self, edges: DataFrame, batch_id: int) -> None:
        """Add the (child, parent) rows of a batch, repeats included, and the paths that they complete."""
        folder = lambda table: f"{self.root}/{table}/batch_id={int(batch_id)}"
        edges.groupBy("child", "parent").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(folder("edges"))
        stored = self._read("edges", self.EDGES)
        new, old = stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)

        def paths(first: DataFrame, second: DataFrame) -> DataFrame:
            a = first.select(F.col("child").alias("grandchild"), F.col("parent").alias("middle"), F.col("lines").alias("ways"))
            b = second.select(F.col("child").alias("middle"), F.col("parent").alias("grandparent"), "lines")
            return a.join(b, "middle").select("grandchild", "grandparent", (F.col("ways") * F.col("lines")).alias("paths"))

        added = paths(new, new.unionByName(old)).unionByName(paths(old, new))
        added.groupBy("grandchild", "grandparent").agg(F.sum("paths").alias("paths")).write.mode("overwrite").parquet(folder("pairs"))

    def pairs(self) -> DataFrame:
        """The current pairs: grandchild, grandparent, paths, first_batch and last_batch that brought any."""
        return self._read("pairs", self.PAIRS).groupBy("grandchild", "grandparent").agg(
            F.sum("paths").alias("paths"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
