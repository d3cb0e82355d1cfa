"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import build_table, materialize


def components(links: DataFrame) -> DataFrame:
    """One row per vertex of ``links`` (a, b): vertex and component, a vertex that stands for it.

    Every round merges each vertex into the neighbour with the most links, if that has more than
    itself, then keeps only links between different merged vertices. The numbers of links are
    multiplied by a random factor between 1 and 2, so a few rounds suffice for stars and long chains
    alike. Each round is written to the shared checkpoint folder until the result is. No neighbourhood is collected.
    """
    return build_table(links.sparkSession, "components", lambda: _merged_in_rounds(links))


def _merged_in_rounds(links: DataFrame) -> DataFrame:
    steps: list[DataFrame] = []
    while not links.isEmpty():
        numbers = links.select(F.explode(F.array("a", "b")).alias("near")).groupBy("near").count()
        factor = 1 + F.pmod(F.xxhash64("near", F.lit(len(steps))), F.lit(1 << 30)) / float(1 << 30)
        ranked = numbers.select("near", (F.col("count") * factor).alias("rank"))
        pairs = [F.struct(F.col(v).alias("vertex"), F.col(n).alias("near")) for v in "ab" for n in "ab"]  # a vertex is near itself
        near = links.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*").join(ranked, "near")
        step = materialize(near.groupBy("vertex").agg(F.max_by("near", "rank").alias("component")), "component-steps")
        steps.append(step)
        from_a = step.select(F.col("vertex").alias("a"), F.col("component").alias("to_a"))
        from_b = step.select(F.col("vertex").alias("b"), F.col("component").alias("to_b"))
        merged = links.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
        links = materialize(merged.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "component-links")

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        later = step.select(F.col("vertex").alias("component"), F.col("component").alias("later"))
        return found.join(later, "component", "left").select("vertex", F.coalesce("later", "component").alias("component"))

    if not steps:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return reduce(follow, steps)
