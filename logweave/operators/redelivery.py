"""Log files whose requests arrived before under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators import accesslog as A


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Pairs of files that share request lines: first_file, again_file, first_lines, again_lines, shared_lines.

    A file is the set of its distinct request lines, staging files included. The file with the earlier
    file_time comes first, then the smaller name.

    Lines are told by their SHA-256 digest. Each digest gets the list of files that hold it, and equal
    lists are counted before they are split into pairs, so that files with a million lines in common
    make one pair and not a million.
    """
    requests = A.classify_lines(lines).where(F.col("kind") == A.KIND_REQUEST)
    held = requests.groupBy(F.sha2("line", 256).alias("digest")).agg(F.array_sort(F.collect_set("file_name")).alias("files"))
    groups = held.groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    sizes = groups.select(F.explode("files").alias("file_name"), "n").groupBy("file_name").agg(F.sum("n").alias("size"))
    times = lines.groupBy("file_name").agg(F.max("file_time").alias("time")).join(sizes, "file_name")

    one = groups.where(F.size("files") > 1).select("files", "n", F.posexplode("files").alias("at", "a"))
    pairs = (one.select("a", "n", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("shared_lines")))
    named = lambda side: times.select(F.col("file_name").alias(side), F.struct("time", F.col("file_name").alias("name"), "size").alias(f"file_{side}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b")
    first, again = F.least("file_a", "file_b"), F.greatest("file_a", "file_b")
    return both.select(first["name"].alias("first_file"), again["name"].alias("again_file"), first["size"].alias("first_lines"), again["size"].alias("again_lines"), "shared_lines")
