"""A clean archive of raw log lines: every request once, under its server and day, in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def archive_lines(requests: DataFrame) -> DataFrame:
    """Rows host, day, pos and line from requests with file_name, ts and their raw line.

    The host is the first part of the file name. Equal lines of a host are one request, however often
    and in whichever file they arrived. pos counts a host's lines of one UTC day from 1, by time, then line.

    Lines are ranked within minutes, and the minutes' counts are summed along the day (at most 1,440 rows),
    so that the day of a busy server is spread over many tasks.
    """
    host = F.substring_index("file_name", "/", 1).alias("host")
    lines = requests.select(host, "ts", "line").distinct()
    timed = lines.select("host", F.to_date("ts").alias("day"), F.date_trunc("minute", "ts").alias("minute"), "ts", "line")
    minute = ["host", "day", "minute"]
    earlier = Window.partitionBy("host", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    counts = timed.groupBy(*minute).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(*minute, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = timed.withColumn("rank", F.row_number().over(Window.partitionBy(*minute).orderBy("ts", "line")))
    return within.join(before, minute).select("host", "day", (F.col("before") + F.col("rank")).alias("pos"), "line")


def write_archive(lines: DataFrame, path: str) -> DataFrame:
    """Write archive rows to the new folder ``path``, one folder per host and day, and return them as read from there.

    The files of a folder are in order of pos by name, and so are the lines in each file.
    """
    lines.orderBy("host", "day", "pos").write.partitionBy("host", "day").parquet(path)
    stored = lines.sparkSession.read.schema(lines.schema).parquet(path)
    # A folder can't be named by an empty host; it reads back as null.
    return stored.select(F.coalesce("host", F.lit("")).alias("host"), "day", "pos", "line")
