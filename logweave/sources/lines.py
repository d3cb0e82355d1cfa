"""Scans that turn files or stored line tables into DataFrames of text lines.

A *line table* has one row per line of a source file: ``file_name``, optionally
``file_time`` (when the file was complete) and ``line_no`` (from 1), and ``line``. Log and
corpus files may be stored that way as Parquet, or read straight from text files here.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import null_marked

LINE_TABLE_SCHEMA = "file_name string, file_time timestamp, line_no bigint, line string"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every line of a file, a directory or a glob of text files, as ``line``.

    Lines end at line feeds only, so a carriage return stays part of its line. Spark's text
    source skips names starting with '.' or '_' and ending with '._COPYING_'. With
    ``with_file`` the file path is kept as ``file_path``.
    """
    df = spark.read.text(path, lineSep="\n")
    if with_file:
        return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return df.withColumnRenamed("value", "line")


# The scheme and authority before a path.
_STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _relative_name(path_col, root: str):
    # _metadata.file_path is an encoded URI such as hdfs://store/logs/host%201/a.log; keep what follows the root.
    decoded = F.url_decode(F.replace(F.regexp_replace(path_col, _STORE, ""), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"\A" + _quote(re.sub(_STORE, "", root).rstrip("/")) + "/", "")


def _quote(s: str) -> str:
    return "\\Q" + s + "\\E"


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Turn a text scan (``value`` plus ``_metadata``) into a line table with line numbers.

    Files are read in splits, so no file has to fit in one task. Within a split, lines are read
    in order and get consecutive ids; the split-level table (one row per file split, not per
    line) gives each split the number of lines before it in its file, and a line's number is
    that count plus its place in the split. The split table is broadcast, so lines are never
    shuffled, and it holds the files' names, so that they are worked out once per split.
    """
    from pyspark.sql import Window

    scan = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = scan.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", _relative_name(F.col("_path"), root).alias("file_name"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return scan.join(F.broadcast(offsets), ["_path", "_block"]).select(
        "file_name",
        "file_time",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def log_files(spark: SparkSession, root: str, pattern: str = "*/*/*") -> DataFrame:
    """Read raw log files under ``root`` (``<host>/<site>/<file>`` by default) as a line table.

    Lines end at line feeds only. Staging files are skipped by Spark's file listing, exactly as
    the streaming reader skips them.
    """
    raw = spark.read.text(f"{root.rstrip('/')}/{pattern}", lineSep="\n").select("value", "_metadata")
    return number_lines(raw, root)


def delimited_columns(lines: DataFrame, columns: list[str], sep: str = " ", null_marker: str = "\\N",
                      line_col: str = "line") -> DataFrame:
    """Read delimited text by position: no header, no quoting, no trimming.

    Field i becomes column i; a missing field is NULL, extra fields are ignored, the marker
    ``\\N`` is NULL and an empty field is the empty string.
    """
    parts = F.split(F.col(line_col), _regex_literal(sep), -1)
    return lines.select(*[null_marked(F.get(parts, i), null_marker).alias(c) for i, c in enumerate(columns)])


def _regex_literal(sep: str) -> str:
    special = set(r".$|()[]{}^?*+\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
