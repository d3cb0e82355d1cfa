"""Text exports: delimited tables, sorted word counts and time-stamped word counts.

All exports go through Spark's text writer, so every task writes its own part file in
parallel; nothing is collected on the driver.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import mark_null


def delimited_lines(df: DataFrame, sep: str = " ", null_marker: str = "\\N") -> DataFrame:
    """One text line per row: the columns joined by ``sep``, NULL written as the marker."""
    return df.select(F.concat_ws(sep, *[mark_null(F.col(c).cast("string"), null_marker) for c in df.columns]).alias("value"))


def delimited_export(df: DataFrame, path: str, sep: str = " ", null_marker: str = "\\N") -> str:
    """Replace the folder ``path`` with the rows of ``df`` as delimited text lines."""
    delimited_lines(df, sep, null_marker).write.mode("overwrite").text(path)
    return path


def sorted_counts_export(counts: DataFrame, path: str, key: str = "word", count: str = "n") -> str:
    """Replace the folder ``path`` with ``key<TAB>count`` lines in ascending byte order of the key.

    The sort is a range-partitioned global sort: part files are in key order by name, and lines
    are in key order within each part.
    """
    (
        counts.orderBy(key)
        .select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )
    return path


def stamped_folder(base: str, run_id: int | None = None, prefix: str = "word_count_results_") -> str:
    """A new folder name ``<base>/<prefix><epoch milliseconds>``; the clock is read once."""
    stamp = int(time.time() * 1000) if run_id is None else int(run_id)
    return f"{base.rstrip('/')}/{prefix}{stamp}"


def stamped_counts_export(counts: DataFrame, base: str, run_id: int | None = None, key: str = "word",
                          count: str = "n", single_file: bool = False) -> str:
    """Write ``(word,count)`` lines, unordered, into a new time-stamped folder under ``base``.

    Earlier runs' folders are kept; writing into an existing folder fails rather than mixing
    runs. ``single_file`` gathers the output into one part file, for small results only.
    """
    out = stamped_folder(base, run_id)
    lines = counts.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value"))
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("errorifexists").text(out)
    return out
