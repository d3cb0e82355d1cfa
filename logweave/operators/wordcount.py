"""Tokenizing text lines and counting words.

Two tokenizers are offered because two word counts disagree on what a word is:

* white space: maximal runs of characters other than space, tab, line feed, carriage return
  and form feed (no empty tokens);
* single space: the pieces between U+0020 characters, empty pieces kept except trailing ones.

Counting is a grouped count, which Spark combines map-side before the shuffle, so the most
frequent words cost one partial row per task rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import single_space_tokens, whitespace_tokens


def tokenize_whitespace(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per white-space token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(whitespace_tokens(F.col("line"))).alias("pos", "word"))


def tokenize_single_space(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per single-space token (empty tokens included) with its 0-based position."""
    return lines.select(*keep, F.posexplode(single_space_tokens(F.col("line"))).alias("pos", "word"))


def whitespace_words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))


def single_space_words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(single_space_tokens(F.col("line"))).alias("word"))


def word_count(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct word (per ``by`` group), words compared byte for byte."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others: file_name, rank, word, n, files, weight.

    A word weighs its count in the file times the log of all files over those that hold the word;
    equal weights rank in byte order. Spark keeps only ``k`` words of a file per task before ranking.
    """
    counts = word_count(tokenize_whitespace(lines), by=("file_name",))
    holders = counts.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("files"))
    total = lines.agg(F.count_distinct("file_name").alias("_total"))
    weight = F.round(F.col("n") * F.ln(total.scalar() / F.col("files")), 6)
    weighed = counts.join(holders, F.col("word") == F.col("_word")).withColumn("weight", weight)
    order = Window.partitionBy("file_name").orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("file_name", "rank", "word", "n", "files", "weight")


# The distinct-word sketch has 2^16 buckets: about 0.4% standard error, the allowed 2% being
# five deviations, in 32 KB per task.
DISTINCT_LG_K = 16


def approx_distinct_words(words: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct words: one HLL sketch per task, merged once."""
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("distinct_words_est"))


# Items tracked by the frequent-items sketch. Its error bound is about 3.5 / (tracked / 0.75)
# of the token total, which keeps counts within 0.1% of all tokens.
TOP_TRACKED = 10000
SPARE_WORDS = 1 << 18


def approx_top_words(words: DataFrame, k: int = 100, tracked: int = TOP_TRACKED) -> DataFrame:
    """The ``k`` most frequent words with estimated counts, in bounded memory.

    The sketch names only words that are surely more frequent than its error. Where it names fewer
    than ``k``, as in a flat vocabulary, every other word is rarer than that error and any of them
    may fill the list; they come from SPARE_WORDS hash classes and are listed with a count of 1.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    named = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n_est"))
    spare = (words.groupBy(F.pmod(F.xxhash64("word"), F.lit(SPARE_WORDS)).alias("class"))
             .agg(F.min("word").alias("low"), F.max("word").alias("high"))
             .select(F.explode(F.array_distinct(F.array("low", "high"))).alias("word"), F.lit(1).cast("bigint").alias("n_est")))
    listed = named.union(spare).groupBy("word").agg(F.max("n_est").alias("n_est"))
    return listed.orderBy(F.desc("n_est"), "word").limit(k)


def collocations(lines: DataFrame, least: int = 5, min_score: float = 3.84) -> DataFrame:
    """Neighbouring words that stand together more often than chance explains: first, second, n, expected, score.

    A pair is a white-space token and the next one of its line. ``score`` is the log-likelihood ratio of
    the pair's counts; 3.84 is the 5% limit for chance. Words' totals are sums over the counted pairs.
    """
    words = F.filter(F.arrays_zip(F.col("t").alias("first"), F.slice("t", 2, F.greatest(F.size("t"), F.lit(1))).alias("second")), lambda p: p["second"].isNotNull())
    pairs = lines.select(whitespace_tokens(F.col("line")).alias("t")).select(F.explode(words).alias("p"))
    counts = pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).cast("double").alias("n"))
    rows, columns = (counts.groupBy(w).agg(F.sum("n").alias(total)) for w, total in (("first", "r"), ("second", "c")))
    total = counts.agg(F.sum("n")).scalar()
    found = counts.where(F.col("n") >= least).join(rows, "first").join(columns, "second").withColumn("all", total)
    n, r, c, every = (F.col(x) for x in ("n", "r", "c", "all"))
    term = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * every / row / column)).otherwise(0.0)
    score = 2 * (term(n, r, c) + term(r - n, r, every - c) + term(c - n, every - r, c) + term(every - r - c + n, every - r, every - c))
    scored = found.select("first", "second", n.cast("bigint").alias("n"), (r * c / every).alias("expected"), score.alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= min_score))
