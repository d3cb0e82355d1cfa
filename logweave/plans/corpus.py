"""Batch jobs over text lines (``corpus_lines``): tokenizing, word counts, exports and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import whitespace_tokens
from logweave.operators import wordcount as WC
from logweave.session import materialize
from logweave.sources.exports import sorted_counts_export, stamped_counts_export
from logweave.sources.lines import read_table
from logweave.sources.tables import DEFAULT_DATABASE, ensure_database

CORPUS_TABLE = "corpus_lines"


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_TABLE)


def _export_base(spark: SparkSession, database: str) -> str:
    ensure_database(spark, database)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/exports"


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return WC.tokenize_whitespace(corpus_lines(spark, data_dir))


def tokenize_single_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return WC.tokenize_single_space(corpus_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space word counts over all lines."""
    return WC.word_count(WC.whitespace_words(corpus_lines(spark, data_dir)))


def word_count_sorted_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             database: str = DEFAULT_DATABASE) -> DataFrame:
    """Count white-space words and replace ``out_dir`` with ``word<TAB>count`` lines in byte
    order of the word; return the counts, which are a table of this run and outlive later ones."""
    counts = materialize(word_count(spark, data_dir), "word_counts")
    sorted_counts_export(counts, out_dir or f"{_export_base(spark, database)}/word_count_sorted")
    return counts


def word_count_stamped_export(spark: SparkSession, data_dir: str, base_dir: str | None = None,
                              run_id: int | None = None, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Count single-space words and write ``(word,count)`` lines into a new folder
    ``word_count_results_<epoch ms>``; earlier folders are kept. Returns the counts written.

    Tokens may hold carriage returns, which a text reader would split, so the counts are
    written once as a table in the checkpoint folder, then both exported and returned from it.
    """
    counts = materialize(WC.word_count(WC.single_space_words(corpus_lines(spark, data_dir))), "word_counts")
    stamped_counts_export(counts, base_dir or _export_base(spark, database), run_id)
    return counts


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = corpus_lines(spark, data_dir)
    words = lines.select("file_name", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return WC.word_count(words, by=("file_name",))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return WC.approx_distinct_words(WC.whitespace_words(corpus_lines(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return WC.approx_top_words(WC.whitespace_words(corpus_lines(spark, data_dir)))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best tell each text file from the others."""
    return WC.file_keywords(corpus_lines(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed phrases of the text files: word pairs more frequent than chance explains."""
    return WC.collocations(corpus_lines(spark, data_dir))
