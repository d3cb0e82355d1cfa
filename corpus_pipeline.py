"""Prepare a training corpus: five stages, each working on all documents that the one before kept.

Each stage takes (spark, docs, folder) and returns documents; ``run`` writes every stage's result as
Parquet in the shared checkpoint folder and reads it back for the next one. The tables that a stage
needs on the way are deleted when its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import decontamination, jaccard_join, langid, mixing, quality
from logweave.session import build_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the known languages."""
    return langid.keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return quality.keep_like_target(docs, quality.good_labels(spark.read.parquet(f"{folder}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that links of 0.8 similarity on five-word shingles form."""
    return jaccard_join.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark texts."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target weight."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = build_table(spark, f"pipeline-{name.replace(' ', '-')}", lambda: stage(spark, docs, folder))
    return docs
