"""Quality selection by importance resampling of hashed n-gram models.

Two bag models over hashed features are fitted: one to target texts (labelled good), one to the raw
corpus. A document's importance is the log ratio of its probability under both. Documents are then
sampled without replacement by Gumbel top-k: the k largest sums of log importance and Gumbel noise.

Features are byte trigrams (digits alike), and pairs of neighbouring words, all pairs of equal
words being one feature, so that repetition shows whichever word is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.wordscan import scan_words, text_bytes
from logweave.session import materialize

BUCKETS = 1 << 14
#: At most so many labelled good texts are learnt from.
TARGET_SAMPLE = 20_000
#: Log ratio per feature below which a text does not look like the target.
UNLIKE = -0.5
#: The share of all documents that a sample takes.
SHARE = 0.85
#: The k-th largest key is looked for in so many steps at a time, until few keys are left.
BINS = 1000
FEW = 10_000
_REPEAT = 0
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[48:58] = 48


def feature_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """BUCKETS feature counts of each text."""
    for at in range(0, len(texts), 1000):
        part = texts.slice(at, 1000)
        data, offsets = text_bytes(part)
        words = scan_words(part)
        same = words.hashes[1:] == words.hashes[:-1]
        for i in range(len(part)):
            counts = np.zeros(BUCKETS, np.int64)
            for begin in range(offsets[i], max(offsets[i + 1] - 2, offsets[i]), 1 << 18):
                letters = _FOLD[data[begin : min(begin + (1 << 18) + 2, offsets[i + 1])]]
                grams = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
                counts += np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(18), minlength=BUCKETS)
            counts[_REPEAT] += 5 * int(same[words.bounds[i] : max(words.bounds[i + 1] - 1, words.bounds[i])].sum())
            yield counts


def _sum_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for counts, good in zip(feature_counts(batch.column("text")), batch.column("good").to_pylist()):
            raw += counts
            if good:
                target += counts
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "raw": raw, "target": target})


def fit_importance(documents: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of target and raw probability for each feature.

    ``good`` holds doc_ids of target texts, of which at most TARGET_SAMPLE, the first by a hash, are
    used and broadcast; the raw model counts every document.
    """
    picked = good.select(F.col("doc_id").alias("good_id")).where("good_id is not null").distinct().orderBy(F.xxhash64("good_id"), "good_id").limit(TARGET_SAMPLE)
    marked = documents.join(F.broadcast(picked), documents["doc_id"] == picked["good_id"], "left").select(documents["text"], picked["good_id"].isNotNull().alias("good"))
    rows = (marked.mapInArrow(_sum_features, "bucket int, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    counts = np.zeros((2, BUCKETS))
    for row in rows:
        counts[:, row["bucket"]] = row["raw"], row["target"]
    raw, target = counts
    if not target.sum():
        return np.zeros(BUCKETS)
    share = (raw + 1) / (raw.sum() + BUCKETS)
    return np.log((target + 100 * share) / (target.sum() + 100)) - np.log(share)


def importance_of(text: Column, ratios: np.ndarray) -> Column:
    """Struct of log_weight (the sum of log ratios) and n_features; both are 0 for an empty or null text."""

    @F.arrow_udf("log_weight double, n_features long")
    def score(texts: pa.Array) -> pa.Array:
        found = [(float(counts @ ratios), int(counts.sum())) for counts in feature_counts(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64())],
                                          names=["log_weight", "n_features"])

    return score(text)


def largest(keys: DataFrame, k: int) -> float | None:
    """The k-th largest number in the column ``key``; None if there are fewer.

    Each round counts the numbers in BINS equal steps and goes on within the step that holds it.
    """
    while True:
        ends = keys.agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("key").alias("n")).first()
        if not 1 <= k <= ends["n"]:
            return None
        if ends["low"] == ends["high"]:
            return ends["low"]
        if ends["n"] <= FEW:
            return keys.where("key is not null").orderBy(F.desc("key")).offset(k - 1).first()["key"]
        step = F.least(F.floor((F.col("key") - ends["low"]) / (ends["high"] - ends["low"]) * BINS), F.lit(BINS - 1))
        for row in keys.where("key is not null").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
            if k <= row["count"]:
                keys = keys.where(step == row["step"])
                break
            k -= row["count"]


def gumbel_top_k(weighted: DataFrame, k: int, seed: int) -> DataFrame:
    """``weighted`` (doc_id, log_weight and more) with sampling_key and selected: k rows drawn without replacement, each draw in proportion to the weights.

    The keys are the log weights plus Gumbel noise drawn from doc_id and ``seed``; the k largest are
    selected. Rows without a weight never are. Repeated rows have equal keys and are selected together.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    keyed = weighted.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))
    last = largest(keyed.select(F.col("sampling_key").alias("key")), k)
    # Fewer than k rows have a weight: all of them.
    chosen = F.col("sampling_key").isNotNull() if last is None and k > 0 else F.col("sampling_key") >= last if last is not None else F.lit(False)
    return keyed.withColumn("selected", F.coalesce(chosen, F.lit(False)))


def resample(documents: DataFrame, good: DataFrame, share: float = SHARE, seed: int = 5) -> DataFrame:
    """A sample of ``share`` of the documents that resembles the good ones: doc_id, log_weight, sampling_key, selected.

    log_weight is the log of how much likelier the target model makes the whole text than the raw one.
    Empty and null texts have none and are never selected; an empty table gives no rows.
    """
    weight = importance_of(F.col("text"), fit_importance(documents, good))
    scored = documents.select("doc_id", weight.alias("w")).select("doc_id", F.when(F.col("w.n_features") > 0, F.col("w.log_weight")).alias("log_weight"))
    weighted = materialize(scored, "importance")
    return gumbel_top_k(weighted, math.ceil(share * weighted.where("log_weight is not null").count()), seed)


def keep_like_target(documents: DataFrame, good: DataFrame, unlike: float = UNLIKE) -> DataFrame:
    """The documents whose log ratio per feature is at least ``unlike``: a filter by the same models, without sampling. Empty and null texts go."""
    w = importance_of(F.col("text"), fit_importance(documents, good))
    return documents.where((w["n_features"] > 0) & (w["log_weight"] >= unlike * w["n_features"]))


def good_labels(labels: DataFrame) -> DataFrame:
    """Labelled texts of good quality that are not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a sample that resembles the well-labelled ones takes."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), good_labels(spark.read.parquet(f"{folder}/labels.parquet")))
