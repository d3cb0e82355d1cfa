"""Language identification by the nearest of several centroids per language.

A text is a vector of byte trigrams (letters only, A-Z as a-z), hashed to SIZE buckets, weighted by TF-IDF and
scaled to length 1. Document frequencies cover all labelled documents. The centroids come from
spherical k-means over a sample of at most SAMPLE labelled texts per language. A text gets the
language of the centroid with the largest cosine, and is rejected when even that centroid is much
farther than the language's own texts of such a length are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.wordscan import text_bytes
from logweave.session import small_table

SIZE = 4096
SAMPLE = 400
CENTROIDS = 4
ROUNDS = 10
#: A text of so many trigrams has about 0.7 of the cosine of a long one.
SHORT = 150
#: Texts nearer than this part of the sample's nearly farthest texts are kept.
REACH = 0.4
UNKNOWN = "und"
#: A-Z become a-z; signs and digits say nothing about a language and become spaces.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


class LanguageModel(NamedTuple):
    """Centroids row by row, with each row's language and the lowest similarity that it accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepts: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of SIZE trigram counts per text."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), SIZE), np.float32)
    for i in range(len(texts)):
        for at in range(offsets[i], max(offsets[i + 1] - 2, offsets[i]), 1 << 18):
            letters = _FOLD[data[at : min(at + (1 << 18) + 2, offsets[i + 1])]]
            grams = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D))
            counts[i] += np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=SIZE)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1."""
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _similarity(cosines: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
    """Cosines as they would be for long texts."""
    return cosines * np.sqrt(1 + SHORT / np.maximum(trigrams, 1))


def _slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(SIZE, np.int64)
    for batch in batches:
        for part in _slices(batch):
            found += (trigram_counts(part.column("text")) > 0).sum(0)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(SIZE, dtype=np.int32), "documents": found})


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            rows = trigram_counts(part.column("text")).astype("<f4")
            yield pa.RecordBatch.from_pydict({"lang": part.column("lang"), "pick": part.column("pick"), "counts": [r.tobytes() for r in rows]})


def _cluster(rows: np.ndarray, number: int) -> np.ndarray:
    """Spherical k-means, begun with rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(number, len(rows)):
        centres = np.concatenate([centres, rows[[np.argmin((rows @ centres.T).max(1))]]])
    for _ in range(ROUNDS):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.stack([rows[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from text and lang of ``labelled``; rows without a language are left out.

    Document frequencies count every row; k-means sees at most ``sample`` different texts of a language,
    so that a text with many copies weighs no more than another. An empty table gives a model without languages. The
    model is ``centroids`` * SIZE numbers per language, however many documents there are.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    totals = known.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("pick").alias("texts")).collect()
    found = {r["bucket"]: r["documents"] for r in known.select("text").mapInArrow(_document_frequencies, "bucket int, documents long")
             .groupBy("bucket").agg(F.sum("documents").alias("documents")).collect()}
    frequency = np.array([found.get(k, 0) for k in range(SIZE)], np.float32)
    number = sum(r["rows"] for r in totals)
    idf = np.log((1 + number) / (1 + frequency)) + 0.05

    def cluster(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("pick", "ascending"), ("counts", "ascending")]).slice(0, sample)
        counts = np.stack([np.frombuffer(b, "<f4") for b in table.column("counts").to_pylist()])
        rows = weighted(counts, idf)
        centres = _cluster(rows, centroids)
        near = _similarity((rows @ centres.T).max(1), counts.sum(1))
        return pa.table({"lang": [key[0].as_py()] * len(centres), "centre": [c.astype("<f4").tobytes() for c in centres],
                         "accepts": [float(np.quantile(near, 0.02)) * REACH] * len(centres)})

    # A hash within the language's share of its range: about ``sample`` different texts, however many there are.
    # The rates have one row per language, as the model has, so they are sent to the texts.
    rates = small_table(labelled.sparkSession, [(r["lang"], 1.2 * sample / max(r["texts"], 1)) for r in totals], "rate_lang string, rate double")
    picked = (known.join(F.broadcast(rates), F.col("lang") == F.col("rate_lang"))
              .where(F.pmod(F.col("pick"), F.lit(1_000_003)) / 1_000_003.0 < F.col("rate"))
              .select("lang", "text", "pick").dropDuplicates(["lang", "pick"]))
    centres = (picked.mapInArrow(_sample_rows, "lang string, pick long, counts binary")
               .groupBy("lang").applyInArrow(cluster, "lang string, centre binary, accepts double").orderBy("lang", "centre").collect())
    matrix = np.stack([np.frombuffer(r["centre"], "<f4") for r in centres]) if centres else np.zeros((0, SIZE), np.float32)
    return LanguageModel(idf.astype(np.float32), matrix, [r["lang"] for r in centres], np.array([r["accepts"] for r in centres]))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred, score (the cosine, 0 to 1) and rejected (too far from every language).

    A null text and one without letters are ``und`` with score 0, and rejected; so is every text if the
    model has no languages. Of equally near centroids, the first language by code point counts.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for at in range(0, len(texts), 512):
            part = texts.slice(at, 512)
            counts = trigram_counts(part)
            cosines = weighted(counts, model.idf) @ model.centroids.T if len(model.languages) else np.zeros((len(part), 1))
            best = cosines.argmax(1)
            near = cosines.max(1)
            far = _similarity(near, counts.sum(1)) < (model.accepts[best] if len(model.languages) else 1)
            # Nearly every text has a Latin letter; only the others are looked at letter by letter.
            letters = pc.fill_null(pc.match_substring_regex(part, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
            for i in np.flatnonzero(~letters):
                letters[i] = _has_letter(part[int(i)].as_py())
            known = letters & (len(model.languages) > 0)
            names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores.append(np.where(known, np.clip(near, 0, 1), 0.0))
            rejected.append(far | ~known)
        columns = [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]), pa.float64()),
                   pa.array(np.concatenate([*rejected, np.zeros(0, bool)]).astype(bool))]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "rejected"])

    return classify(text)


def identify_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score, rejected.

    The model learns from the documents that are not held out. lang, source and doc_id play no part
    in a prediction; every input row gives one row.
    """
    model = fit_languages(documents.where(~held_out))
    found = language_of(F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language the classifier, fitted on their own labels, does not reject."""
    return documents.where(~language_of(F.col("text"), fit_languages(documents))["rejected"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter, by checksum of the id, is held out from learning."""
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"), quarter)
