"""Ranked lexical search with bit-sliced Bloom signatures.

Documents are packed into blocks of similar size. A block has a signature row per document, stored
by bit: slice b holds bit b of every document. A term sets HASHES bits for each of the LEVELS that its
number of occurrences reaches, so the AND of its slices marks all documents that hold it that often,
and few others. Weighted sums of these marks bound every document's score from above.

A search takes the documents with the highest bounds, scores them exactly, and then scores every
document whose bound reaches the lowest of those scores; the rest can't be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.wordscan import Words, mix, scan_words, text_bytes
from logweave.session import materialize

HASHES = 4
BITS_PER_ENTRY = 8
#: A block's bits; the widest signature, beyond which bounds only get looser.
BLOCK_BITS = 1 << 23
MAX_WIDTH = 1 << 20
BLOCK_ROWS = 2048
#: Query terms that are searched for at once; what is sent to the executors has no more, or one item's.
QUERY_TERMS = 200_000
#: Texts are taken apart in slices of about so many bytes.
SLICE = 1 << 22

LEVELS = [1]
while LEVELS[-1] < 1000:
    LEVELS.append(max(LEVELS[-1] + 1, LEVELS[-1] * 3 // 2))
_MOST = np.array([n - 1 for n in LEVELS[1:]] + [1 << 40], np.int64)

# Bytes that end a term: ASCII other than letters and digits. They become spaces for the word scan.
_GAPS = np.arange(256, dtype=np.uint8)
_GAPS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def term_hashes(texts: pa.Array) -> Words:
    """Terms of each text: runs of letters, digits and non-ASCII characters, A-Z as a-z."""
    data, offsets = text_bytes(texts)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_GAPS[data]))
    return scan_words(spaced)


def _sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE bytes of text each, one text at least."""
    ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text").cast(pa.large_string())])
    at = 0
    while at < batch.num_rows:
        begun = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, begun + SLICE, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def _term_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term and occurrences of each text's distinct terms, in this order."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    order = np.lexsort((words.hashes, text))
    text, terms = text[order], words.hashes[order]
    first = np.flatnonzero(np.r_[len(text) > 0, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])][: len(text)])
    return text[first], terms[first], np.diff(np.r_[first, len(text)])


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The HASHES bits of each term at a level, one row per hash."""
    seeds = np.arange(HASHES, dtype=np.uint64)[:, None] + np.uint64(1 + HASHES * level)
    return (mix(terms[None] + seeds * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(width - 1)).astype(np.int64)


def _pack(width: int, held: list[tuple]) -> pa.RecordBatch:
    """One block: its documents' ids and numbers of terms, and its slices."""
    terms, counts = (np.concatenate([h[k] for h in held]) for k in (2, 3))
    rows, marks = np.repeat(np.arange(len(held)), [len(h[2]) for h in held]), np.zeros((width, len(held)), bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        if not often.any():
            break
        marks[_bits(terms[often], level, width), rows[often]] = True
    slices = np.packbits(marks, axis=1)
    return pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [[h[0] for h in held]],
                                       "lengths": [[h[1] for h in held]], "slices": pa.array([slices.tobytes()], pa.binary())})


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple]] = {}
    for whole in batches:
        for batch in _sliced(whole):
            words = term_hashes(batch.column("text"))
            text, terms, counts = _term_counts(words)
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            entries = np.searchsorted(LEVELS, counts, "right")
            for i, (doc, n) in enumerate(zip(batch.column("doc_id").to_pylist(), np.diff(words.bounds).tolist())):
                part = slice(at[i], at[i + 1])
                wanted = max(256, BITS_PER_ENTRY * int(entries[part].sum()))
                width = min(MAX_WIDTH, 1 << (wanted - 1).bit_length())
                rows = held.setdefault(width, [])
                rows.append((doc, n, terms[part].copy(), counts[part].copy()))
                if len(rows) >= min(BLOCK_ROWS, max(8, BLOCK_BITS // width)):
                    yield _pack(width, held.pop(width))
    for width, rows in held.items():
        yield _pack(width, rows)


def signature_index(documents: DataFrame) -> DataFrame:
    """The bit-sliced index of all documents (doc_id, text), written once: width, ids, lengths, slices."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    blocks = documents.select("doc_id", "text").mapInArrow(_index_blocks, f"width int, ids array<{kind}>, lengths array<long>, slices binary")
    return materialize(blocks, "signatures")


class Queries(NamedTuple):
    """Items of one search: item i has the terms bounds[i] to bounds[i + 1] of terms, which has each once per item."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    n_documents: int
    n_terms: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Eight times the length norm of documents with so many terms."""
        return 8 * (10 + 90 * lengths * self.n_documents // max(self.n_terms, 1))


def _share(tf: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + norms)


def _bounds(queries: Queries, floors: np.ndarray | None, nearest: int):
    """For mapInArrow on the index: documents whose bound reaches their item's floor, or without floors the ``nearest`` highest of each block."""
    terms, place = np.unique(queries.terms, return_inverse=True)
    items = [(i, place[a:b], queries.weights[a:b].astype(np.float64)) for i, (a, b) in enumerate(zip(queries.bounds[:-1], queries.bounds[1:]))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, lengths, packed in zip(*(batch.column(c) for c in ("width", "ids", "lengths", "slices"))):
                lengths = np.asarray(lengths.values, np.int64)
                slices = np.frombuffer(packed.as_buffer(), np.uint8).reshape(width.as_py(), -1)
                norms, scores, below = queries.norms(lengths), np.zeros((len(items), len(lengths))), 0
                there = np.full((len(terms), slices.shape[1]), 255, np.uint8)
                for level, most in enumerate(_MOST):
                    for bits in _bits(terms, level, slices.shape[0]):
                        there &= slices[bits]
                    held = there.any(axis=1)
                    if not held.any():
                        break
                    share = np.full(len(lengths), 1_000_000) if most > 1 << 30 else _share(most, norms)
                    for i, asked, weights in items:
                        some = held[asked]
                        if some.any():
                            marks = np.unpackbits(there[asked[some]], axis=1, count=len(lengths))
                            scores[i] += (share - below) * (weights[some] @ marks)
                    below = share
                found_item, found_row = [], []
                for i in range(len(items)):
                    near = np.flatnonzero(scores[i] >= (1 if floors is None else floors[i]))
                    if floors is None and len(near) > nearest:
                        near = near[np.argpartition(-scores[i, near], nearest)[:nearest]]
                    found_item.append(np.full(len(near), i, np.int32))
                    found_row.append(near)
                item, row = np.concatenate(found_item), np.concatenate(found_row)
                if len(item):
                    yield pa.RecordBatch.from_arrays([pa.array(item), ids.values.take(pa.array(row)), pa.array(scores[item, row].astype(np.int64))], names=["item", "doc_id", "bound"])

    return rows


def _exact_scores(queries: Queries):
    """For mapInArrow on (doc_id, text, items): the exact scores of each document for its items."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _sliced(whole):
                words = term_hashes(batch.column("text"))
                text, terms, counts = _term_counts(words)
                at, norms = np.searchsorted(text, np.arange(batch.num_rows + 1)), queries.norms(np.diff(words.bounds))
                found: list[tuple[int, int, int]] = []
                for i, items in enumerate(batch.column("items").to_pylist()):
                    held, often = terms[at[i] : at[i + 1]], counts[at[i] : at[i + 1]]
                    for item in items if len(held) else ():
                        part = slice(queries.bounds[item], queries.bounds[item + 1])
                        near = np.minimum(np.searchsorted(held, queries.terms[part]), len(held) - 1)
                        tf = np.where(held[near] == queries.terms[part], often[near], 0)
                        score = int((queries.weights[part] * _share(tf, norms[i])).sum())
                        if score > 0:
                            found.append((item, i, score))
                if found:
                    item, row, score = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), batch.column("doc_id").take(pa.array(row)), pa.array(score, pa.int64())], names=["item", "doc_id", "score"])

    return rows


def _score(candidates: DataFrame, documents: DataFrame, queries: Queries) -> DataFrame:
    asked = candidates.groupBy(F.col("doc_id").alias("asked_id")).agg(F.collect_set("item").alias("items"))
    texts = documents.select("doc_id", "text").join(asked, F.col("doc_id").eqNullSafe(F.col("asked_id"))).select("doc_id", "text", "items")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_exact_scores(queries), f"item int, doc_id {kind}, score long")


def _best(scores: DataFrame, order: str, nearest: int) -> DataFrame:
    """The ``nearest`` highest rows of each item with their rank, ties by ascending doc_id."""
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc(order), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= nearest)


def _document_frequencies(terms: np.ndarray):
    """For mapInArrow on texts: in how many of a task's texts each of the terms occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(terms), np.int64)
        for whole in batches:
            for batch in _sliced(whole):
                _, held, _ = _term_counts(term_hashes(batch.column("text")))
                near = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
                df += np.bincount(near[terms[near] == held], minlength=len(terms))
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(df), "df": df[df > 0]})

    return rows


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Item ids and their distinct terms, in blocks of at most QUERY_TERMS terms or one item."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, terms, _ = _term_counts(term_hashes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text)), pa.array(terms.view(np.int64))], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    terms = items.select("item_id", "text").mapInArrow(rows, f"item_id {kind}, term long")
    ids, held, size = [], [], 0
    for row in terms.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).orderBy("item_id").toLocalIterator():
        if held and size + len(row["terms"]) > QUERY_TERMS:
            yield ids, held
            ids, held, size = [], [], 0
        ids.append(row["item_id"])
        held.append(np.array(row["terms"], np.int64).view(np.uint64))
        size += len(row["terms"])
    if held:
        yield ids, held


def search(documents: DataFrame, items: DataFrame, nearest: int = 10) -> DataFrame:
    """The ``nearest`` documents with the highest scores for each item: item_id, rank, doc_id, score.

    ``documents`` has doc_id and text, ``items`` has item_id and text. N documents have a term, L terms
    in all; a document has n terms, tf of them equal to a given one, which df documents hold. The
    document's norm is m = 10 + 90 n N / L, the term's weight w = floor(1000 ln((2N + 2) / (2df + 1)))
    and the score the sum of w * (10^9 tf / (1000 tf + 8 m)) over the item's distinct terms, in integers.

    Equal scores go to the smaller doc_id. Rows of items with one item_id, null included, are one
    item. Every row of ``documents`` is a document, also repeated rows and those without an id. A
    null or empty text has no terms and is never found; an item without terms finds nothing.
    """
    index = signature_index(documents)
    n = F.explode("lengths").alias("n")
    totals = index.select(n).agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    found: list[DataFrame] = []
    item_kind, doc_kind = items.schema["item_id"].dataType.simpleString(), documents.schema["doc_id"].dataType.simpleString()
    for ids, held in _query_blocks(items):
        terms, place = np.unique(np.concatenate(held), return_inverse=True)
        df = np.zeros(len(terms), np.int64)
        counted = documents.select("text").mapInArrow(_document_frequencies(terms), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
        for row in counted.toLocalIterator():
            df[row["term"]] = row["df"]
        weights = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        queries = Queries(np.cumsum([0, *map(len, held)]), np.concatenate(held), weights[place], totals["documents"], totals["terms"])

        def bounds(floors: np.ndarray | None) -> DataFrame:
            return index.mapInArrow(_bounds(queries, floors, nearest), f"item int, doc_id {doc_kind}, bound long")

        first = _best(_score(_best(bounds(None), "bound", nearest).select("item", "doc_id"), documents, queries), "score", nearest)
        floors = np.ones(len(ids), np.int64)
        for row in first.where(F.col("rank") == nearest).select("item", "score").toLocalIterator():
            floors[row["item"]] = row["score"]
        best = _best(_score(bounds(floors).select("item", "doc_id"), documents, queries), "score", nearest)
        names = documents.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_kind}")
        found.append(materialize(best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {doc_kind}, score long")
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
