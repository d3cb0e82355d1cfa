"""Find benchmark texts inside documents by greedy string tiling.

Seeds are runs of WIDTH equal words, or a whole benchmark text that has fewer. Documents that hold a seed of a benchmark text are joined with
it on the seeds. For each such pair the longest common run of words that no earlier tile overlaps
is marked again and again, found by hashes of runs (running Karp-Rabin matching), until none of
WIDTH words is left. The tiles may stand in any order, so reordered passages are found too. A
document is contaminated when tiles cover enough of a benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.wordscan import mix, scan_words, shingles
from logweave.session import materialize

WIDTH = 5
COVERAGE = 0.8
#: Bits of the filter through which documents are read; its size does not depend on the benchmark's.
FILTER_BITS = 1 << 22


def _seed_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = scan_words(batch.column("text"))
            sizes = np.minimum(np.diff(words.bounds), width)
            for size in np.unique(sizes[sizes > 0]).tolist():
                hashes, bounds = shingles(words, size)
                mine = np.repeat(sizes == size, np.diff(bounds))
                seeds = hashes[mine]
                yield pa.RecordBatch.from_pydict({"item_id": np.repeat(batch.column("item_id").to_numpy(), np.diff(bounds))[mine], "seed": seeds.view(np.int64),
                                                  "bit": (seeds & np.uint64(FILTER_BITS - 1)).astype(np.int64) + 1, "size": np.full(len(seeds), size, np.int32)})

    return rows


def _documents_with_seeds(bits: np.ndarray, sizes: list[int]):
    """For mapInArrow: documents with runs of one of the sizes that pass the filter, with those runs and all their words' hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                words = scan_words(batch.column("text"))
                owners, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for size in sizes:
                    hashes, bounds = shingles(words, size)
                    place = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hits = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                    owners.append(np.searchsorted(bounds, hits, "right") - 1)
                    seeds.append(hashes[hits])
                owner, passed = np.concatenate(owners), np.concatenate(seeds)
                found = np.unique(owner)
                ids = batch.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in found], pa.int64()),
                    pa.array([np.unique(passed[owner == i]).view(np.int64) for i in found], pa.list_(pa.int64())),
                    pa.array([words.hashes[words.bounds[i] : words.bounds[i + 1]].tobytes() for i in found], pa.binary())], names=["doc_id", "seeds", "words"])

    return rows


def tiles(text: np.ndarray, item: np.ndarray, width: int = WIDTH) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (start in text, start in item, length), longest first.

    Common runs are found through the places of equal runs of ``width`` words, then extended; ties
    go to the first place in the item, then in the text.
    """
    short = min(width, len(item))
    if not short or len(text) < short:
        return []

    def runs(words: np.ndarray) -> np.ndarray:
        value = np.zeros(len(words) - short + 1, np.uint64)
        for k in range(short):
            value = value * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(value)]
        return mix(value)

    places: dict[int, list[int]] = {}
    mine = runs(item)
    theirs = runs(text)
    wanted = set(mine.tolist())
    for at in np.flatnonzero(np.isin(theirs, mine)).tolist():
        places.setdefault(int(theirs[at]), []).append(at)
    free_text, free_item, found = np.ones(len(text), bool), np.ones(len(item), bool), []
    while wanted:
        best = (short - 1, 0, 0)
        for j, value in enumerate(mine.tolist()):
            if not free_item[j : j + short].all():
                continue
            for i in places.get(value, ()):
                if j and i and item[j - 1] == text[i - 1] and free_item[j - 1] and free_text[i - 1]:
                    continue  # part of a run that begins earlier
                room = min(len(item) - j, len(text) - i)
                equal = (item[j : j + room] == text[i : i + room]) & free_item[j : j + room] & free_text[i : i + room]
                length = room if equal.all() else int(equal.argmin())
                if length > best[0]:
                    best = (length, i, j)
        length, i, j = best
        if length < short:
            break
        free_text[i : i + length] = free_item[j : j + length] = False
        found.append((i, j, length))
    return found


def _tiled(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"doc_id": [], "item_id": [], "item_words": [], "covered_words": [], "tiles": []}
            for doc, item, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "item_id", "words", "item_hashes"))):
                item_words = np.frombuffer(wanted, np.uint64)
                found = tiles(np.frombuffer(text, np.uint64), item_words, width)
                for name, value in zip(out, (doc, item, len(item_words), sum(t[2] for t in found), [{"doc_word": i, "item_word": j, "length": n} for i, j, n in found])):
                    out[name].append(value)
            tile = pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("length", pa.int64())])
            yield pa.RecordBatch.from_arrays([*(pa.array(out[c], pa.int64()) for c in list(out)[:4]), pa.array(out["tiles"], pa.list_(tile))], names=list(out))

    return rows


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = scan_words(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.binary())],
                                         names=["item_id", "item_hashes"])


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold benchmark texts: doc_id, item_id, item_words, covered_words, coverage, tiles.

    One row for each document and benchmark text of which tiles of at least ``width`` equal words
    (A-Z as a-z) cover the share ``coverage`` or more. A benchmark text with fewer words must occur
    whole. Null and empty texts match nothing; repeated rows count once; other columns are ignored.
    """
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    seeds = materialize(items.mapInArrow(_seed_rows(width), "item_id long, seed long, bit long, size int"), "benchmark-seeds")
    sizes = sorted(row["size"] for row in seeds.select("size").distinct().collect())  # at most width numbers
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    packed = seeds.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    for row in packed.collect():  # at most FILTER_BITS bits
        start = (row["bucket"] - 1) * 4096  # buckets of 4,096 bytes, counted from 1 like the bits
        filled[start : start + 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    marked = materialize(documents.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_documents_with_seeds(filled, sizes), "doc_id long, seeds array<long>, words binary"), "seeded-documents")
    pairs = (marked.select("doc_id", F.explode("seeds").alias("seed")).join(seeds.select("seed", "item_id").distinct(), "seed").select("doc_id", "item_id").distinct())
    sides = pairs.join(marked.select("doc_id", "words"), "doc_id").join(items.mapInArrow(_item_words, "item_id long, item_hashes binary"), "item_id")
    found = sides.mapInArrow(_tiled(width), "doc_id long, item_id long, item_words long, covered_words long, tiles array<struct<doc_word: long, item_word: long, length: long>>")
    share = F.col("covered_words") / F.col("item_words")
    return (found.where(F.col("covered_words") >= coverage * F.col("item_words")).withColumn("coverage", share)
            .dropDuplicates(["doc_id", "item_id"]).select("doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text."""
    found = materialize(contaminated_documents(documents, benchmark).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return documents.join(found, documents["doc_id"] == found["found_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark texts found in documents, reordered passages included."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
