"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors are scaled to length 1, so that the nearest by cosine are the nearest by distance. Each of
TABLES tables cuts PROJECTIONS random (Gaussian, 2-stable) projections into slots; a vector's bucket
is its slots. A query visits its own bucket and those one slot off in any projections, in the order
of its squared distance to their sides, which puts those likeliest to hold a near vector first. How
many it visits is fitted on a bounded sample. Only members of visited buckets are scored; candidates of
all tables are merged and ranked by their exact cosine.

Buckets are dealt out in pieces of about PIECE_ROWS vectors, each small enough for one task, so that
neither popular buckets nor repeated vectors gather anywhere.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.session import materialize

TABLES = 4
PROJECTIONS = 8
SLOT = 3.0
PIECE_ROWS = 20_000
#: Vectors on which the number of visits is fitted, and the share of their near pairs that it must find.
SAMPLE = 10_000
FOUND = 0.95

# All ways to move by -1, 0 or 1 slot in each projection.
_MOVES = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))
_IS_MOVE = (_MOVES[:, :, None] == np.array([-1, 0, 1])).reshape(len(_MOVES), -1).T.astype(np.float64)


class Hashing(NamedTuple):
    directions: np.ndarray
    offsets: np.ndarray
    visits: int


def _places(rows: np.ndarray, hashing: Hashing) -> np.ndarray:
    """Projections in slots, by vector, table and projection."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return ((unit @ hashing.directions + hashing.offsets) / SLOT).reshape(len(rows), TABLES, PROJECTIONS)


def _buckets(slots: np.ndarray) -> np.ndarray:
    """One number for the slots along the last axis."""
    return (np.clip(slots, -16, 15).astype(np.int64) + 16) @ (32 ** np.arange(PROJECTIONS, dtype=np.int64))


def _visit_costs(places: np.ndarray) -> np.ndarray:
    """Squared distance of each query to the side of each bucket that a move leads to, for one table."""
    inside = places - np.floor(places)
    sides = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)
    return sides.reshape(len(places), -1) @ _IS_MOVE


def _own_buckets(rows: np.ndarray, hashing: Hashing) -> np.ndarray:
    return _buckets(np.floor(_places(rows, hashing))) * TABLES + np.arange(TABLES)


def _visited_buckets(rows: np.ndarray, hashing: Hashing) -> np.ndarray:
    """The buckets that each query visits, in all tables."""
    places, found = _places(rows, hashing), []
    for t in range(TABLES):
        order = np.argsort(_visit_costs(places[:, t]), axis=1, kind="stable")[:, : hashing.visits]
        found.append(_buckets(np.floor(places[:, t])[:, None] + _MOVES[order]) * TABLES + t)
    return np.concatenate(found, axis=1)


def fit_hashing(vectors: DataFrame, size: int, nearest: int, seed: int = 10) -> Hashing:
    """Draw the projections, and fit the number of visits on at most SAMPLE vectors, the first by a hash."""
    rng = np.random.default_rng(seed)
    hashing = Hashing(rng.normal(size=(size, TABLES * PROJECTIONS)), rng.uniform(0, SLOT, TABLES * PROJECTIONS), 1)
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    if len(rows) < 2:
        return hashing
    rows = np.stack(rows.to_list()).astype(np.float64)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    asked = np.arange(min(200, len(rows)))
    near = unit[asked] @ unit.T
    near[asked, asked] = -2
    best = np.argsort(-near, axis=1)[:, : min(nearest, len(unit) - 1)]
    # In how many visits each near vector is reached, in the table that reaches it first.
    slots, visits = np.floor(_places(rows, hashing)), np.full(best.shape, len(_MOVES))
    for t in range(TABLES):
        ranks = np.argsort(np.argsort(_visit_costs(_places(rows[asked], hashing)[:, t]), axis=1, kind="stable"), axis=1)
        moves = slots[best, t] - slots[asked, None, t]
        at = ((moves + 1) @ (3 ** np.arange(PROJECTIONS)[::-1])).astype(int)
        reached = np.take_along_axis(ranks, np.clip(at, 0, len(_MOVES) - 1), axis=1) + 1
        visits = np.where((abs(moves) <= 1).all(axis=2), np.minimum(visits, reached), visits)
    return hashing._replace(visits=int(np.ceil(np.quantile(visits, FOUND))))


def _with_buckets(vectors: DataFrame, find, hashing: Hashing) -> DataFrame:
    """One row per vector and bucket that ``find`` names for it."""

    def named(embeddings: pa.Array) -> pa.Array:
        rows = np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)
        found = find(rows, hashing) if len(rows) else np.zeros((0, 1), np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    return vectors.select("vec_id", "embedding", F.explode(F.arrow_udf(named, "array<long>")("embedding")).alias("bucket"))


def _search(nearest: int):
    """For mapInArrow on pieces in order, each with its vectors first and the queries after them."""

    def best(ids: np.ndarray, rows: np.ndarray, norms: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        lengths = np.linalg.norm(queries, axis=1)
        scores = queries @ rows.T / (lengths[:, None] * norms[None])
        scores[query_ids[:, None] == ids[None]] = -np.inf
        last = -np.partition(-scores, min(nearest, scores.shape[1]) - 1, axis=1)[:, min(nearest, scores.shape[1]) - 1]
        for i, q in enumerate(query_ids.tolist()):
            near = np.flatnonzero((scores[i] >= last[i] - 1e-9) & (scores[i] > -np.inf))
            exact = (rows[near] * queries[i]).sum(1) / (norms[near] * lengths[i])
            for k in np.lexsort((ids[near], -exact))[:nearest].tolist():
                yield q, int(ids[near[k]]), float(exact[k])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, ids, held, ready = None, [], [], None
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                buckets, parts, asks, vec_ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "piece", "is_query", "vec_id"))
                vectors = np.asarray(batch.column("embedding").flatten(), np.float64).reshape(batch.num_rows, -1)
                found: list[tuple] = []
                changed = (buckets[1:] != buckets[:-1]) | (parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])
                cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(buckets)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    if (buckets[a], parts[a]) != piece:
                        piece, ids, held, ready = (buckets[a], parts[a]), [], [], None
                    if not asks[a]:
                        ids.append(vec_ids[a:b])
                        held.append(vectors[a:b])
                    elif ids:
                        if ready is None:
                            matrix = np.concatenate(held)
                            ready = np.concatenate(ids), matrix, np.linalg.norm(matrix, axis=1)
                        found += best(*ready, vec_ids[a:b], vectors[a:b])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    return rows


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """The ``nearest`` vectors found for each query: query_id, rank, vec_id, score (the cosine).

    Both tables have vec_id and embedding; a vector is no neighbour of the query of its own id.
    Equal scores go to the smaller vec_id. A query that finds too few in its buckets visits all of them, so
    it gets all others if there are fewer. Vectors that are null, zero, of another length than most, or
    hold a null or non-finite part, take no part. Repeated rows count once.
    """
    usable = F.expr("embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors, queries = (t.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = lengths[0]["size"] if lengths else 1
    vectors, queries = (t.where(F.size("embedding") == size) for t in (vectors, queries))
    hashing = fit_hashing(vectors, size, nearest)
    held = _with_buckets(vectors, _own_buckets, hashing)
    pieces = materialize(held.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).alias("pieces")), "vector-buckets")
    dealt = held.join(pieces, "bucket").select("bucket", F.pmod(F.xxhash64("vec_id"), "pieces").alias("piece"), F.lit(False).alias("is_query"), "vec_id", "embedding")

    def search(asked: DataFrame, index: DataFrame) -> DataFrame:
        each = asked.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), F.lit(True).alias("is_query"), "vec_id", "embedding")
        ordered = index.union(each).repartition("bucket", "piece").sortWithinPartitions("bucket", "piece", "is_query", "vec_id")
        return ordered.mapInArrow(_search(nearest), "query_id long, vec_id long, score double")

    visited = _with_buckets(queries, _visited_buckets, hashing).join(pieces, "bucket")
    near = materialize(search(visited, dealt).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "near-vectors")
    enough = near.groupBy("query_id").count().where(F.col("count") >= nearest)
    few = materialize(queries.join(enough, queries["vec_id"] == enough["query_id"], "left_anti"), "vectors-with-few-neighbours")
    if not few.isEmpty():
        # Every vector is in one bucket of the first table.
        first = F.col("bucket") % TABLES == 0
        near = near.union(search(few.join(pieces.where(first), F.col("pieces") > 0), dealt.where(first))).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
