"""Exact Jaccard self-join of documents on word n-grams, by partitioning the universe of n-grams.

Two sets of similar size whose Jaccard similarity reaches the threshold differ in at most H n-grams.
The hashed universe is cut into segments that together can absorb H + 1 differences, so at least
one segment of such a pair must match: a single segment matches when both sets hold the same
n-grams in it, a double segment (twice as wide) also when they differ in one n-gram, which the
one-deletion neighbourhood of its n-grams finds. How many segments are double is chosen for each
size band by cost: rows written against pairs that match by chance. Documents that share a segment
are candidates; their whole n-gram sets decide.

Documents with equal sets are one vertex. In a group of vertices that share a segment, all are
first compared with one of them. What then is still in different components is compared in blocks
by parity sketches, which bound the number of differences from below; only pairs that the sketches
do not rule out are written and compared by their texts. So a large group of near copies, linked or
not, does not lead to all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.components import components
from logweave.llm.wordscan import mix, scan_words, shingles
from logweave.session import build_table, materialize

#: Chance that an n-gram of a document also occurs in another one of its size, for the cost alone.
REPEATED = 0.05
#: Cost of comparing two documents, in rows written.
COMPARISON = 10
BYTES_PER_WORD = 6
MARKS = "kind int, id long, value long, size long, sketch binary"
#: Rows of a group that one task compares with each other; larger groups are cut into blocks.
GROUP_BLOCK = 4000
_SEGMENT, _BAND = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


class SizeBands:
    """Size bands and their segments for a threshold of ``percent`` / 100.

    A set's partners of at least its size lie in its own band or the next one. Band k has room for
    ``differences[k]`` + 1 differences, and ``slack[k]`` more, so that segments which are empty on
    both sides need not be indexed unless a set has more of them than that.
    """

    def __init__(self, percent: int, records: dict[int, int] | None = None) -> None:
        low, self.last, self.differences, self.slack, self.doubles = 1, [], [], [], []
        while low < 1 << 31:
            high = low * 100 // percent
            differ = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
            slack = 2 + differ // 50
            self.doubles.append(self._cheapest(differ + 1 + slack, high, (records or {}).get(len(self.last), 0)))
            self.last.append(high)
            self.differences.append(differ)
            self.slack.append(slack)
            low = high + 1

    @staticmethod
    def _cheapest(units: int, size: int, records: int) -> int:
        """The number of double segments with the least cost per record."""
        tokens = size / units

        def cost(doubles: int) -> float:
            singles = units - 2 * doubles
            rows = singles + doubles * (2 * tokens + 1)
            pairs = records / 2 * (singles * REPEATED**tokens + doubles * 2 * tokens * REPEATED ** max(2 * tokens - 1, 0))
            return rows + COMPARISON * pairs

        return min(range(0, units // 2 + 1, max(1, units // 8)), key=cost)

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.last, size))

    def marks(self, members: np.ndarray) -> np.ndarray:
        """Hashes of the segments under which a set, given as sorted distinct hashes, is indexed."""
        own = self.band(len(members))
        scrambled = mix(members)
        return np.concatenate([self._marks_in(k, members, scrambled) for k in (own, own - 1) if k >= 0 and self.differences[k]] or [members[:0]])

    def _marks_in(self, band: int, members: np.ndarray, scrambled: np.ndarray) -> np.ndarray:
        doubles, slack = self.doubles[band], self.slack[band]
        units = self.differences[band] + 1 + slack
        unit = ((members >> np.uint64(32)) * np.uint64(units)) >> np.uint64(32)
        segment = np.where(unit < 2 * doubles, unit >> np.uint64(1), unit - np.uint64(doubles)) if doubles else unit
        begins = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sums, held = np.add.reduceat(scrambled, begins), segment[begins]
        lengths = np.diff(np.append(begins, len(members)))
        place = np.uint64((band + 1) * int(_BAND) % (1 << 64))
        found = [mix(sums + held * _SEGMENT + place)]
        if doubles:
            wide = (held < doubles) & (lengths > 1)
            inside = np.repeat(wide, lengths)
            found.append(mix((np.repeat(sums, lengths) - scrambled + segment * _SEGMENT + place)[inside]))
        filled = np.zeros(units - doubles, bool)
        filled[held[(held >= doubles) | (lengths > 1)].astype(np.int64)] = True
        empty = np.flatnonzero(~filled)
        if len(empty) + int((empty < doubles).sum()) > slack:
            found.append(mix(empty.astype(np.uint64) * _SEGMENT + place))
        return np.concatenate(found)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    for at in range(0, len(texts), 1000):
        hashes, bounds = shingles(scan_words(texts.slice(at, 1000)), width)
        for i in range(len(bounds) - 1):
            ordered = np.sort(hashes[bounds[i] : bounds[i + 1]])
            yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def _identity(members: np.ndarray) -> int:
    """One signed 64-bit value for a set."""
    return int(mix(np.array([np.add.reduce(mix(members ^ _SEGMENT)) + np.uint64(len(members))], np.uint64)).view(np.int64)[0]) if len(members) else 0


def _sketch(members: np.ndarray, differences: int) -> bytes:
    """One parity bit for each of 64 or more classes of n-grams, eight classes for each difference allowed."""
    bits = 64
    while bits < 8 * differences:
        bits *= 2
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """The sketches as rows of equal width: parities of wider ones are added up class by class."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8)) for s in sketches])


def _allowed(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """The most differences between two sets of these sizes at the threshold."""
    return (sizes + others) * (100 - percent) // (100 + percent)


def _index_rows(bands: SizeBands, width: int):
    """For mapInArrow: kind 0 is a document (id, its set, the set's size and sketch), kind 1 a segment mark (mark, set)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            identities, sizes, marks, owners, sketches = [], [], [], [], []
            for members in _sets(batch.column("text"), width):
                identity = _identity(members)
                identities.append(identity)
                sizes.append(len(members))
                sketches.append(_sketch(members, bands.differences[bands.band(len(members))]) if len(members) and identity not in seen else None)
                if len(members) and identity not in seen:  # copies within a batch are indexed once
                    seen.add(identity)
                    marks.append(bands.marks(members).view(np.int64))
                    owners.append(np.full(len(marks[-1]), identity))
            number = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(number, np.int32)), batch.column("doc_id").cast(pa.int64()), pa.array(identities, pa.int64()),
                                              pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], names=["kind", "id", "value", "size", "sketch"])
            if marks:
                ids, values = np.concatenate(marks), np.concatenate(owners).astype(np.int64)
                for at in range(0, len(ids), 1 << 20):
                    part = ids[at : at + (1 << 20)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(part), np.int32)), pa.array(part), pa.array(values[at : at + (1 << 20)]),
                                                      pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.binary())], names=["kind", "id", "value", "size", "sketch"])

    return rows


def _shared_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one shuffle partition, the marks of two or more sets, each row with the group's pivot.

    The pivot is the first of the group in one of four orders, which the mark picks: a set whose
    segments match is compared with several sets, not with all.
    """
    columns = [(b.column("id").to_numpy(), b.column("value").to_numpy()) for b in batches]
    if not columns:
        return
    marks, sets = (np.concatenate(c) for c in zip(*columns))
    columns.clear()
    order = np.argsort(marks, kind="stable")
    marks, sets = marks[order], sets[order]
    again = np.concatenate([[False], marks[1:] == marks[:-1]])
    keep = again | np.append(again[1:], False)
    marks, sets = marks[keep], sets[keep]
    order = np.lexsort((sets, marks))
    marks, sets = marks[order], sets[order]
    first = np.ones(len(marks), bool)
    first[1:] = (marks[1:] != marks[:-1]) | (sets[1:] != sets[:-1])
    marks, sets = marks[first], sets[first]
    begins = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])) if len(marks) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(begins, len(marks)))
    place = mix(sets.view(np.uint64) + (marks.view(np.uint64) & np.uint64(3)) * _BAND)
    lowest = np.repeat(np.minimum.reduceat(place, begins), lengths) if len(marks) else place
    pivots = np.repeat(sets[place == lowest], lengths) if len(marks) else sets
    shared = np.repeat(lengths > 1, lengths)
    marks, sets, pivots = marks[shared], sets[shared], pivots[shared]
    for at in range(0, len(marks), 1 << 18):
        cut = slice(at, at + (1 << 18))
        yield pa.RecordBatch.from_pydict({"mark": marks[cut], "member": sets[cut], "pivot": pivots[cut]})


def _may_link(percent: int):
    """Whether the sketches of a pair leave room for a link."""

    @F.arrow_udf("boolean")
    def check(one: pa.Array, two: pa.Array, sizes: pa.Array, others: pa.Array) -> pa.Array:
        allowed = _allowed(sizes.to_numpy(), others.to_numpy(), percent)
        differ = [int(np.bitwise_count(np.bitwise_xor(*_folded([a, b]))).sum()) for a, b in zip(one.to_pylist(), two.to_pylist())]
        return pa.array(np.array(differ, np.int64) <= allowed)

    return check


def _pairs_in_blocks(percent: int, nearest: bool):
    """For mapInArrow on whole block pairs of groups: pairs of different labels that the sketches allow.

    With nearest, only one for each set of the first block: the pair that the sketches favour most.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([("mark", "ascending"), ("low_block", "ascending"), ("high_block", "ascending"), ("member", "ascending")])
        mark, first, last, block, member, label, size = (table.column(c).to_numpy() for c in ("mark", "low_block", "high_block", "block", "member", "label", "n_shingles"))
        sketches = table.column("sketch").to_pylist()
        changes = (mark[1:] != mark[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
        begins = np.concatenate([[0], np.flatnonzero(changes) + 1, [len(mark)]])
        compared, pairs = set(), set()
        for start, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            ids = member[start:end]
            if (same := (ids.tobytes(), first[start] == last[start])) in compared:  # similar sets share many segments
                continue
            compared.add(same)
            folded, labels, sizes = _folded(sketches[start:end]), label[start:end], size[start:end]
            left, right = np.flatnonzero(block[start:end] == first[start]), np.flatnonzero(block[start:end] == last[start])
            for at in range(0, len(left), 64):
                rows = left[at : at + 64]
                differ = np.bitwise_count(folded[rows][:, None] ^ folded[right][None]).sum(2, dtype=np.int64)
                room = _allowed(sizes[rows][:, None], sizes[right][None], percent) - differ
                room[labels[rows][:, None] == labels[right][None]] = -1
                if nearest:
                    i, j = np.arange(len(rows)), room.argmax(1)
                    i, j = i[room[i, j] >= 0], j[room[i, j] >= 0]
                else:
                    i, j = np.nonzero(room >= 0)
                one, two = ids[rows[i]], ids[right[j]]
                pairs.update(zip(np.minimum(one, two).tolist(), np.maximum(one, two).tolist()))
        yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return compare


def _similar(percent: int, width: int):
    """For mapInArrow: of pairs with both texts, those whose sets reach the threshold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sides = []
                for side in "ab":
                    ids = batch.column(side).to_numpy()
                    distinct, first, place = np.unique(ids, return_index=True, return_inverse=True)
                    found = list(_sets(batch.column(f"text_{side}").take(pa.array(first)), width))
                    sides.append((ids, [m if _identity(m) == i else m[:0] for m, i in zip(found, distinct.tolist())], place))
                linked = []
                for i in range(batch.num_rows):
                    one, two = sides[0][1][sides[0][2][i]], sides[1][1][sides[1][2][i]]
                    at_two = np.minimum(np.searchsorted(two, one), max(len(two) - 1, 0))
                    common = int((two[at_two] == one).sum()) if len(two) else 0
                    linked.append(common > 0 and 100 * common >= percent * (len(one) + len(two) - common))
                keep = np.array(linked, bool)
                yield pa.RecordBatch.from_pydict({"a": sides[0][0][keep], "b": sides[1][0][keep]})

    return rows


def _verified(pairs: DataFrame, vertices: DataFrame, documents: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, decided on the whole texts."""
    return build_table(documents.sparkSession, "links", lambda: _linked(pairs.select("a", "b"), vertices, documents, percent, width))


def _linked(pairs: DataFrame, vertices: DataFrame, documents: DataFrame, percent: int, width: int) -> DataFrame:
    for side in "ba":
        pairs = pairs.join(vertices.select(F.col("vertex").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"size_{side}")), side)
    pairs = materialize(pairs.where(_may_link(percent)("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b"), "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("vertex")).union(pairs.select("b")).distinct().join(vertices, "vertex")
    texts = materialize(documents.select("doc_id", "text").join(wanted.select("vertex", "doc_id"), "doc_id").select("vertex", "text"), "candidate-texts")
    for side in "ba":
        pairs = pairs.join(texts.select(F.col("vertex").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_similar(percent, width), "a long, b long").distinct()


def _pairs_apart(shared: DataFrame, groups: DataFrame, vertices: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) that share a segment, lie in different components and may link by their sketches.

    Similar sets share many segments; of segments with the same members, one is looked at.
    """
    labels = groups.select(F.col("vertex").alias("member"), F.col("component").alias("label"))
    labelled = shared.select("mark", "member").join(labels, "member", "left").withColumn("label", F.coalesce("label", "member"))
    members = [F.bit_xor(F.xxhash64("member", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    torn = (labelled.groupBy("mark").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("rows"), *members)
            .where("low < high").groupBy("rows", "members_0", "members_1").agg(F.min("mark").alias("mark"))
            .select("mark", F.ceil(F.col("rows") / GROUP_BLOCK).cast("int").alias("blocks")))
    apart = labelled.join(torn, "mark").withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
    blocks = (apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low_block", F.least("block", "other")).withColumn("high_block", F.greatest("block", "other"))
              .join(vertices.select(F.col("vertex").alias("member"), "n_shingles", "sketch"), "member"))
    return (blocks.select("mark", "low_block", "high_block", "block", "member", "label", "n_shingles", "sketch")
            .repartition("mark", "low_block", "high_block").mapInArrow(_pairs_in_blocks(percent, nearest), "a long, b long").distinct())


def _sets_and_shared_segments(documents: DataFrame, bands: SizeBands, width: int) -> DataFrame:
    """The set of each document (kind 0, as indexed) and the members of each shared segment (kind 1: mark, member and pivot).

    Most segments belong to one set alone. They are written once, since texts are read only once, and are not in the result.
    """
    indexed = materialize(documents.select("doc_id", "text").mapInArrow(_index_rows(bands, width), MARKS), "all-segments")
    shared = indexed.where("kind = 1").select("id", "value").repartition("id").mapInArrow(_shared_marks, "mark long, member long, pivot long")
    return indexed.where("kind = 0").union(shared.select(F.lit(1), "mark", "member", "pivot", F.lit(None).cast("binary")))


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar n-gram sets: doc_id, n_shingles, component_id.

    Words are runs of bytes other than ASCII white space, A-Z as a-z. A document's set holds its
    distinct runs of ``width`` words, or all its words as one run if it has fewer. Documents link
    when the Jaccard similarity of their sets is at least ``percent`` / 100; component_id is the
    smallest doc_id that links lead to. A document without words (or text) has an empty set and is
    alone. Every input row gives one row; repeated rows give equal ones; other columns are ignored.
    """
    length = F.octet_length("text") / BYTES_PER_WORD
    by_length = documents.where(length >= 1).groupBy(F.floor(F.log2(length) * 4).alias("step")).count().collect()
    bands = SizeBands(percent)
    records: dict[int, int] = {}
    for row in by_length:
        band = bands.band(int(2 ** (row["step"] / 4)))
        records[band] = records.get(band, 0) + row["count"]
    bands = SizeBands(percent, records)

    indexed = build_table(documents.sparkSession, "segment-index", lambda: _sets_and_shared_segments(documents, bands, width))
    sets = indexed.where("kind = 0").select(F.col("id").alias("doc_id"), F.col("value").alias("vertex"), F.col("size").alias("n_shingles"))
    vertices = materialize(indexed.where("kind = 0 and size > 0").groupBy(F.col("value").alias("vertex"))
                           .agg(F.min("id").alias("doc_id"), F.max("size").alias("n_shingles"), F.max("sketch").alias("sketch")), "distinct-sets")
    shared = indexed.where("kind = 1").select(F.col("id").alias("mark"), F.col("value").alias("member"), F.col("size").alias("pivot"))

    pair = [F.least("member", "pivot").alias("a"), F.greatest("member", "pivot").alias("b")]
    links = _verified(shared.where("member <> pivot").select(*pair).distinct(), vertices, documents, percent, width)
    groups = components(links)
    # What the pivots left apart: first each set with its nearest one, then all pairs still in different components.
    for nearest in (True, False):
        more = _verified(_pairs_apart(shared, groups, vertices, percent, nearest), vertices, documents, percent, width)
        if not more.isEmpty():
            links = links.union(more)
            groups = components(links)

    joined = vertices.join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(smallest, "component").select("vertex", "component_id")
    return (sets.join(named, "vertex", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of similar documents.

    Rows of the same doc_id are one document and stay together; rows without one all stay.
    """
    kept = (similar_documents(documents, width, percent).where("doc_id is null or doc_id = component_id")
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by four-word shingles at a Jaccard similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
