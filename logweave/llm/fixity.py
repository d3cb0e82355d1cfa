"""Fixity audit of archived records: Merkle trees over offset ranges, compared between two replicas.

The records of an archive file are hashed. Their hashes, in the order of their offsets, are hashed
together for each range of RANGE bytes, those of FANOUT ranges for each wider range, and so on up to
one root per archive. Two replicas are compared root by root; below, only ranges whose hashes differ
are looked at, down to the records at fault. Ranges are cut by offset, so a lost record changes only
the ranges that held it. Records without an offset are dealt over ranges below 0 by a hash.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

RANGE = 1 << 16
FANOUT = 16


def warc_record() -> Column:
    """A page (url, html) as a WARC response record."""
    body = F.coalesce("html", F.lit(""))
    return F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def archived_pages(pages: DataFrame, content: Column, per_archive: int = 500) -> DataFrame:
    """Length, digest and place of each page's record in archive files of ``per_archive`` page ids.

    Records follow each other by page_id. They are hashed first, so that no page is moved whole.
    """
    records = pages.where("page_id is not null").select(F.floor(F.col("page_id") / per_archive).alias("archive"), F.col("page_id").alias("record_id"), *_measured(content))
    before = Window.partitionBy("archive").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _measured(content: Column) -> tuple[Column, Column]:
    found = F.coalesce(content.cast("binary"), F.lit(b""))
    return F.length(found).cast("long").alias("length"), F.sha2(found, 256).alias("digest")


def record_digests(records: DataFrame) -> DataFrame:
    """The leaves: archive, offset, record_id, length and digest (SHA-256) of each record's content, if ``records`` doesn't have the last two."""
    known = {"length", "digest"} <= set(records.columns)
    return materialize(records.select("archive", "offset", "record_id", *(("length", "digest") if known else _measured(F.col("content")))).distinct(), "record-digests")


def _place() -> Column:
    """A record's offset, or a place below 0 for a record without one."""
    spread = F.pmod(F.xxhash64(F.coalesce(F.col("record_id").cast("string"), F.col("digest"))), F.lit(1 << 20))
    return F.coalesce(F.col("offset").cast("long"), -1 - spread * RANGE)


def _join(one: DataFrame, two: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on the keys, null with null."""
    other = two.withColumnsRenamed({k: f"other_{k}" for k in keys})
    joined = one.join(other, reduce(and_, (F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys)), how)
    if how == "left_semi":
        return joined
    return joined.withColumns({k: F.coalesce(k, f"other_{k}") for k in keys}).drop(*(f"other_{k}" for k in keys))


def _hash_children(nodes: DataFrame, part: str, width: int) -> DataFrame:
    children = F.array_sort(F.collect_list(F.struct(part, "digest")))
    joined = F.concat_ws(";", F.transform(children, lambda c: F.concat_ws(":", c[part].cast("string"), c["digest"])))
    return (nodes.groupBy("archive", F.floor(F.col(part) / width).alias("range")).agg(joined.alias("children"))
            .select("archive", "range", F.sha2("children", 256).alias("digest")))


def merkle_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Range hashes (archive, range, digest) from the narrowest ranges up; the last has wide enough ranges for one root."""
    named = F.sha2(F.concat_ws(":", F.coalesce(F.col("record_id").cast("string"), F.lit("")), "digest"), 256)
    placed = leaves.select("archive", _place().alias("offset"), named.alias("digest"))
    tree = [materialize(_hash_children(placed, "offset", RANGE), "fixity-ranges")]
    for _ in range(levels - 1):
        tree.append(_hash_children(tree[-1], "range", FANOUT))
    return tree


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: archive, offset, record_id, fault, and both lengths and digests.

    Both tables have archive, offset, record_id and content (text or bytes; null is empty), or its length
    and digest instead. A record under another record_id is one missing and one added. fault is
    ``changed``, ``missing`` (not in the replica) or ``added``. Equal replicas, or two empty ones,
    give no rows; exactly repeated records count once; other columns are ignored. A null archive, offset or record_id
    equals a null one. A record with neither offset nor record_id is known by its content alone, so a
    change to it shows as one record missing and one added.
    """
    sides = [record_digests(original), record_digests(replica)]
    furthest = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    levels, width = 1, RANGE
    while width <= furthest:
        levels, width = levels + 1, width * FANOUT
    trees = [merkle_levels(s, levels) for s in sides]
    suspect = None
    for one, two in zip(*(reversed(t) for t in trees)):
        if suspect is not None:
            parents = suspect.select("archive", F.col("range").alias("parent"))
            one, two = (_join(t.withColumn("parent", F.floor(F.col("range") / FANOUT)), parents, ["archive", "parent"], "left_semi").drop("parent") for t in (one, two))
        both = _join(one.withColumnRenamed("digest", "digest_1"), two.withColumnRenamed("digest", "digest_2"), ["archive", "range"], "full")
        suspect = materialize(both.where("not (digest_1 <=> digest_2)").select("archive", "range"), "suspect-ranges")
    nameless = F.when(F.col("offset").isNull() & F.col("record_id").isNull(), F.col("digest"))
    held = [_join(s.withColumn("range", F.floor(_place() / RANGE)), suspect, ["archive", "range"], "left_semi").drop("range").withColumn("nameless", nameless)
            .withColumnsRenamed({"length": f"length_{name}", "digest": f"digest_{name}"}) for s, name in zip(sides, ("original", "replica"))]
    fault = F.when(F.col("digest_replica").isNull(), "missing").when(F.col("digest_original").isNull(), "added").otherwise("changed")
    return (_join(held[0], held[1], ["archive", "offset", "record_id", "nameless"], "full").where("not (digest_original <=> digest_replica)")
            .select("archive", "offset", "record_id", fault.alias("fault"), "length_original", "length_replica", "digest_original", "digest_replica"))
