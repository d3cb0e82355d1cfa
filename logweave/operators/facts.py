"""The keyed request fact table: row keys, upserts, current state and merges.

A fact row is keyed by ``ip || visit_time || url`` with no separator, so requests of one client
for one url in one second share a row. Upserts are expressed as a union followed by one
grouped reduction per key (``max_by`` over an ordering), which aggregates map-side and needs a
single shuffle on the key whatever the sizes of the two sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import composite_key

FACT_VALUES = ["ip", "visit_time", "status", "method", "url", "query"]
FACT_COLUMNS = ["row_key", *FACT_VALUES]
KEY_PARTS = ["ip", "visit_time", "url"]


def fact_row_key() -> Column:
    """ip || visit_time || url, no separator; NULL when a part is NULL."""
    return composite_key(F.col("ip"), F.col("visit_time"), F.col("url"))


def fact_part(buckets: int = 1) -> Column:
    """The part of the stored fact table that a row key belongs to: the local day in the key, in ``buckets`` pieces.

    Keys of one batch share few days, so a batch touches few parts.
    """
    day = F.regexp_extract("row_key", r"([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{1,2}:", 1)
    return F.concat(day, F.lit("_"), F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("string"))


def with_fact_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("row_key", fact_row_key())


def latest_per_key(rows: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str]) -> DataFrame:
    """One row per key holding all ``values`` of the row with the greatest ``order``.

    All values come from one row, nulls included. Rows with a NULL key are dropped, as a keyed
    store would reject them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_w")
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        rows.where(cond)
        .groupBy(*keys)
        .agg(winner)
        .select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])
    )


def keyed_upsert(current: DataFrame, updates: DataFrame, key: str, values: Sequence[str],
                 order: Sequence[str] = ()) -> DataFrame:
    """Insert new keys and overwrite existing ones; updates win over the current rows.

    Within the updates, the row with the greatest ``order`` wins, then the greatest values, so
    the result is deterministic.
    """
    prio = "_upsert_prio"
    cols = [key, *values]
    a = current.select(*cols, *[F.lit(None).cast(updates.schema[o].dataType).alias(o) for o in order],
                       F.lit(0).alias(prio))
    b = updates.select(*cols, *order, F.lit(1).alias(prio))
    return latest_per_key(a.unionByName(b), key, [prio, *order, *values], values)


def request_facts(requests: DataFrame, order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Rebuild the fact table from requests read as one batch: one row per row_key.

    When several requests share a key (a double write, or a POST after a GET in the same
    second), the values of the row all come from the last of them in ``order``.

    Rows are grouped by the parts of the key, so that long urls are shuffled once. The parts hold no
    spaces but the one in ``visit_time``, whose ends are of fixed form, so different parts never
    join to the same key.
    """
    latest = latest_per_key(requests, KEY_PARTS, list(order), ["status", "method", "query"])
    return latest.select(fact_row_key().alias("row_key"), *FACT_VALUES)


def facts_by_batch(requests: DataFrame) -> DataFrame:
    """One row per key and batch of requests with a ``batch_id``: the key's parts, batch_id, and the values of the batch's last line with the key.

    Rows are dealt out and sorted by ``key_hash`` before the key's parts, whose texts begin alike and are slow to
    compare. :func:`newest_facts` then needs no further shuffle.
    """
    dealt = requests.withColumn("key_hash", F.xxhash64(*KEY_PARTS)).repartition("key_hash")
    return latest_per_key(dealt, ["key_hash", *KEY_PARTS, "batch_id"], ["line_no"], ["status", "method", "query"])


def newest_facts(facts: DataFrame) -> DataFrame:
    """One fact row per key from :func:`facts_by_batch`, with the newest ``batch_id`` that has the key, whose values it takes, and the ``first_batch`` that has it."""
    newest = F.max_by(F.struct("status", "method", "query", "batch_id"), "batch_id").alias("_w")
    return facts.groupBy("key_hash", *KEY_PARTS).agg(newest, F.min("batch_id").alias("first_batch")).select(
        "first_batch", "ip", "visit_time", "url", "_w.*").withColumn("row_key", fact_row_key())


def fact_store_current(store: DataFrame) -> DataFrame:
    """Current state of a versioned keyed store: per key, each cell from the newest version
    where that cell is not NULL; ``written_at`` is the key's newest version."""
    cells = []
    for v in FACT_VALUES:
        # max_by skips rows whose ordering is NULL, so NULL cells never win.
        newest = F.when(F.col(v).isNotNull(), F.col("written_at"))
        cells.append(F.max_by(F.col(v), newest).alias(v))
    return store.groupBy("row_key").agg(*cells, F.max("written_at").alias("written_at")).select(
        *FACT_COLUMNS, "written_at"
    )


def log_fact_merge(store_current: DataFrame, log_requests: DataFrame,
                   order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Merge log requests, as one batch newer than every stored version, into the current store.

    A key found in the log takes its values from one of its log requests and ``from_log`` is
    true; any other key keeps its stored row, nulls included.
    """
    o = list(order)
    log_rows = with_fact_key(log_requests).select(
        *FACT_COLUMNS, *[F.col(c) for c in o], F.lit(True).alias("from_log"))
    store_rows = store_current.select(
        *FACT_COLUMNS,
        *[F.lit(None).cast(log_rows.schema[c].dataType).alias(c) for c in o],
        F.lit(False).alias("from_log"),
    )
    return latest_per_key(store_rows.unionByName(log_rows), "row_key", ["from_log", *o],
                          [*FACT_VALUES, "from_log"]).select(*FACT_COLUMNS, "from_log")


def fact_key_conflicts(requests: DataFrame) -> DataFrame:
    """Row keys held by requests that differ in method, status or query, which the keyed table
    collapses into one row."""
    triple = F.struct("method", "status", "query")
    return (
        with_fact_key(requests)
        .where(F.col("row_key").isNotNull())
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct(triple).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def surrogate_key(*cols: str) -> Column:
    """A stable row key for appended results, so that a replayed batch rewrites the same rows."""
    return surrogate_key_of(*[F.col(c) for c in cols])


def surrogate_key_of(*cols: Column) -> Column:
    """md5 of the values joined by ':'; the same inputs always give the same key."""
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
