"""Child/parent edge tables and their self-joins.

Edges are (child, parent) strings compared exactly: case, Unicode form and spaces matter, NULL
equals nothing and the empty string equals the empty string.

The two-hop join matches ``a.parent = b.child`` and yields (grandchild = a.child,
grandparent = b.parent). A middle person with many children and many parents makes
in-degree x out-degree rows; repeated edges are therefore collapsed to weighted edges before
any join that only needs counts, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logweave.functions.text import composite_key
from logweave.operators.components import components
from logweave.session import build_table, checkpoint_root, materialize, note_scratch_table, scratch_dir
from logweave.sources.tables import ensure_database
from logweave.sources.lines import delimited_columns

KEY_SEP = ":"


def edge_table(lines: DataFrame, sep: str = " ", null_marker: str = "\\N") -> DataFrame:
    """(child, parent) by position from space-delimited lines; the header line is an ordinary row."""
    return delimited_columns(lines, ["child", "parent"], sep=sep, null_marker=null_marker)


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Every two-hop path as (grandchild, grandparent): a bag, one row per pair of edges.

    Repeated edges are joined once, with their numbers. The joined rows are dealt out evenly before
    each is repeated, so that a frequent middle name, such as the empty one, is no single task's work.
    """
    w = _weighted(edges)
    a = w.select(F.col("child").alias("grandchild"), F.col("parent").alias("_mid"), F.col("w").alias("wa"))
    b = w.select(F.col("child").alias("_mid2"), F.col("parent").alias("grandparent"), F.col("w").alias("wb"))
    pairs = a.join(b, a["_mid"] == b["_mid2"])
    # Few enough repeats per row that one row is no large task either.
    split = pairs.select("grandchild", "grandparent", "wb", F.explode(F.sequence(F.lit(1).cast("bigint"), "wa")).alias("_k"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split.repartition(parts).select("grandchild", "grandparent", F.explode(F.sequence(F.lit(1).cast("bigint"), "wb")).alias("_k")).drop("_k")


def _weighted(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child", "parent").agg(F.count(F.lit(1)).alias("w"))


def two_hop_path_counts(edges: DataFrame) -> DataFrame:
    """Number of two-hop paths per (grandchild, grandparent); a NULL grandparent is its own value.

    Repeated edge lines are first reduced to weights, so the join sees each distinct edge once
    and the count is the sum of weight products.
    """
    w = _weighted(edges)
    a = w.where(F.col("parent").isNotNull()).select(
        F.col("child").alias("grandchild"), F.col("parent").alias("_mid"), F.col("w").alias("wa"))
    b = w.where(F.col("child").isNotNull()).select(
        F.col("child").alias("_mid2"), F.col("parent").alias("grandparent"), F.col("w").alias("wb"))
    return (
        a.join(b, a["_mid"] == b["_mid2"])
        .groupBy("grandchild", "grandparent")
        .agg(F.sum(F.col("wa") * F.col("wb")).cast("bigint").alias("paths"))
    )


def keyed_edges(edges: DataFrame, sep: str = KEY_SEP) -> DataFrame:
    """Keyed edge table: row_key = child || ':' || parent, one row per key, NULL keys rejected.

    Keys are not escaped, so different pairs can share a key; the row then holds the pair with
    the smaller child, then the smaller parent, in byte order.
    """
    keyed = edges.select(composite_key(F.col("child"), F.col("parent"), sep=sep).alias("row_key"), "child", "parent")
    return (
        keyed.where(F.col("row_key").isNotNull())
        .groupBy("row_key")
        .agg(F.min(F.struct("child", "parent")).alias("_p"))
        .select("row_key", "_p.child", "_p.parent")
    )


def two_hop_keyed(keyed: DataFrame, sep: str = KEY_SEP) -> DataFrame:
    """Distinct two-hop pairs keyed by grandchild || ':' || grandparent (a set, not a bag).

    Pairs are deduplicated per key with the smallest (grandchild, grandparent) winning a
    shared key, as a keyed store that keeps one row per key would hold them.
    """
    first = keyed.select(F.col("child").alias("grandchild"), F.col("parent").alias("_mid"))
    second = keyed.select(F.col("child").alias("_mid"), F.col("parent").alias("grandparent"))
    return (
        first.join(second, "_mid").select(composite_key(F.col("grandchild"), F.col("grandparent"), sep=sep).alias("row_key"),
                     "grandchild", "grandparent")
        .where(F.col("row_key").isNotNull())
        .groupBy("row_key")
        .agg(F.min(F.struct("grandchild", "grandparent")).alias("_p"))
        .select("row_key", "_p.grandchild", "_p.grandparent")
    )


def grandchildren_per_ancestor(pairs: DataFrame) -> DataFrame:
    """Distinct grandchildren per grandparent, over keyed two-hop pairs."""
    return pairs.groupBy("grandparent").agg(F.count_distinct("grandchild").alias("grandchildren"))


def children_per_parent(edges: DataFrame) -> DataFrame:
    """Distinct children and edge lines per parent, over edges with both ends present."""
    return (
        edges.where(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .groupBy("parent")
        .agg(F.count_distinct("child").alias("children"), F.count(F.lit(1)).alias("lines"))
    )


def key_collisions(edges: DataFrame, sep: str = KEY_SEP) -> DataFrame:
    """Row keys child:parent formed by two or more distinct pairs (names containing the separator)."""
    return (
        edges.where(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .select("child", "parent").distinct()
        .groupBy(composite_key(F.col("child"), F.col("parent"), sep=sep).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


WORK_DATABASE = "logweave_work"


def _numbered_names(edges: DataFrame) -> DataFrame:
    """Every name in ``edges`` with a number: name, id. Numbers rise with the names in byte order."""
    names = edges.select(F.explode(F.array("child", "parent")).alias("name")).distinct().orderBy("name")
    return materialize(names.withColumn("id", F.monotonically_increasing_id()), "kin-names")


def _replace(rows: DataFrame, names: DataFrame, columns: list[str], old: str, new: str) -> DataFrame:
    """``rows`` with the ``columns`` translated from ``old`` to ``new``, which are name and id or the reverse."""
    for c in columns:
        known = names.select(F.col(old).alias(c), F.col(new).alias("_new"))
        rows = rows.join(known, c).drop(c).withColumnRenamed("_new", c)
    return rows


def ancestor_closure(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (descendant, ancestor) pairs joined by one or more child-to-parent steps, with the
    fewest steps as ``depth``.

    There are far more pairs than names, so the search runs on numbers for the names, which take
    a fraction of the room when pairs are shuffled and stored; the names are put back at the end.
    """
    named = edges.where(F.col("child").isNotNull() & F.col("parent").isNotNull()).select("child", "parent").distinct()
    names = _numbered_names(named)
    pairs = _numbered_closure(_replace(named, names, ["child", "parent"], "name", "id"), max_depth=max_depth)
    return _replace(pairs, names, ["ancestor", "descendant"], "id", "name").select("descendant", "ancestor", "depth")


#: Most generations that one round of the closure climbs.
GENERATIONS_PER_ROUND = 4


def _numbered_closure(edges: DataFrame, people: DataFrame | None = None, max_depth: int | None = None) -> DataFrame:
    """The closure of distinct edges between numbers.

    With ``people`` (descendant), only their pairs are searched, and each of them is its own ancestor at depth 0.

    Breadth-first: in each round the newest pairs are extended by one edge, pairs already known are
    removed with an anti-join, and the rest become the next frontier. Every round reads all known
    pairs, so when few new ones come, it climbs several generations: as many as make up the
    largest frontier so far, which keeps a round's candidates within the size they had before.

    The known pairs live in one Parquet table bucketed by (descendant, ancestor), kept in the
    shared checkpoint folder. Each round appends its new pairs to it, so the lineage is cut every
    round, and the anti-join reads the known pairs in place: only the round's candidates are
    shuffled, never the growing set of known pairs. The next frontier is read back by depth;
    each round's files hold few depths, so Parquet statistics skip the others. Cycles end
    because known pairs are never extended in a later round.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = scratch_dir(spark, "ancestor_closure")
    ensure_database(spark, WORK_DATABASE, f"{checkpoint_root(spark)}/logweave/{WORK_DATABASE}")
    table = f"`{WORK_DATABASE}`.`closure_{run.rsplit('/', 1)[-1]}`"
    note_scratch_table(table)
    e = edges.select(F.col("child").alias("_c"), F.col("parent").alias("_p")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if people is None:
            depth, first = 1, e.select(F.col("_c").alias("descendant"), F.col("_p").alias("ancestor"))
        else:
            depth, first = 0, people.select("descendant", F.col("descendant").alias("ancestor"))
        first = first.withColumn("depth", F.lit(depth).cast("bigint"))
        first.write.bucketBy(buckets, "descendant", "ancestor").option("path", run).saveAsTable(table)
        newest = largest = 1
        while newest and (max_depth is None or depth < max_depth):
            known = spark.table(table)
            climb = min(largest // newest, GENERATIONS_PER_ROUND, GENERATIONS_PER_ROUND if max_depth is None else max_depth - depth)
            step, steps = known.where(F.col("depth") == depth), []
            for _ in range(climb):
                depth += 1
                step = (
                    step.join(e, step["ancestor"] == e["_c"])
                    .select("descendant", F.col("_p").alias("ancestor"))
                    .distinct()
                    .withColumn("depth", F.lit(depth).cast("bigint"))
                )
                if climb > 1:  # Each step is read for the next one and again for the round.
                    step = step.persist(StorageLevel.MEMORY_AND_DISK)
                steps.append(step)
            reached = step
            if climb > 1:
                reached = reduce(DataFrame.unionByName, steps).groupBy("descendant", "ancestor").agg(F.min("depth").alias("depth"))
            # The next frontier's size is observed while the round is written: no extra job to test emptiness.
            found = Observation()
            (
                reached.join(known.select("descendant", "ancestor"), ["descendant", "ancestor"], "left_anti")
                .select("descendant", "ancestor", "depth")
                .observe(found, F.count_if(F.col("depth") == depth).alias("n"))
                .write.insertInto(table)
            )
            for step in steps:
                step.unpersist()
            newest = found.get["n"]
            largest = max(largest, newest)
    finally:
        e.unpersist()
    return spark.table(table)


def families(edges: DataFrame) -> DataFrame:
    """Everyone's family: person, family and members.

    A family is all names linked by any chain of (child, parent) rows; its name is its smallest. Null and
    empty names link nobody, and a name without links is a family of one.
    """
    named = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("child", "parent")]
    known = edges.select(*named).distinct()
    links = materialize(known.where("child <> parent").select(F.least("child", "parent").alias("a"), F.greatest("child", "parent").alias("b")).distinct(), "kin-links")
    names = known.select(F.explode(F.array("child", "parent")).alias("person")).where("person is not null").distinct()
    grouped = names.join(components(links), F.col("person") == F.col("vertex"), "left").select("person", F.coalesce("component", "person").alias("component"))
    grouped = materialize(grouped, "kin-components")
    sizes = grouped.groupBy("component").agg(F.min("person").alias("family"), F.count(F.lit(1)).alias("members"))
    return grouped.join(sizes, "component").select("person", "family", "members")


def related_parents(edges: DataFrame) -> DataFrame:
    """Couples with common ancestors: parent_a, parent_b, children, distance, ancestors and nearest.

    A couple is two names that are both parents of one child. Everyone is their own ancestor at distance 0,
    so a parent can be the other one's ancestor. distance is the fewest steps from both up to one common
    ancestor, ancestors the number of those at that distance, and nearest the smallest of them. Null and
    empty names are left out; cycles are followed once.
    """
    return build_table(edges.sparkSession, "related-parents", lambda: _related_parents(edges))


def _related_parents(edges: DataFrame) -> DataFrame:
    named = materialize(edges.where("child <> '' and parent <> ''").select("child", "parent").distinct(), "kin-named")
    # Numbers stand for the names until the end; they rise with them, so the smallest number is the smallest name.
    names = _numbered_names(named)
    known = materialize(_replace(named, names, ["child", "parent"], "name", "id"), "kin-records")
    other = known.select("child", F.col("parent").alias("parent_b"))
    couples = (known.withColumnRenamed("parent", "parent_a").join(other, "child").where("parent_a < parent_b")
               .groupBy("parent_a", "parent_b").agg(F.count(F.lit(1)).alias("children")))
    couples = materialize(couples, "kin-couples")

    parents = couples.select(F.explode(F.array("parent_a", "parent_b")).alias("descendant")).distinct()
    # Whoever stands in a parent's lineage has children too, so records of people without any lead nowhere.
    upward = known.join(known.select(F.col("parent").alias("child")).distinct(), "child", "left_semi")
    lineage = _numbered_closure(upward, people=parents)

    of_a = lineage.select(F.col("descendant").alias("parent_a"), "ancestor", F.col("depth").alias("up_a"))
    of_b = lineage.select(F.col("descendant").alias("parent_b"), "ancestor", F.col("depth").alias("up_b"))
    shared = couples.join(of_a, "parent_a").join(of_b, ["parent_b", "ancestor"])
    by_distance = (shared.groupBy("parent_a", "parent_b", "children", (F.col("up_a") + F.col("up_b")).alias("distance"))
                   .agg(F.count(F.lit(1)).alias("ancestors"), F.min("ancestor").alias("nearest")))
    related = (by_distance.groupBy("parent_a", "parent_b", "children").agg(F.min(F.struct("distance", "ancestors", "nearest")).alias("found"))
               .select("parent_a", "parent_b", "children", "found.*"))
    return _replace(related, names, ["parent_a", "parent_b", "nearest"], "id", "name").select(related.columns)
