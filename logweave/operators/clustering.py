"""Two-means clustering of client feature vectors.

Training starts from Spark ML's k-means (k-means|| seeding, Lloyd iterations on the executors)
and then runs exact Lloyd steps as DataFrame aggregations until the assignment is a fixed
point. Only the two centres, their sizes and the cost ever reach the driver.

At the fixed point these laws hold:

* every client belongs to its nearer centre, ties going to cluster 0;
* every centre is the mean of its clients;
* cluster 1 is the centre with the larger ``active_hours`` (ties: larger ``page_ratio``), so
  cluster 1 is the more crawler-like group. The label is relative: k-means also splits a batch
  without crawlers.

A batch with one distinct vector has one cluster, 0, and cost 0; a batch without vectors has
no model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.features import FEATURE_COLUMNS
from logweave.session import small_table

# Spark ML runs at most this many Lloyd iterations, as the original job asked for.
MAX_ITER = 50
SEED = 42
_REL_TOL = 1e-12


@dataclass
class TwoMeansModel:
    """Centres (indexed by cluster id), their sizes and the within-cluster cost."""

    columns: list[str]
    centres: list[tuple[float, ...]] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    cost: float = 0.0

    @property
    def k(self) -> int:
        return len(self.centres)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``cluster``: the nearer centre, ties to cluster 0."""
        return features.withColumn("cluster", cluster_of(self.centres, self.columns))

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, *[float(v) for v in c], int(n)) for i, (c, n) in enumerate(zip(self.centres, self.sizes))]
        schema = "cluster int, " + ", ".join(f"{c} double" for c in self.columns) + ", size bigint"
        return spark.createDataFrame(rows, schema)


def _sq_dist(centre: Sequence[float | Column], columns: Sequence[str]) -> Column:
    terms = [(F.col(c).cast("double") - (v if isinstance(v, Column) else F.lit(float(v)))) ** 2 for c, v in zip(columns, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def cluster_of(centres: Sequence[Sequence[float]], columns: Sequence[str]) -> Column:
    """Index of the nearest centre, the lower index winning ties; 0 when there is one centre."""
    if len(centres) <= 1:
        return F.lit(0)
    d0 = _sq_dist(centres[0], columns)
    d1 = _sq_dist(centres[1], columns)
    return F.when(d1 < d0, F.lit(1)).otherwise(F.lit(0))


def _order_columns(columns: Sequence[str]) -> list[Column]:
    """Sort key of the least crawler-like vector first: fewest hours, smallest page share, resources."""
    out = []
    if "active_hours" in columns:
        out.append(F.col("active_hours").alias("k_hours"))
    if "page_ratio" in columns:
        out.append(F.col("page_ratio").alias("k_ratio"))
    if "has_resource" in columns:
        out.append((-F.col("has_resource")).alias("k_res"))
    return out or [F.lit(0).alias("k0")]


def _order_key(centre: Sequence[float], columns: Sequence[str]) -> tuple:
    v = dict(zip(columns, centre))
    return (v.get("active_hours", 0.0), v.get("page_ratio", 0.0), -v.get("has_resource", 0.0))


def _lloyd_step(vec: DataFrame, centres, columns) -> tuple[list[tuple[float, ...]], list[int], float]:
    """Assign to the given centres, then return the means, sizes and cost of that assignment.

    One global aggregation with per-cluster conditional sums: no shuffle, one row back.
    """
    cl = cluster_of(centres, columns)
    d0 = _sq_dist(centres[0], columns)
    d1 = _sq_dist(centres[1], columns)
    aggs = [F.sum(F.least(d0, d1)).alias("d")]
    for i in (0, 1):
        aggs.append(F.count_if(cl == i).alias(f"n{i}"))
        aggs += [F.sum(F.when(cl == i, F.col(c))).alias(f"s{i}_{c}") for c in columns]
    r = vec.agg(*aggs).collect()[0]
    means, sizes = [], []
    for i in (0, 1):
        n = int(r[f"n{i}"])
        sizes.append(n)
        means.append(tuple(float(r[f"s{i}_{c}"]) / n for c in columns) if n else None)
    return means, sizes, float(r["d"] or 0.0)


def _close(a, b) -> bool:
    return all(abs(x - y) <= _REL_TOL * (1.0 + abs(x) + abs(y)) for x, y in zip(a, b))


def fit_two_means(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, max_iter: int = MAX_ITER,
                  seed: int = SEED, init: str = "k-means||") -> TwoMeansModel:
    """Fit Euclidean 2-means on the unscaled ``columns`` of ``features``.

    ``init="k-means||"`` seeds and trains with Spark ML's k-means; ``init="farthest"`` seeds
    with the least crawler-like vector and the vector farthest from it, which costs one pass
    instead of a training run and suits many small batches. Either way the exact Lloyd steps
    that follow, however many it takes, bring the model to a fixed point.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    columns = list(columns)
    base = features.select(*[F.col(c).cast("double").alias(c) for c in columns])
    # Count and per-column range in one pass: no rows, or one distinct vector, need no training.
    order = _order_columns(columns)
    r = base.agg(F.count(F.lit(1)).alias("n"),
                 *[F.min(c).alias(f"lo_{c}") for c in columns],
                 *[F.max(c).alias(f"hi_{c}") for c in columns],
                 F.min(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in columns])).alias("first")).collect()[0]
    vec = base
    if init != "farthest" and r["n"]:
        # Spark ML's seeded k-means|| depends on how rows are laid out. A canonical layout
        # (hash-partitioned by the vector into the session's number of shuffle partitions, sorted
        # within them) makes the fit independent of the plan that produced the
        # features, so every job that fits the same clients reaches the same model. Equal
        # vectors are interchangeable. The farthest seeding depends on values only.
        parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        vec = vec.repartition(parts, *columns).sortWithinPartitions(*columns)
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if r["n"] == 0:
            return TwoMeansModel(columns)
        if all(r[f"lo_{c}"] == r[f"hi_{c}"] for c in columns):
            return TwoMeansModel(columns, [tuple(float(r[f"lo_{c}"]) for c in columns)], [int(r["n"])], 0.0)

        if init == "farthest":
            centres = _farthest_pair(vec, columns, tuple(float(r["first"][f"v_{c}"]) for c in columns))
        else:
            assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(vec)
            km = KMeans(k=2, maxIter=max_iter, seed=seed, featuresCol="features").fit(assembled)
            centres = [tuple(float(x) for x in c) for c in km.clusterCenters()]
            if len(centres) < 2:
                centres = _farthest_pair(vec, columns, centres[0] if centres else None)
        centres.sort(key=lambda c: _order_key(c, columns))

        before = float("inf")
        while True:
            means, sizes, cost = _lloyd_step(vec, centres, columns)
            if means[0] is not None and means[1] is not None and all(
                    _close(a, b) for a, b in zip(means, centres)):
                # Fixed point: the centres are the means of the clients nearest to them.
                return TwoMeansModel(columns, means, sizes, cost)
            if cost > before * (1 + _REL_TOL):
                raise RuntimeError("two-means does not settle: a step raised the cost")
            before = cost
            if means[0] is None or means[1] is None:
                kept = means[0] if means[0] is not None else means[1]
                means, before = _farthest_pair(vec, columns, kept), float("inf")
            centres = sorted(means, key=lambda c: _order_key(c, columns))
    finally:
        vec.unpersist()


def _farthest_pair(vec: DataFrame, columns, start) -> list[tuple[float, ...]]:
    """Seed two centres: ``start`` (or the first vector) and the vector farthest from it."""
    if start is None:
        r = vec.orderBy(*columns).limit(1).collect()[0]
        start = tuple(float(r[c]) for c in columns)
    r = vec.orderBy(_sq_dist(start, columns).desc(), *columns).limit(1).collect()[0]
    return [tuple(start), tuple(float(r[c]) for c in columns)]


def fit_two_means_by(features: DataFrame, by: str, columns: Sequence[str] = FEATURE_COLUMNS) -> dict[int, TwoMeansModel]:
    """Fit 2-means to each group of ``by`` on its own, all groups at once: the models by group.

    Every model is that of :func:`fit_two_means` with ``init="farthest"``. Equal vectors are counted first,
    and each step is one aggregation over the groups that have not settled, so the number of jobs is
    that of the slowest group. The driver holds the centres, two per group.
    """
    columns = list(columns)
    vec = (features.groupBy(by, *[F.col(c).cast("double").alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("_n"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        first = vec.groupBy(by).agg(F.min(F.struct(*_order_columns(columns), *[F.col(c).alias(f"v_{c}") for c in columns])).alias("first"), F.sum("_n").alias("size"))
        far = _sq_dist([F.col(f"first.v_{c}") for c in columns], columns)
        farthest = F.max_by(F.struct(*columns), F.struct(far, *[-F.col(c) for c in columns])).alias("last")
        models, centres = {}, {}
        for r in vec.join(first, by).groupBy(by, "first", "size").agg(farthest).collect():
            ends = [tuple(r["first"][f"v_{c}"] for c in columns), tuple(r["last"])]
            if ends[0] == ends[1]:
                models[r[by]] = TwoMeansModel(columns, ends[:1], [r["size"]], 0.0)
            else:
                centres[r[by]] = sorted(ends, key=lambda c: _order_key(c, columns))
        before: dict[int, float] = {}
        while centres:
            for group, means, sizes, cost in _lloyd_steps(vec, centres, by, columns):
                if all(_close(a, b) for a, b in zip(means, centres[group])):
                    models[group] = TwoMeansModel(columns, means, sizes, cost)
                    del centres[group]
                    continue
                if cost > before.get(group, float("inf")) * (1 + _REL_TOL):
                    raise RuntimeError("two-means does not settle: a step raised the cost")
                before[group], centres[group] = cost, sorted(means, key=lambda c: _order_key(c, columns))
        return models
    finally:
        vec.unpersist()


def _lloyd_steps(vec: DataFrame, centres: dict[int, list[tuple[float, ...]]], by: str, columns: Sequence[str]) -> list[tuple]:
    """One step of each group in ``centres``: the group, and the means, sizes and cost of its assignment.

    With different centres that are vectors or means of their clusters, no cluster gets empty.
    """
    near, d0, d1 = _near_centre(columns)
    sums = [F.sum(F.least(d0, d1) * F.col("_n")).alias("d")]
    for i in (0, 1):
        n = F.when(near == i, F.col("_n")).otherwise(0)
        sums += [F.sum(n).alias(f"n{i}"), *[F.sum(n * F.col(c)).alias(f"s{i}_{c}") for c in columns]]
    rows = vec.join(F.broadcast(_centres_by(vec.sparkSession, centres, by, columns)), by).groupBy(by).agg(*sums).collect()
    return [(r[by], [tuple(r[f"s{i}_{c}"] / r[f"n{i}"] for c in columns) for i in (0, 1)], [r["n0"], r["n1"]], r["d"]) for r in rows]


def _centres_by(spark: SparkSession, centres: dict[int, list[tuple[float, ...]]], by: str, columns: Sequence[str]) -> DataFrame:
    """One row per group with both centres; the second is NaN, to which nothing is nearer, in a group with one."""
    rows = [(group, *places[0], *(places[1] if len(places) > 1 else [float("nan")] * len(columns))) for group, places in centres.items()]
    return small_table(spark, rows, ", ".join([f"{by} bigint", *[f"_c{i}_{c} double" for i in (0, 1) for c in columns]]))


def _near_centre(columns: Sequence[str]) -> tuple[Column, Column, Column]:
    """The nearer of a row's own two centres, ties going to 0, and the squared distances to both."""
    d0, d1 = (_sq_dist([F.col(f"_c{i}_{c}") for c in columns], columns) for i in (0, 1))
    return F.when(d1 < d0, 1).otherwise(0), d0, d1


def assign_by(features: DataFrame, models: dict[int, TwoMeansModel], by: str, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add ``cluster``, the nearer centre of the row's group; rows of groups without a model are dropped."""
    places = _centres_by(features.sparkSession, {group: m.centres for group, m in models.items()}, by, columns)
    return features.join(F.broadcast(places), by).select(*features.columns, _near_centre(columns)[0].alias("cluster"))


def cluster_cost(features: DataFrame, model: TwoMeansModel) -> DataFrame:
    """One row: the sum of squared distances from each vector to its assigned centre."""
    if model.k == 0:
        return features.sparkSession.createDataFrame([(0.0,)], "cost double")
    cl = cluster_of(model.centres, model.columns)
    d = _sq_dist(model.centres[0], model.columns)
    if model.k > 1:
        d = F.when(cl == 1, _sq_dist(model.centres[1], model.columns)).otherwise(d)
    return features.agg(F.coalesce(F.sum(d), F.lit(0.0)).alias("cost"))
