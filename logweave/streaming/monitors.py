"""Reports that follow a log stream batch by batch.

A monitor is given to :class:`LogStreamJob`; for each micro-batch it gets the parsed requests with their
``batch_id``, the range of batches, and the micro-batch's number, and writes tables of its own. What it
carries on is stored by each micro-batch and read by the next, so one that is run again starts from the
same state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators import features as FE


class ModelDrift:
    """One two-centre crawler model for the whole stream, in the table ``centres``.

    The first batch with two different clients gives the centres: its least and its most crawler-like
    client. From then on each batch's clients join the nearer centre, which moves to the mean of its
    old place, at half its old weight, and theirs. ``shift`` is how far it moved; batches without page
    requests carry the model on with a null shift.

    Each batch starts from the centres of the one before, so the steps can only be made in turn. Spark
    first reduces a batch to its different vectors, which are few however many clients it has, with their
    numbers; one task then reads them batch by batch and keeps nothing but the two centres.
    """

    tables = {"centres": "batch_id bigint, cluster int, page_ratio double, has_resource double, active_hours double, weight double, clients bigint, shift double"}

    def run(self, job, requests: DataFrame, batches: range, micro_batch: int) -> None:
        columns = FE.FEATURE_COLUMNS
        vectors = FE.client_features_by(requests, ["batch_id"]).groupBy("batch_id", *[F.col(c).cast("double").alias(c) for c in columns]).agg(F.count(F.lit(1)).cast("double").alias("n"))
        came = vectors.groupBy("batch_id").agg(F.collect_list(F.array(*columns, "n")).alias("vectors"))
        every = job.spark.range(batches.start, batches.stop).select(F.col("id").alias("batch_id")).join(came, "batch_id", "left")
        before = job.table("centres").where(F.col("batch_id") == batches.start - 1).orderBy("cluster").collect()
        centres = np.array([[r[c] for c in columns] for r in before])
        weights = np.array([r["weight"] for r in before])

        def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            places, weight = centres, weights
            for frame in frames:
                rows = []
                for batch_id, found in zip(frame["batch_id"], frame["vectors"]):
                    found = np.array([list(v) for v in found]) if found is not None else np.empty((0, 4))
                    places, weight, clients, shift = _moved(places, weight, found[:, :3], found[:, 3])
                    rows += [(batch_id, i, *places[i], weight[i], clients[i], shift[i]) for i in range(len(places))]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in self.tables["centres"].split(",")])

        job.write_batch(every.repartition(1).sortWithinPartitions("batch_id").mapInPandas(follow, self.tables["centres"]), "centres")


def _moved(places: np.ndarray, weight: np.ndarray, vectors: np.ndarray, n: np.ndarray) -> tuple:
    """The centres after a batch with ``n`` clients at each of the ``vectors``: places, weights, clients and shifts."""
    if not len(places) and len(vectors) > 1:
        ratio, resource, hours = vectors.T
        order = np.lexsort((resource, ratio, hours))
        places, weight = vectors[order[[0, -1]]], np.zeros(2)
    if not len(places) or not len(vectors):
        return places, weight, [0, 0], [None, None]
    far = ((vectors[:, None] - places) ** 2).sum(axis=2)
    joined = n[:, None] * np.stack([far[:, 1] >= far[:, 0], far[:, 1] < far[:, 0]], axis=1)
    clients, kept = joined.sum(axis=0), weight / 2
    total = (kept + clients)[:, None]
    moved = np.where(clients[:, None] > 0, (places * kept[:, None] + joined.T @ vectors) / np.where(total > 0, total, 1), places)
    return moved, kept + clients, clients.astype(int), np.sqrt(((moved - places) ** 2).sum(axis=1))


class LateRequests:
    """Hourly request counts that are closed in time, and the requests that come too late for them.

    An hour is closed for a batch when it ended ``delay_hours`` before the latest request of all earlier
    batches. Its count is then written to ``closed_hours`` and forgotten; requests for it that still
    arrive are listed in ``late_requests``. Only open hours are carried on, in the folder ``open_hours``.
    """

    tables = {
        "late_requests": "batch_id bigint, file_name string, line_no bigint, ip string, ts timestamp, url string, watermark timestamp",
        "closed_hours": "batch_id bigint, hour timestamp, requests bigint",
    }
    _open = "hour bigint, requests bigint, latest bigint"

    def __init__(self, delay_hours: int = 24):
        self.delay = delay_hours * 3600

    def run(self, job, requests: DataFrame, batches: range, micro_batch: int) -> None:
        # The state of the micro-batch before is kept until this one's has been written.
        folder = lambda number: f"{job.path('open_hours')}/{number % 2}"
        held = job.spark.read.schema(self._open).parquet(folder(micro_batch - 1)) if micro_batch else job.spark.createDataFrame([], self._open)
        latest = held.agg(F.max("latest")).first()[0]

        second = F.unix_seconds("ts")
        timed = requests.withColumns({"second": second, "hour": F.floor(second / 3600) * 3600})
        # One row per batch: the latest request of all earlier ones, less the delay.
        ends = job.spark.range(batches.start, batches.stop).select(F.col("id").alias("batch_id")).join(timed.groupBy("batch_id").agg(F.max("second").alias("end")), "batch_id", "left")
        earlier = F.max("end").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
        marks = ends.select("batch_id", (F.greatest(earlier, F.lit(latest).cast("bigint")) - self.delay).alias("mark")).persist()
        closed = F.coalesce(F.col("hour") + 3600 <= F.col("mark"), F.lit(False))

        marked = timed.join(F.broadcast(marks), "batch_id")
        job.write_batch(marked.where(closed).select("batch_id", "file_name", "line_no", "ip", "ts", "url", F.timestamp_seconds("mark").alias("watermark")), "late_requests")
        came = marked.where(~closed).groupBy("hour").agg(F.count(F.lit(1)).alias("requests"), F.max("second").alias("latest"))
        # A row without an hour carries the latest time when no hour is open.
        last = held.select(F.lit(None).cast("bigint").alias("hour"), F.lit(0).cast("bigint").alias("requests"), "latest")
        counts = held.where("hour is not null").unionByName(came).unionByName(last).groupBy("hour").agg(F.sum("requests").alias("requests"), F.max("latest").alias("latest"))
        # Marks never fall, so an hour is closed by the first batch whose mark has reached its end.
        steps = marks.where("mark is not null").groupBy("mark").agg(F.min("batch_id").alias("batch_id"))
        ended = counts.join(F.broadcast(steps), closed, "left").groupBy("hour", "requests", "latest").agg(F.min("batch_id").alias("batch_id")).persist()
        job.write_batch(ended.where("batch_id is not null").select("batch_id", F.timestamp_seconds("hour").alias("hour"), "requests"), "closed_hours")
        # Of closed hours only the latest time is kept.
        still = ended.select(F.when(F.col("batch_id").isNull(), F.col("hour")).alias("hour"), F.when(F.col("batch_id").isNull(), F.col("requests")).otherwise(0).alias("requests"), "latest")
        still.groupBy("hour").agg(F.sum("requests").alias("requests"), F.max("latest").alias("latest")).write.mode("overwrite").parquet(folder(micro_batch))
        ended.unpersist()
        marks.unpersist()
