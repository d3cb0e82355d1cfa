"""Click paths: how often clients go from one page straight to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import logline as L

#: Pages further apart than this belong to different visits.
VISIT_GAP_MINUTES = 30


def page_transitions(requests: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Transitions between page urls: from_url, to_url, transitions, clients.

    Requests count once per (ip, ts, url). A page and the client's next one, ordered by ts, then url,
    are a transition when at most ``gap_minutes`` apart.

    Every client's time is cut into slices as long as the gap. Within a slice, pages are paired by a
    window; the last page of a slice can only be followed by the first of the next, so these two
    are joined. A client with most of the traffic is thus spread over as many tasks as it has slices.
    """
    gap = gap_minutes * 60
    pages = requests.where(L.is_page(F.col("url"))).select("ip", F.unix_seconds("ts").alias("second"), "url").distinct()
    sliced = pages.withColumn("slice", F.floor(F.col("second") / gap))
    along = Window.partitionBy("ip", "slice").orderBy("second", "url")
    # The last page of a slice keeps a null here.
    paired = sliced.withColumn("to_url", F.lead("url").over(along))
    inside = paired.where("to_url is not null").select("ip", F.col("url").alias("from_url"), "to_url")

    place = F.struct("second", "url")
    ends = sliced.groupBy("ip", "slice").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = ends.select(F.col("ip").alias("to_ip"), (F.col("slice") - 1).alias("before"), F.col("first").alias("next"))
    near = F.col("next.second") - F.col("last.second") <= gap
    across = (ends.join(later, (F.col("ip") == F.col("to_ip")) & (F.col("slice") == F.col("before"))).where(near)
              .select("ip", F.col("last.url").alias("from_url"), F.col("next.url").alias("to_url")))

    per_client = inside.unionByName(across).groupBy("from_url", "to_url", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("from_url", "to_url").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("clients"))
