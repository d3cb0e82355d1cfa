"""Crawler features for any range of days from stored daily summaries.

A summary holds what can be merged: a sketch of a client's distinct pages, a mask of its hours with
page requests and whether it requested a resource. Another summary per day holds all clients' pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import logline as L

#: Sketch sizes as powers of two: errors are about 1.1% for a client and 0.4% for all pages.
CLIENT_LG_K = 13
TOTAL_LG_K = 16


def _local_date() -> Column:
    return F.to_date(F.substring_index("visit_time", " ", 1))


def client_days(requests: DataFrame) -> DataFrame:
    """One summary per client and local date: day, ip, pages, hours, resource."""
    page = L.is_page(F.col("url"))
    return requests.groupBy(_local_date().alias("day"), "ip").agg(
        F.hll_sketch_agg(F.when(page, F.col("url")), CLIENT_LG_K).alias("pages"),
        F.bit_or(F.when(page, L.hour_bit(F.col("hour")))).alias("hours"),
        F.max((~page).cast("int")).alias("resource"))


def page_days(requests: DataFrame) -> DataFrame:
    """One summary per local date with page requests: day, pages."""
    return requests.where(L.is_page(F.col("url"))).groupBy(_local_date().alias("day")).agg(F.hll_sketch_agg("url", TOTAL_LG_K).alias("pages"))


def features_of_days(clients: DataFrame, pages: DataFrame, ends: DataFrame, days: int = 7) -> DataFrame:
    """Features of each client with page requests over the ``days`` days up to each day of ``ends``: day, ip, page_ratio, has_resource, active_hours.

    A summary counts for every range that it falls in. has_resource and active_hours are exact; the
    page ratio is that of two sketches.
    """
    covered = lambda table: table.withColumn("end", F.explode(F.sequence("day", F.date_add("day", days - 1)))).drop("day").withColumnRenamed("end", "day").join(ends.select("day").distinct(), "day")
    totals = covered(pages).groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("total"))
    merged = covered(clients).groupBy("day", "ip").agg(F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("own"), F.bit_or("hours").alias("hours"), F.max("resource").alias("has_resource"))
    return merged.where("hours is not null").join(totals, "day").select(
        "day", "ip", (F.col("own") / F.col("total")).alias("page_ratio"), "has_resource", F.bit_count("hours").cast("bigint").alias("active_hours"))
