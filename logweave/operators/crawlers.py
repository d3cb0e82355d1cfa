"""Reports on crawler-like clients: their agents, their share of the traffic, their busiest minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import logline as L
from logweave.operators import accesslog as A

ROBOTS_URL = "/robots.txt"


def _declared() -> Column:
    return F.col("url") == ROBOTS_URL


def agent_profile(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Requests and robots.txt fetches per agent of the ``clients``: ip, agent, requests, robots_requests.

    An agent written with raw spaces makes its line longer than the usual fields; it is read back
    whole, since the fields after it are known. Requests are counted before they are joined.
    """
    classified = A.classify_lines(A.drop_staging(lines)).where(F.col("kind") == A.KIND_REQUEST)
    counted = classified.groupBy("ip", L.agent(L.fields(F.col("line"))).alias("agent")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(_declared()).alias("robots_requests"))
    return counted.join(clients.select("ip"), "ip", "left_semi")


def page_readership(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """Who requests each page: url, requests, crawler_requests, reader_requests, readers.

    Requests are reduced to one row per page and client before the labels are joined.
    """
    visits = requests.where(L.is_page(F.col("url"))).groupBy("url", "ip").agg(F.count(F.lit(1)).alias("n"))
    crawler = F.col("cluster") == 1
    return visits.join(labelled, "ip").groupBy("url").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(crawler, F.col("n")).otherwise(0)).alias("crawler_requests"),
        F.sum(F.when(crawler, 0).otherwise(F.col("n"))).alias("reader_requests"),
        F.count_if(~crawler).alias("readers"))


def label_agreement(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """How well the labels match clients that fetch robots.txt: one row of counts, precision and recall."""
    declared = requests.where(_declared()).select("ip", F.lit(True).alias("declared")).distinct()
    crawler, said = F.col("cluster") == 1, F.col("declared").isNotNull()
    counts = labelled.join(declared, "ip", "left").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(crawler).alias("labelled"),
        F.count_if(said).alias("declared"), F.count_if(crawler & said).alias("agreed"))
    return counts.select("*", F.try_divide("agreed", "labelled").alias("precision"), F.try_divide("agreed", "declared").alias("recall"))


def peak_minute(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Each client's largest number of distinct requests within ``seconds``, and when it first began.

    Repeated lines count once. The window runs over one row per client and second, so a busy client
    costs no more rows than the log has seconds.
    """
    per_second = (requests.select("ip", "ts", "url").distinct()
                  .groupBy("ip", F.unix_seconds("ts").alias("second")).agg(F.count(F.lit(1)).alias("n")))
    ahead = Window.partitionBy("ip").orderBy("second").rangeBetween(0, seconds - 1)
    best = F.max(F.struct(F.col("n"), (-F.col("second")).alias("before")))
    return (per_second.select("ip", "second", F.sum("n").over(ahead).alias("n")).groupBy("ip").agg(best.alias("best"))
            .select("ip", F.col("best.n").alias("peak_requests"), F.timestamp_seconds(-F.col("best.before")).alias("peak_start")))
