"""Reports on crawler-like clients, on a few made-up log lines and on the stored log."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators import crawlers as C
from logweave.plans import weblog
from tests.conftest import sf_dir


def log(spark, rows):
    lines = [("h/s/a.log", i + 1, f"2024-01-01 {time} S 192.0.2.1 GET {url} - 80 - {ip} {agent} 200 0 0 15") for i, (time, ip, url, agent) in enumerate(rows)]
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line string")


def test_agents_with_raw_spaces_are_read_whole(spark):
    lines = log(spark, [("01:00:00", "a", "/robots.txt", "Bot/1"), ("01:00:00", "a", "/x.aspx", "Bot/1"),
                        ("01:00:01", "a", "/x.aspx", "My  spaced bot"), ("01:00:01", "b", "/x.aspx", "Reader")])
    got = C.agent_profile(lines, spark.createDataFrame([("a",)], "ip string"))
    assert {tuple(r) for r in got.collect()} == {("a", "Bot/1", 2, 1), ("a", "My  spaced bot", 1, 0)}


def test_profiles_add_up_to_the_requests(spark):
    d = sf_dir("0.001")
    profile = weblog.crawler_agent_profile(spark, d).groupBy("ip").agg(F.sum("requests").alias("n"))
    known = weblog.client_request_summary(spark, d).select("ip", "requests")
    clients = {r["ip"] for r in weblog.crawler_like_clients(spark, d).collect()}
    sums = {r["ip"]: r["n"] for r in profile.collect()}
    assert sums == {r["ip"]: r["requests"] for r in known.collect() if r["ip"] in clients}


def test_readers_and_crawlers_share_a_page(spark):
    requests = spark.createDataFrame([("a", "/x.aspx")] * 3 + [("b", "/x.aspx"), ("b", "/y.ASPX"), ("b", "/robots.txt"), ("c", "/x.aspx"), ("c", "/x.aspx")], "ip string, url string")
    labelled = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0)], "ip string, cluster int")
    assert {tuple(r) for r in C.page_readership(requests, labelled).collect()} == {("/x.aspx", 6, 3, 3, 2), ("/y.ASPX", 1, 0, 1, 1)}
    assert tuple(C.label_agreement(requests, labelled).first()) == (3, 1, 1, 0, 0.0, 0.0)
    assert tuple(C.label_agreement(requests, labelled.where("ip = 'c'")).first()) == (1, 0, 0, 0, None, None)
