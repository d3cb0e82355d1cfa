"""Access-log parsing, features and clustering on a small hand-made log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators import accesslog as A
from logweave.operators import facts as FT
from logweave.operators import features as FE
from logweave.operators.clustering import fit_two_means

# A made-up IIS log: three clients with pages, one with resources only.
SMALL_LOG = """#Fields: date time s-sitename s-ip cs-method cs-uri-stem cs-uri-query s-port cs-username c-ip cs(User-Agent) sc-status
2024-01-01 01:00:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent 200
2024-01-01 05:00:00 W3SVC1 192.0.2.1 GET /b.aspx - 80 - 10.0.0.1 agent 200
2024-01-01 16:00:00 W3SVC1 192.0.2.1 GET /c.aspx - 80 - 10.0.0.1 agent 200
2024-01-01 20:00:00 W3SVC1 192.0.2.1 GET /d.aspx - 80 - 10.0.0.1 agent 404
2024-01-02 01:30:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent 200
2024-01-01 02:00:00 W3SVC1 192.0.2.1 GET /a.aspx x=1 80 - 10.0.0.2 agent 200
2024-01-01 02:00:00 W3SVC1 192.0.2.1 POST /a.aspx x=2 80 - 10.0.0.2 agent 302
2024-01-01 07:00:00 W3SVC1 192.0.2.1 GET /s.css - 80 - 10.0.0.2 agent 200
2024-01-01 03:00:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.3 agent 200
2024-01-01 03:10:00 W3SVC1 192.0.2.1 GET /A.ASPX - 80 - 10.0.0.3 agent 200
2024-01-01 03:10:01 W3SVC1 192.0.2.1 GET / - 80 - 10.0.0.3 agent 200
2024-01-01 04:00:00 W3SVC1 192.0.2.1 GET /logo.png - 80 - 10.0.0.4 agent 200"""

# Made-up malformed lines: blank, cut short, impossible dates and times, a fraction of a second.
BAD_LINES = [
    "",
    "2024-01-01 01:00:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent",
    "2024-02-30 01:00:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent 200",
    "2024-01-01 24:00:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent 200",
    "2024-01-01 01:61:00 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent 200",
    "2024-01-01 01:00:00.5 W3SVC1 192.0.2.1 GET /a.aspx - 80 - 10.0.0.1 agent 200",
]


def line_table(spark, text_lines, name="h1/W3SVC1/u_ex240101.log"):
    t = dt.datetime(2024, 1, 3)
    rows = [(name, t, i + 1, ln) for i, ln in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no bigint, line string")


@pytest.fixture(scope="module")
def small(spark):
    return line_table(spark, SMALL_LOG.split("\n"))


def test_requests_and_local_time(spark, small):
    reqs = A.parse_requests(small)
    assert reqs.count() == 12
    first = reqs.where(F.col("line_no") == 2).collect()[0]
    assert first["visit_time"] == "2024-01-01 9:00:00" and first["hour"] == 9
    assert first["ts"] == dt.datetime(2024, 1, 1, 1, 0, 0)
    rollover = reqs.where(F.col("line_no") == 4).collect()[0]
    assert rollover["visit_time"] == "2024-01-02 0:00:00" and rollover["hour"] == 0
    keys = [r["row_key"] for r in FT.request_facts(reqs).collect()]
    assert len(keys) == 11
    assert "10.0.0.12024-01-01 9:00:00/a.aspx" in keys
    post = FT.request_facts(reqs).where(F.col("ip") == "10.0.0.2").where(F.col("url") == "/a.aspx").collect()[0]
    assert post["method"] == "POST"


def test_rejects_have_reasons(spark):
    lines = line_table(spark, ["#Version: 1.0"] + BAD_LINES)
    got = [r["reason"] for r in A.parse_rejects(lines).orderBy("line_no").collect()]
    assert got == ["blank", "short", "bad_time", "bad_time", "bad_time", "bad_time"]
    assert A.parse_requests(lines).count() == 0
    with pytest.raises(ValueError):
        A.parse_strict(lines)


def test_staging_files_are_skipped(spark):
    ok = SMALL_LOG.split("\n")[1:3]
    lines = (
        line_table(spark, ok, "h/W3SVC1/.u_ex1.log")
        .unionByName(line_table(spark, ok, "h/W3SVC1/_u_ex1.log"))
        .unionByName(line_table(spark, ok, "h/W3SVC1/u_ex1.log._COPYING_"))
        .unionByName(line_table(spark, ok, "h/W3SVC1/u_ex1.log.1"))
    )
    names = {r["file_name"] for r in A.parse_requests(lines).collect()}
    assert names == {"h/W3SVC1/u_ex1.log.1"}
    audit = {r["file_name"]: r for r in A.log_file_audit(lines).collect()}
    assert audit["h/W3SVC1/.u_ex1.log"]["staging"] and not audit["h/W3SVC1/u_ex1.log.1"]["staging"]
    assert all(r["lines"] == r["directives"] + r["requests"] + r["rejects"] for r in audit.values())


def test_directives(spark):
    lines = line_table(spark, ["#Software: X 1.0", "#Fields:  date time", "#Remark", "a b"])
    got = [(r["directive"], r["value"]) for r in A.log_directives(lines).orderBy("line_no").collect()]
    assert got == [("Software", "X 1.0"), ("Fields", "date time"), ("Remark", None)]


def test_features_and_clusters(spark, small):
    reqs = A.parse_requests(small)
    feats = {r["ip"]: (round(r["page_ratio"], 9), r["has_resource"], r["active_hours"])
             for r in FE.client_features(reqs).collect()}
    assert feats == {"10.0.0.1": (0.8, 0, 4), "10.0.0.2": (0.2, 1, 1), "10.0.0.3": (0.4, 1, 1)}
    parts = FE.feature_left_join(FE.pages_per_client(reqs), FE.resource_flag_per_client(reqs),
                                 FE.active_hours_per_client(reqs))
    total = FE.total_distinct_pages(reqs).collect()[0][0]
    assert total == 5
    composed = {r["ip"]: (round(r["page_count"] / total, 9), r["has_resource"], r["active_hours"])
                for r in parts.collect()}
    assert composed == feats
    model = fit_two_means(FE.client_features(reqs))
    assert [tuple(round(x, 9) for x in c) for c in model.centres] == [(0.3, 1.0, 1.0), (0.8, 0.0, 4.0)]
    assert model.sizes == [2, 1]
    assert round(model.cost, 9) == 0.02
    labels = {r["ip"]: r["cluster"] for r in model.assign(FE.client_features(reqs)).collect()}
    assert labels == {"10.0.0.1": 1, "10.0.0.2": 0, "10.0.0.3": 0}
    only = [(r["ip"], r["requests"]) for r in FE.resource_only_clients(reqs).collect()]
    assert only == [("10.0.0.4", 1)]


def test_one_distinct_vector_is_one_cluster(spark):
    feats = spark.createDataFrame([("a", 0.5, 1, 3), ("b", 0.5, 1, 3)],
                                  "ip string, page_ratio double, has_resource int, active_hours bigint")
    model = fit_two_means(feats)
    assert model.k == 1 and model.cost == 0.0 and model.sizes == [2]
    assert {r["cluster"] for r in model.assign(feats).collect()} == {0}
    empty = feats.where(F.lit(False))
    assert fit_two_means(empty).k == 0


def test_fact_store_current_takes_newest_non_null_cell(spark):
    t1, t2, t3 = (dt.datetime(2026, 2, 24, h) for h in (1, 2, 3))
    store = spark.createDataFrame(
        [("k", "ip", "v", "200", "GET", "/u", "-", t1),
         ("k", "ip", "v", None, "POST", "/u", None, t2),
         ("k", "ip", "v", "304", None, "/u", None, t3)],
        "row_key string, ip string, visit_time string, status string, method string, url string, query string,"
        " written_at timestamp")
    r = FT.fact_store_current(store).collect()[0]
    assert (r["status"], r["method"], r["query"], r["written_at"]) == ("304", "POST", "-", t3)


def test_upsert_is_idempotent(spark):
    cur = spark.createDataFrame([("a", "1"), ("b", "2")], "row_key string, v string")
    upd = spark.createDataFrame([("b", "3"), ("c", "4"), (None, "5")], "row_key string, v string")
    once = FT.keyed_upsert(cur, upd, "row_key", ["v"])
    twice = FT.keyed_upsert(once, upd, "row_key", ["v"])
    expect = {("a", "1"), ("b", "3"), ("c", "4")}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect


def test_both_seedings_reach_the_same_split(spark, small):
    feats = FE.client_features(A.parse_requests(small))
    a = fit_two_means(feats, init="k-means||")
    b = fit_two_means(feats, init="farthest")
    assert [tuple(round(x, 9) for x in c) for c in a.centres] == [tuple(round(x, 9) for x in c) for c in b.centres]
    assert a.sizes == b.sizes and round(a.cost, 9) == round(b.cost, 9)


def test_sessions_break_only_after_a_longer_gap(spark):
    base = dt.datetime(2024, 1, 1, 0, 10, 0)
    offsets = [0, 30 * 60, 60 * 60 + 1, 60 * 60 + 2, 3 * 3600, 3 * 3600]
    rows = [("a", "/p.aspx" if i % 2 == 0 else "/s.css", base + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)]
    rows.append(("b", "/q.aspx", base))
    reqs = spark.createDataFrame(rows, "ip string, url string, ts timestamp")
    got = sorted(tuple(r) for r in FE.client_sessions(reqs).collect())
    assert got == [
        ("a", 0, base, base + dt.timedelta(minutes=30), 2, 1),
        ("a", 1, base + dt.timedelta(seconds=3601), base + dt.timedelta(seconds=3602), 2, 1),
        ("a", 2, base + dt.timedelta(hours=3), base + dt.timedelta(hours=3), 2, 1),
        ("b", 0, base, base, 1, 1),
    ]
