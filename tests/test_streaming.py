"""The file stream: one batch per landed file, staging files skipped, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from logweave.operators import features as FE
from logweave.sources.lines import log_files

HEADER = "#Fields: date time s-sitename s-ip cs-method cs-uri-stem cs-uri-query s-port cs-username c-ip cs(User-Agent) sc-status"


def req(date, time, ip, url, method="GET", status="200"):
    return f"{date} {time} W3SVC1 192.0.2.1 {method} {url} - 80 - {ip} agent {status}"


# Made-up log files: (relative name, arrival second, lines).
FILES = [
    ("h1/W3SVC1/u_ex240101.log", 10, [HEADER,
                                      req("2024-01-01", "01:00:00", "10.0.0.1", "/a.aspx"),
                                      req("2024-01-01", "05:00:00", "10.0.0.1", "/b.aspx"),
                                      req("2024-01-01", "02:00:00", "10.0.0.2", "/a.aspx"),
                                      req("2024-01-01", "02:00:00", "10.0.0.2", "/s.css"),
                                      "",
                                      req("2024-02-30", "02:00:00", "10.0.0.2", "/a.aspx")]),
    ("h1/W3SVC1/.u_ex240102.log", 15, [HEADER, req("2024-01-02", "01:00:00", "10.0.0.9", "/z.aspx")]),
    ("h2/W3SVC1/u_ex240101.log", 20, [HEADER,
                                      req("2024-01-01", "01:00:00", "10.0.0.1", "/a.aspx", "POST", "302"),
                                      req("2024-01-01", "03:00:00", "10.0.0.3", "/c.aspx"),
                                      req("2024-01-01", "23:00:00", "10.0.0.3", "/d.aspx")]),
    ("h1/W3SVC1/u_ex240102.log._COPYING_", 25, [req("2024-01-02", "01:00:00", "10.0.0.9", "/z.aspx")]),
    ("h1/W3SVC1/u_ex240102.log", 30, [HEADER, req("2024-01-02", "04:00:00", "10.0.0.4", "/logo.png")]),
    ("h1/W3SVC1/u_ex240101.log.1", 40, [HEADER,
                                        req("2024-01-01", "01:00:00", "10.0.0.1", "/a.aspx"),
                                        req("2024-01-01", "05:00:00", "10.0.0.1", "/b.aspx")]),
]
COMPLETE = [f for f in FILES if not (os.path.basename(f[0]).startswith((".", "_")) or f[0].endswith("._COPYING_"))]
BASE = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc).timestamp()


def land(root, files):
    for name, second, lines in files:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(ln + "\n" for ln in lines))
        ns = int((BASE + second) * 1e9)
        os.utime(path, ns=(ns, ns))


def test_line_numbers_survive_file_splits(spark):
    base = tempfile.mkdtemp(prefix="logweave-split-")
    # A made-up log long enough to be read in many splits.
    lines = [HEADER] + [req("2024-01-01", f"{i % 24:02d}:00:00", f"10.0.{i % 7}.1", f"/p{i}.aspx") for i in range(3000)]
    lines[17] = ""
    land(f"{base}/logs", [("h9/W3SVC1/u_ex240101.log", 10, lines)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = log_files(spark, f"{base}/logs")
        assert spark.read.text(f"{base}/logs/*/*/*").rdd.getNumPartitions() > 5
        rows = {r["line_no"]: r["line"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {i + 1: ln for i, ln in enumerate(lines)}


def test_clusters_of_many_batches_equal_those_of_each(spark):
    from logweave.operators.clustering import fit_two_means, fit_two_means_by

    rng = random.Random(3)
    rows = [(b, rng.randrange(1, 9) / 8, rng.randrange(2), rng.randrange(1, 25 if b else 2)) for b in range(6) for _ in range(40)] + [(6, 0.5, 1, 3)] * 3
    feats = spark.createDataFrame(rows, "batch_id bigint, page_ratio double, has_resource int, active_hours bigint")
    models = fit_two_means_by(feats, "batch_id")
    assert len(models) == 7
    for batch, model in models.items():
        alone = fit_two_means(feats.where(F.col("batch_id") == batch), init="farthest")
        assert model.sizes == alone.sizes and model.cost == pytest.approx(alone.cost)
        assert [pytest.approx(c) for c in model.centres] == alone.centres
