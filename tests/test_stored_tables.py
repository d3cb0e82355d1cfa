"""Tables that are kept current or read in part: two-hop pairs, daily summaries, key ranges, versions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from logweave.operators import kinship as K
from logweave.operators import rollup
from logweave.operators.redelivery import redelivered_files
from logweave.operators.transitions import page_transitions
from logweave.operators.two_hop_table import TwoHopTable
from logweave.plans import corpus, kin, weblog
from logweave.session import build_table, checkpoint_root, folder_names, materialize
from logweave.sources.sorted_table import SortedTable
from logweave.sources.tables import keyed_table_scan, table_reload
from tests.conftest import sf_dir

EDGES = "child string, parent string"


def test_two_hop_pairs_equal_a_full_rebuild_after_every_batch(spark):
    rng, arrived = random.Random(3), []
    table = TwoHopTable(spark, tempfile.mkdtemp(prefix="logweave-pairs-"))
    for batch in range(4):
        # "hub" has many children and parents.
        came = [(rng.choice(["hub", None, "", *"abcdef"]), rng.choice(["hub", None, "", *"abcdef"])) for _ in range(rng.choice([0, 12, 25]))]
        arrived += came
        for _ in range(2):  # the second time as after a failure
            table.apply(spark.createDataFrame(came, EDGES), batch)
        want = {tuple(r) for r in K.two_hop_path_counts(spark.createDataFrame(arrived, EDGES)).collect()}
        got = table.pairs().collect()
        assert {tuple(r)[:3] for r in got} == want and len(got) == len(want)
        assert all(0 <= r["first_batch"] <= r["last_batch"] <= batch for r in got)


def test_transitions_of_a_dominant_client_equal_brute_force(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("busy" if rng.random() < 0.8 else rng.choice("xyz"), start + dt.timedelta(seconds=rng.choice([rng.randrange(200_000), rng.randrange(0, 200_000, 1800)])), rng.choice(["/a.aspx", "/B.ASPX", "/c.aspx", "/s.css"])) for _ in range(1500)]
    want = {}
    for ip in {r[0] for r in rows}:
        pages = sorted({(ts, url) for i, ts, url in rows if i == ip and url != "/s.css"})
        for (t1, a), (t2, b) in zip(pages, pages[1:]):
            if (t2 - t1).total_seconds() <= 1800:
                n, clients = want.get((a, b), (0, set()))
                want[a, b] = (n + 1, clients | {ip})
    got = {(r[0], r[1]): (r[2], r[3]) for r in page_transitions(spark.createDataFrame(rows, "ip string, ts timestamp, url string")).collect()}
    assert got == {pair: (n, len(clients)) for pair, (n, clients) in want.items()}


def test_rollup_of_any_range_equals_the_requests(spark):
    requests = weblog.requests(spark, sf_dir("0.01")).persist()
    got = {(r["day"], r["ip"]): r for r in weblog.client_feature_rollup(spark, sf_dir("0.01")).collect()}
    clients, pages = spark.table("logweave.client_days"), spark.table("logweave.page_days")
    day = F.to_date(F.substring_index("visit_time", " ", 1))
    for end in sorted({d for d, _ in got})[::3]:
        for days, answer in ((7, got), (2, {(r["day"], r["ip"]): r for r in rollup.features_of_days(clients, pages, spark.createDataFrame([(end,)], "day date"), 2).collect()})):
            exact = weblog.FE.client_features(requests.where(day.between(end - dt.timedelta(days=days - 1), end))).collect()
            assert {r["ip"] for r in exact} == {ip for d, ip in answer if d == end}
            for r in exact:
                found = answer[end, r["ip"]]
                assert (found["has_resource"], found["active_hours"]) == (r["has_resource"], r["active_hours"])
                assert found["page_ratio"] == pytest.approx(r["page_ratio"], rel=0.08)
    requests.unpersist()


def test_prefix_scan_opens_few_files(spark):
    table = SortedTable(spark, tempfile.mkdtemp(prefix="logweave-sorted-"), "row_key")
    keys = [f"10.0.{a}.{b}2024 /{c}" for a in range(10) for b in range(10) for c in range(20)] + ["10.0.3é", None]
    table.write(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "row_key string, n long"), rows_per_file=50)
    for prefix in ("10.0.3.12024", "10.0.3", "10.0.3é", "9", "z", "10.0.9.9"):
        found = table.with_prefix(prefix)
        assert sorted(r["row_key"] for r in found.collect()) == sorted(k for k in keys if k and k.startswith(prefix))
    assert len(table.rows().inputFiles()) > 30 and len(table.with_prefix("10.0.3.12024").inputFiles()) <= 3


def test_redelivered_in_part_and_repeatedly(spark):
    line = lambda i: f"2024-01-01 00:00:{i:02d} s 1 GET /{i} - 80 - ip agent 200"
    files = {"a": (1, range(10)), "b": (3, range(4)), ".c": (2, range(10)), "d": (2, [50]), "e": (4, [])}
    rows = [(name, dt.datetime(2024, 1, at), n, text) for name, (at, held) in files.items() for n, text in enumerate(["#Fields: x", "", *map(line, held), *map(line, held)])]
    got = {tuple(r) for r in redelivered_files(spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no int, line string")).collect()}
    assert got == {("a", ".c", 10, 10, 10), ("a", "b", 10, 4, 4), (".c", "b", 10, 4, 4)}


def test_families(spark):
    chain = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    rows = [*chain, *[("zed", f"c{i}") for i in range(40)], ("solo", "solo"), ("x", None), ("", "y"), ("y", ""), (None, None), ("A", "a"), ("a", "A")]
    got = {r["person"]: (r["family"], r["members"]) for r in K.families(spark.createDataFrame(rows, EDGES)).collect()}
    want = {f"p{i:03d}": ("p000", 61) for i in range(61)} | {f"c{i}": ("c0", 41) for i in range(40)} | {"zed": ("c0", 41), "solo": ("solo", 1), "x": ("x", 1), "y": ("y", 1), "A": ("A", 2), "a": ("A", 2)}
    assert got == want
    assert K.families(spark.createDataFrame([], EDGES)).isEmpty()


def test_keyed_scan_reads_the_newest_cells(spark):
    rows = [("k", "old", "x", 1), ("k", None, "y", 2), ("k", "new", None, 3), ("l", None, None, 1)]
    table_reload(spark.createDataFrame(rows, "row_key string, a string, b string, at int"), "versioned")
    got = keyed_table_scan(spark, "versioned", {"a": "first", "b": "second"}, version="at")
    assert {tuple(r) for r in got.collect()} == {("k", "new", "y"), ("l", None, None)} and got.columns == ["row_key", "first", "second"]


@pytest.mark.parametrize("job", [kin.selfjoin_text_export, corpus.word_count_sorted_export])
def test_held_results_outlive_another_run(spark, job):
    held = job(spark, sf_dir("0.001"))
    want = sorted(map(str, held.collect()))
    job(spark, sf_dir("0.01"))
    assert sorted(map(str, held.collect())) == want


def test_built_tables_leave_no_scratch(spark):
    scratch = lambda name: folder_names(spark, f"{checkpoint_root(spark)}/logweave/{name}")
    closures = lambda: spark.sql(f"SHOW TABLES IN {K.WORK_DATABASE} LIKE 'closure_*'").count()
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], EDGES)
    held = materialize(edges, "held-edges")
    kept = K.ancestor_closure(held)
    before = closures()

    def build():
        inner = build_table(spark, "inner", lambda: materialize(held, "innermost"))
        return K.ancestor_closure(materialize(inner, "copied"))

    built = build_table(spark, "outer", build)
    assert {tuple(r) for r in built.collect()} == {tuple(r) for r in kept.collect()} and built.count() == 6
    assert closures() == before and held.count() == 3
    assert [len(scratch(n)) for n in ("outer", "inner", "innermost", "copied", "held-edges")] == [1, 0, 0, 0, 1]

    def fail():
        materialize(held, "copied")
        raise ValueError("no result")

    with pytest.raises(ValueError, match="no result"):
        build_table(spark, "outer", fail)
    assert not scratch("copied") and held.count() == 3
