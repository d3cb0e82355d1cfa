"""Jobs without a plain-SQL statement: clustering laws, closure, sketches and exports."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from logweave.operators import kinship as K
from logweave.operators.archive import archive_lines, write_archive
from logweave.plans import corpus, kin, weblog
from logweave.sources.exports import delimited_export, sorted_counts_export, stamped_counts_export
from tests.conftest import sf_dir

COLS = ["page_ratio", "has_resource", "active_hours"]


def _d2(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_clustering_laws(spark, sf):
    d = sf_dir(sf)
    feats = weblog.client_features(spark, d).collect()
    vecs = {r["ip"]: tuple(float(r[c]) for c in COLS) for r in feats}
    fit = {r["cluster"]: r for r in weblog.crawler_cluster_fit(spark, d).collect()}
    centres = {k: tuple(r[c] for c in COLS) for k, r in fit.items()}
    labels = {r["ip"]: r["cluster"] for r in weblog.crawler_detection_batch(spark, d).collect()}
    assert set(labels) == set(vecs)
    assert sum(r["size"] for r in fit.values()) == len(vecs)
    assert centres[1][2] >= centres[0][2]
    cost = 0.0
    for ip, v in vecs.items():
        d0, d1 = _d2(v, centres[0]), _d2(v, centres[1])
        assert labels[ip] == (1 if d1 < d0 else 0)
        cost += min(d0, d1)
    for k in (0, 1):
        members = [v for ip, v in vecs.items() if labels[ip] == k]
        assert len(members) == fit[k]["size"]
        mean = tuple(sum(m[i] for m in members) / len(members) for i in range(3))
        assert _d2(mean, centres[k]) < 1e-18 * (1 + _d2(mean, (0, 0, 0)))
    reported = weblog.crawler_cluster_cost(spark, d).collect()[0]["cost"]
    assert reported == pytest.approx(cost, rel=1e-9)
    crawlers = {r["ip"] for r in weblog.crawler_like_clients(spark, d).collect()}
    assert crawlers == {ip for ip, k in labels.items() if k == 1}


def _closure(edges):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = {}
    for start in parents:
        seen, q = {}, deque([(start, 0)])
        while q:
            node, depth = q.popleft()
            for p in parents.get(node, ()):
                if p not in seen:
                    seen[p] = depth + 1
                    q.append((p, depth + 1))
        for a, dep in seen.items():
            out[(start, a)] = dep
    return out


def test_closure_matches_breadth_first_search(spark):
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(40)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)} | {("x", "x"), ("y", "z"), ("z", "y")}
    df = spark.createDataFrame(sorted(edges) + [("n1", None), (None, "n2")], "child string, parent string")
    got = {(r[0], r[1]): r[2] for r in K.ancestor_closure(df).collect()}
    assert got == _closure(edges)


def test_closure_on_kin_lines(spark):
    d = sf_dir("0.001")
    rows = kin.kin_edges(spark, d).collect()
    edges = {(r["child"], r["parent"]) for r in rows if r["child"] is not None and r["parent"] is not None}
    got = {(r[0], r[1]): r[2] for r in kin.ancestor_closure(spark, d).collect()}
    assert got == _closure(edges)


def _related(edges):
    """Every couple, then every pair of their ancestors, one by one."""
    edges = {(c, p) for c, p in edges if c and p}
    above = {}
    for (start, ancestor), depth in _closure(edges).items():
        above.setdefault(start, {})[ancestor] = depth
    children = Counter((a, b) for c, a in edges for d, b in edges if c == d and a < b)
    out = set()
    for (a, b), n in children.items():
        up_a, up_b = above.get(a, {}) | {a: 0}, above.get(b, {}) | {b: 0}
        shared = {x: up_a[x] + up_b[x] for x in up_a.keys() & up_b.keys()}
        if shared:
            nearest = sorted(x for x, far in shared.items() if far == min(shared.values()))
            out.add((a, b, n, min(shared.values()), len(nearest), nearest[0]))
    return out


def test_closure_stores_numbers_for_names(spark):
    """Pairs are shuffled and kept as numbers, since there are far more pairs than names."""
    work = f"`{K.WORK_DATABASE}`"
    names = lambda: {t.tableName for t in spark.sql(f"SHOW TABLES IN {work}").collect()} if spark.catalog.databaseExists(K.WORK_DATABASE) else set()
    before = names()
    found = K.ancestor_closure(spark.createDataFrame([("é", "Z"), ("Z", "a"), (None, "a")], "child string, parent string"))
    assert {tuple(r) for r in found.collect()} == {("é", "Z", 1), ("Z", "a", 1), ("é", "a", 2)}
    (table,) = names() - before
    assert {t for _, t in spark.table(f"{work}.`{table}`").dtypes} == {"bigint"}


def test_closure_climbs_several_generations_when_few_pairs_are_left(spark, monkeypatch):
    """Every round reads all known pairs, so the end of a long line above many people takes few rounds."""
    rounds, observed = [], K.Observation
    monkeypatch.setattr(K, "Observation", lambda: rounds.append(observed()) or rounds[-1])
    line = [(f"p{i}", f"p{i + 1}") for i in range(12)] + [("p12", "p11")]
    family = line + [(f"child{i}", f"parent{i}") for i in range(60)] + [(f"parent{i}", f"grandparent{i}") for i in range(60)]
    df = spark.createDataFrame(family, "child string, parent string")
    assert {(r[0], r[1]): r[2] for r in K.ancestor_closure(df).collect()} == _closure(family) and len(rounds) == 5
    for most in (1, 2, 4, 7):
        assert {(r[0], r[1]): r[2] for r in K.ancestor_closure(df, max_depth=most).collect()} == {pair: far for pair, far in _closure(family).items() if far <= most}


def test_related_parents_match_brute_force(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(55)]
    edges += [("kid", "mum"), ("kid", "dad"), ("mum", "gran"), ("dad", "gran"), ("kid2", "mum"), ("kid2", "gran"), ("self", "self"), ("self", "mum"), ("kid", "mum")]
    odd = [("kid", None), (None, "dad"), ("", "dad"), ("kid", "")]
    got = [tuple(r) for r in K.related_parents(spark.createDataFrame(edges + odd, "child string, parent string")).collect()]
    assert len(got) == len(set(got)) and set(got) == _related(edges)
    assert {("dad", "mum", 1, 2, 1, "gran"), ("gran", "mum", 1, 1, 1, "gran")} <= set(got)
    assert K.related_parents(spark.createDataFrame([], "child string, parent string")).isEmpty()


def test_related_parents_on_kin_lines(spark):
    d = sf_dir("0.001")
    edges = [tuple(r) for r in kin.kin_edges(spark, d).collect()]
    assert {tuple(r) for r in kin.kin_related_parents(spark, d).collect()} == _related(edges)


def test_archive_of_redelivered_and_late_lines(spark, scratch_dir):
    at = lambda text: dt.datetime.fromisoformat(text)
    first = [("web/a.log", at("2024-01-01 23:59:59"), "x"), ("web/a.log", at("2024-01-01 00:00:01"), "z"), ("web/a.log", at("2024-01-01 00:00:01"), "B"),
             ("web/late.log", at("2024-01-01 12:00:00"), "late"), ("web/late.log", at("2024-01-02 00:00:00"), "next"), ("/rooted.log", at("2024-01-01 00:00:00"), "x")]
    want = [("", dt.date(2024, 1, 1), 1, "x"), *[("web", dt.date(2024, 1, 1), i + 1, t) for i, t in enumerate(["B", "z", "late", "x"])], ("web", dt.date(2024, 1, 2), 1, "next")]
    for n, rows in enumerate([first, first + [("web/again.log", t, line) for name, t, line in first if name.startswith("web")]]):
        lines = archive_lines(spark.createDataFrame(rows, "file_name string, ts timestamp, line string"))
        assert sorted(map(tuple, write_archive(lines, f"{scratch_dir}/archive-{n}").collect())) == want


def test_sketch_estimates_within_bounds(spark):
    d = sf_dir("0.01")
    exact = {r["ip"]: r["page_count"] for r in weblog.pages_per_client(spark, d).collect()}
    est = {r["ip"]: r["page_count_est"] for r in weblog.approx_pages_per_client(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    total = weblog.total_distinct_pages(spark, d).collect()[0][0]
    total_est = weblog.approx_total_distinct_pages(spark, d).collect()[0][0]
    assert abs(total_est - total) <= 0.02 * total
    words = corpus.word_count(spark, d)
    n_words = words.count()
    assert abs(corpus.approx_distinct_words(spark, d).collect()[0][0] - n_words) <= 0.02 * n_words
    counts = {r["word"]: r["n"] for r in words.collect()}
    n_tokens = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    top = {r["word"]: r["n_est"] for r in corpus.approx_top_words(spark, d).collect()}
    assert len(top) == 100
    assert all(w in top for w, n in counts.items() if n > c100 + 0.002 * n_tokens)
    assert all(counts[w] >= c100 - 0.002 * n_tokens and abs(n - counts[w]) <= 0.001 * n_tokens
               for w, n in top.items())


def test_sorted_export_is_in_byte_order(spark, scratch_dir):
    counts = spark.createDataFrame([("é", 1), ("Z", 2), ("a", 3), ("HDFS", 4), ("ä", 5)], "word string, n bigint")
    out = sorted_counts_export(counts, os.path.join(scratch_dir, "sorted"))
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    words = [ln.split("\t")[0] for ln in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert lines[0] == "HDFS\t4"


def test_stamped_export_keeps_earlier_runs(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stamped")
    counts = spark.createDataFrame([("a", 2), ("", 1)], "word string, n bigint")
    first = stamped_counts_export(counts, base, run_id=1000)
    second = stamped_counts_export(counts, base, run_id=2000)
    assert sorted(os.listdir(base)) == ["word_count_results_1000", "word_count_results_2000"]
    text = Counter()
    for name in os.listdir(second):
        if name.startswith("part-"):
            with open(os.path.join(second, name), encoding="utf-8") as fh:
                text.update(fh.read().splitlines())
    assert text == Counter(["(a,2)", "(,1)"])
    assert os.path.isdir(first)


def test_delimited_export_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a", None), ("", "b"), ("c d", "e")], "grandchild string, grandparent string")
    out = delimited_export(df, os.path.join(scratch_dir, "delim"))
    back = Counter(r[0] for r in spark.read.text(out).collect())
    assert back == Counter(["a \\N", " b", "c d e"])
    delimited_export(df.limit(1), out)
    assert spark.read.text(out).count() == 1


def test_keyed_store_rerun_changes_nothing(spark):
    d = sf_dir("0.001")
    first = {tuple(r) for r in kin.selfjoin_keyed_store(spark, d).collect()}
    second = {tuple(r) for r in kin.selfjoin_keyed_store(spark, d).collect()}
    assert first == second and first
    bag = kin.selfjoin_text_export(spark, d)
    pairs = {(r[0], r[1]) for r in bag.where(F.col("grandparent").isNotNull()).collect()}
    simple = {p for p in pairs if ":" not in p[0] and ":" not in p[1]}
    keyed = {(g, p) for _, g, p in first if ":" not in g and ":" not in p}
    assert keyed == simple


def test_text_scan_keeps_carriage_returns(spark, scratch_dir):
    from logweave.sources.lines import text_lines

    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("one\r\ntwo  words\n\n\tlast")
    with open(os.path.join(folder, ".hidden.txt"), "w", encoding="utf-8") as fh:
        fh.write("skipped\n")
    got = Counter(r["line"] for r in text_lines(spark, folder).collect())
    assert got == Counter(["one\r", "two  words", "", "\tlast"])


def test_append_batch_replaces_only_its_batch(spark):
    from logweave.sources.tables import append_batch

    rows = spark.createDataFrame([(0, "a", 1.0), (0, "b", 2.0)], "batch_id bigint, ip string, v double")
    append_batch(rows, "append_check", "logweave_test")
    append_batch(rows.withColumn("batch_id", F.lit(1).cast("bigint")), "append_check", "logweave_test")
    out = append_batch(rows.where(F.col("ip") == "a"), "append_check", "logweave_test")
    got = sorted((r["batch_id"], r["ip"]) for r in out.collect())
    assert got == [(0, "a"), (1, "a"), (1, "b")]


def test_keyed_scan_renames_cells(spark):
    d = sf_dir("0.001")
    df = kin.keyed_edges_scan(spark, d, database="logweave_test")
    assert df.columns == ["row_key", "childname", "parentname"]
    assert df.where(F.col("row_key") != F.concat_ws(":", "childname", "parentname")).count() == 0


def test_farthest_seeding_meets_the_laws(spark):
    from logweave.operators.clustering import fit_two_means

    feats = weblog.client_features(spark, sf_dir("0.01"))
    rows = feats.collect()
    model = fit_two_means(feats, init="farthest")
    labels = {r["ip"]: r["cluster"] for r in model.assign(feats).collect()}
    assert model.centres[1][2] >= model.centres[0][2]
    for k in (0, 1):
        members = [tuple(float(r[c]) for c in COLS) for r in rows if labels[r["ip"]] == k]
        mean = tuple(sum(m[i] for m in members) / len(members) for i in range(3))
        assert _d2(mean, model.centres[k]) < 1e-18 * (1 + _d2(mean, (0, 0, 0)))
    for r in rows:
        v = tuple(float(r[c]) for c in COLS)
        assert labels[r["ip"]] == (1 if _d2(v, model.centres[1]) < _d2(v, model.centres[0]) else 0)


def test_fit_does_not_depend_on_the_feature_plan(spark):
    from logweave.operators import facts as FT
    from logweave.operators.clustering import fit_two_means

    d = sf_dir("0.01")
    a = fit_two_means(weblog.client_features(spark, d))
    from_facts = weblog.features_from_facts(FT.request_facts(weblog.requests(spark, d)))
    b = fit_two_means(from_facts.repartition(3))
    assert [tuple(round(x, 9) for x in c) for c in a.centres] == [tuple(round(x, 9) for x in c) for c in b.centres]
    assert a.sizes == b.sizes


def test_parse_writes_the_quarantine(spark):
    d = sf_dir("0.001")
    reqs = weblog.access_log_parse(spark, d, database="logweave_test")
    quarantine = spark.table("logweave_test.request_rejects")
    assert {tuple(r) for r in quarantine.collect()} == {tuple(r) for r in weblog.access_log_rejects(spark, d).collect()}
    assert reqs.count() > 0


def test_scores_carry_stable_surrogate_keys(spark):
    import hashlib

    d = sf_dir("0.001")
    first = weblog.client_scores_table(spark, d, database="logweave_test").collect()
    assert first and len({r["ip"] for r in first}) == len(first)
    for r in first:
        assert r["row_key"] == hashlib.md5(f"{r['batch_id']}:{r['ip']}".encode()).hexdigest()
    again = weblog.client_scores_table(spark, d, database="logweave_test").collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in first)


def _word_rows(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    return rows.select("word", F.explode(F.sequence(F.lit(1), "n"))).select("word")


@pytest.mark.parametrize("frequent, rare", [(0, 20000), (25, 30000), (40, 0)])
def test_top_words_fill_their_list(spark, frequent, rare):
    from logweave.operators.wordcount import approx_top_words

    counts = {f"f{i}": 2000 for i in range(frequent)} | {f"r{i}": 1 for i in range(rare)}
    got = {r["word"]: r["n_est"] for r in approx_top_words(_word_rows(spark, counts)).collect()}
    total = sum(counts.values())
    assert len(got) == min(100, len(counts))
    assert {w for w in counts if w[0] == "f"} <= set(got)
    assert all(abs(n - counts[w]) <= 0.001 * total for w, n in got.items())


def test_append_batch_empties_a_named_batch(spark):
    from logweave.sources.tables import append_batch

    rows = spark.createDataFrame([("a", 0), ("b", 0)], "ip string, batch_id bigint")
    append_batch(rows, "emptied_batch", "logweave_test", batch=0)
    append_batch(rows.withColumn("batch_id", F.lit(1).cast("bigint")), "emptied_batch", "logweave_test", batch=1)
    out = append_batch(rows.where("ip = 'none'"), "emptied_batch", "logweave_test", batch=0)
    assert sorted(r["batch_id"] for r in out.collect()) == [1, 1]


def test_two_hop_paths_repeat_an_empty_middle_name(spark):
    from logweave.operators.kinship import two_hop_paths

    edges = spark.createDataFrame([("x", "")] * 300 + [("", None)] * 200 + [("", "y")], "child string, parent string")
    got = {(r[0], r[1]): r[2] for r in two_hop_paths(edges).groupBy("grandchild", "grandparent").count().collect()}
    assert got == {("x", None): 60000, ("x", "y"): 300}


def test_visit_time_ignores_the_session_zone(spark):
    from logweave.functions.logline import visit_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t").select(visit_time(F.col("t")).alias("v")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["v"] == "2026-03-08 2:30:00"
