"""Url rules by hand, and how trust and distrust spread over made-up links."""

import random

import pytest

from logweave.llm import url_filter

PAGES = "page_id long, url string, html string, host string"


def judge(spark, pages, rules, **kw):
    table = spark.createDataFrame([(*p, "clash") for p in pages], PAGES)
    return {r["page_id"]: r for r in url_filter.judge_urls(table, spark.createDataFrame(rules, url_filter.RULES), **kw).collect()}


def links(*hosts):
    return "".join(f'<a class=x HREF = "https://{h}/p?q">x</a>' for h in hosts)


def test_the_longest_fitting_rule_wins(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("x.org", "", "block")]
    urls = {
        "http://a.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://b.net?x=/": ("b.net", "", None, "allow"),
        "https://www.example.com/de/a#b": ("www.example.com", "/de/a", "example.com/de/", "block"),
        "https://www.example.com/d": ("www.example.com", "/d", None, "allow"),
        "ftp://a.org/fr/?x://y": ("a.org", "/fr/", "org/fr/", "allow"),
        "ftp://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "ftp://x.org/f": ("x.org", "/f", "x.org", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # The com host has one page of three blocked, which isn't enough to block the rest.
    got = judge(spark, [(i, u, None) for i, u in enumerate([*urls, "https://www.example.com/"])], rules)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(len(urls))] == list(urls.values())


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    pages = [(1, "http://bad.com/", ""), (2, "http://farm.io/", links("bad.com", "BAD.com")), (3, "http://second.io/", links("farm.io")), (4, "http://good.org/", links("friend.io")),
             (5, "http://friend.io/", links("other.io")), (6, "http://other.io/", '<a href=/local>x</a> <a href="//other.io/">x</a>'), (7, "http://far.io", links("a.io", "b.io", "c.io", "farm.io"))]
    got = judge(spark, pages, [("bad.com", "", "block"), ("good.org", "", "allow")])
    assert {i: r["verdict"] for i, r in got.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert got[5]["trust"] == pytest.approx(0.85) and got[6]["trust"] == pytest.approx(0.85**2)
    assert got[2]["distrust"] == pytest.approx(0.85) and got[3]["distrust"] == pytest.approx(0.85**2 / 2)


def test_ranks_equal_power_iteration(spark):
    rng = random.Random(11)
    # One host that half of all links lead to.
    edges = {(rng.randrange(40), rng.choice([0, rng.randrange(40)])): rng.randrange(1, 5) for _ in range(200)}
    edges = {e: n for e, n in edges.items() if e[0] != e[1]}
    seeds = {h: (rng.random() * (h % 3 == 0), rng.random() * (h % 5 == 0)) for h in range(40)}
    want = []
    for kind, flip in enumerate((False, True)):
        ways = {(b, a) if flip else (a, b): n for (a, b), n in edges.items()}
        out = {h: sum(n for (a, _), n in ways.items() if a == h) for h in range(40)}
        rank = {h: s[kind] for h, s in seeds.items()}
        for _ in range(200):
            rank = {h: seeds[h][kind] + sum(0.85 * rank[a] * n / out[a] for (a, b), n in ways.items() if b == h) for h in range(40)}
        want.append(rank)
    links_table = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in edges.items()], "source string, target string, links long")
    ranks = url_filter.spread(spark.createDataFrame([(str(h), *s) for h, s in seeds.items()], "host string, trust double, distrust double"), links_table, least=1e-3)
    got = {int(r["host"]): (r["trust"], r["distrust"]) for r in ranks.collect()}
    for h in range(40):
        assert got.get(h, (0, 0)) == pytest.approx((want[0][h], want[1][h]), abs=0.02)


def test_empty_and_repeated_pages(spark):
    assert judge(spark, [], [("net", "/", "block")]) == {}
    table = spark.createDataFrame([(1, "http://a.net/", "", "")] * 3 + [(None, "http://a.net/", "", "")], PAGES)
    rows = url_filter.judge_urls(table, spark.createDataFrame([("net", "/", "block"), ("net", "/", "block")], url_filter.RULES)).collect()
    assert [r["verdict"] for r in rows] == ["block"] * 4
    assert [r["verdict"] for r in url_filter.judge_urls(table, spark.createDataFrame([], url_filter.RULES)).collect()] == ["allow"] * 4
