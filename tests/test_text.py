"""Tokenizers, delimited reads and word counts on small hand-made lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logweave.functions.text import single_space_tokens, whitespace_tokens
from logweave.operators import kinship as K
from logweave.operators import wordcount as WC

# (line, white-space tokens, single-space tokens)
TOKEN_CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\u000bb", ["a\u000bb"], ["a\u000bb"]),
    ("a b", ["a b"], ["a b"]),
    ("a　b", ["a　b"], ["a　b"]),
    ("a\fb\rc\n", ["a", "b", "c"], ["a\fb\rc\n"]),
    ("x \r", ["x"], ["x", "\r"]),
]


def test_tokenizers_match_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TOKEN_CASES)], "i int, line string")
    rows = df.select("i", whitespace_tokens(F.col("line")).alias("ws"),
                     single_space_tokens(F.col("line")).alias("ss")).collect()
    for r in rows:
        _, ws, ss = TOKEN_CASES[r["i"]]
        assert list(r["ws"]) == ws, (TOKEN_CASES[r["i"]][0], r["ws"])
        assert list(r["ss"]) == ss, (TOKEN_CASES[r["i"]][0], r["ss"])


def test_word_counts_sum_to_token_total(spark):
    lines = spark.createDataFrame([("f", 1, "hello world hello"), ("f", 2, "HDFS the\tyarn"), ("g", 1, "")],
                                  "file_name string, line_no bigint, line string")
    counts = {r["word"]: r["n"] for r in WC.word_count(WC.whitespace_words(lines)).collect()}
    assert counts == {"hello": 2, "world": 1, "HDFS": 1, "the": 1, "yarn": 1}
    ss = {r["word"]: r["n"] for r in WC.word_count(WC.single_space_words(lines)).collect()}
    assert ss == {"hello": 2, "world": 1, "HDFS": 1, "the\tyarn": 1, "": 1}
    per_file = WC.word_count(WC.tokenize_whitespace(lines).select("file_name", "word"), by=("file_name",))
    assert sum(r["n"] for r in per_file.collect()) == 6


def test_tokenize_keeps_positions(spark):
    lines = spark.createDataFrame([("f", 7, " a  b ")], "file_name string, line_no bigint, line string")
    got = [(r["pos"], r["word"]) for r in WC.tokenize_single_space(lines).orderBy("pos").collect()]
    assert got == [(0, ""), (1, "a"), (2, ""), (3, "b")]
    got = [(r["pos"], r["word"]) for r in WC.tokenize_whitespace(lines).orderBy("pos").collect()]
    assert got == [(0, "a"), (1, "b")]


def test_delimited_edge_cases(spark):
    lines = ["#h p", "c", "d e f", "g  h", "\\N i", '"j k"', "", "a\tb"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r["child"], r["parent"]) for r in K.edge_table(df).collect()]
    assert got == [("#h", "p"), ("c", None), ("d", "e"), ("g", ""), (None, "i"), ('"j', 'k"'), ("", None),
                   ("a\tb", None)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "child string, parent string")


def test_two_hop_bag_and_set(spark):
    cases = {
        "diamond": ([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")], [("a", "d"), ("a", "d")], {"a:d"}),
        "repeated": ([("a", "b"), ("a", "b"), ("b", "c")], [("a", "c"), ("a", "c")], {"a:c"}),
        "chain": ([("a", "b"), ("b", "c"), ("c", "d")], [("a", "c"), ("b", "d")], {"a:c", "b:d"}),
        "cycle": ([("a", "b"), ("b", "a")], [("a", "a"), ("b", "b")], {"a:a", "b:b"}),
        "self_loop": ([("a", "a")], [("a", "a")], {"a:a"}),
        "null_link": ([("a", None), (None, "b")], [], set()),
    }
    for name, (edges, bag, keys) in cases.items():
        e = _edges(spark, edges)
        got_bag = Counter((r[0], r[1]) for r in K.two_hop_paths(e).collect())
        assert got_bag == Counter(bag), name
        got_keys = {r["row_key"] for r in K.two_hop_keyed(K.keyed_edges(e)).collect()}
        assert got_keys == keys, name
        counts = {(r[0], r[1]): r[2] for r in K.two_hop_path_counts(e).collect()}
        assert counts == dict(Counter(bag)), name


def test_key_collision_keeps_smaller_child(spark):
    e = _edges(spark, [("a:b", "c"), ("a", "b:c"), ("a", "b:c")])
    rows = K.keyed_edges(e).collect()
    assert [(r["row_key"], r["child"], r["parent"]) for r in rows] == [("a:b:c", "a", "b:c")]
    coll = [(r["row_key"], r["pairs"]) for r in K.key_collisions(e).collect()]
    assert coll == [("a:b:c", 2)]


def test_top_words_and_distinct_estimates(spark):
    # Made-up Zipf-like corpus: word k occurs 2000 // k times.
    rows = [(f"w{k}",) for k in range(1, 400) for _ in range(2000 // k)]
    words = spark.createDataFrame(rows, "word string")
    n_total = len(rows)
    truth = Counter(r[0] for r in rows)
    top = {r["word"]: r["n_est"] for r in WC.approx_top_words(words, k=100).collect()}
    assert len(top) == 100
    c100 = sorted(truth.values(), reverse=True)[99]
    for w, n in truth.items():
        if n > c100 + 0.002 * n_total:
            assert w in top
    for w, est in top.items():
        assert truth[w] >= c100 - 0.002 * n_total
        assert abs(est - truth[w]) <= 0.001 * n_total
    est = WC.approx_distinct_words(words).collect()[0][0]
    assert abs(est - len(truth)) <= 0.02 * len(truth)
