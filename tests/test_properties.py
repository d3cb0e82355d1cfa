"""Property tests: random lines against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.text import single_space_tokens, whitespace_tokens
from logweave.operators import accesslog as A

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Characters that matter to the tokenizers: separators, near-separators and ordinary letters.
TEXT_CHARS = st.sampled_from([" ", " ", "\t", "\r", "\n", "\f", "\x0b", " ", "　", "a", "b", "é", ":", "#"])
LINES = st.lists(st.text(alphabet=TEXT_CHARS, max_size=12), min_size=1, max_size=60)


def ws_reference(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def ss_reference(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(LINES)
def test_tokenizers_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "i int, line string")
    got = df.select("i", whitespace_tokens(F.col("line")).alias("ws"),
                    single_space_tokens(F.col("line")).alias("ss")).collect()
    for r in got:
        line = lines[r["i"]]
        assert list(r["ws"]) == ws_reference(line), repr(line)
        assert list(r["ss"]) == ss_reference(line), repr(line)


def parse_reference(line):
    """Return ('directive'|'request'|'reject', reason, ts) by the written rule."""
    if line.startswith("#"):
        return "directive", None, None
    f = line.split(" ")
    if line == "":
        return "reject", "blank", None
    if len(f) < 12:
        return "reject", "short", None
    d, t = f[0], f[1]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) and re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", t):
        try:
            h, m, s = (int(x) for x in t.split(":"))
            ts = dt.datetime(int(d[:4]), int(d[5:7]), int(d[8:10]), h, m, s)
            return "request", None, ts
        except ValueError:
            pass
    return "reject", "bad_time", None


DATES = st.sampled_from(["2026-03-02", "2026-02-30", "2024-02-29", "2023-02-29", "2026-13-01", "2026-3-02", "x"])
TIMES = st.sampled_from(["0:00:00", "00:00:00", "9:05:07", "23:59:59", "24:00:00", "01:61:00", "01:00:60",
                         "01:00:00.5", "1:2:3", ""])
TAILS = st.integers(min_value=0, max_value=14)


@st.composite
def log_line(draw):
    kind = draw(st.integers(min_value=0, max_value=9))
    if kind == 0:
        return "#" + draw(st.text(alphabet=TEXT_CHARS, max_size=8))
    if kind == 1:
        return ""
    fields = [draw(DATES), draw(TIMES)] + [f"f{i}" for i in range(draw(TAILS))]
    return " ".join(fields)


@SETTINGS
@given(st.lists(log_line(), min_size=1, max_size=80))
def test_line_classes_match_brute_force(spark, lines):
    rows = [("h/W3SVC1/u_ex1.log", dt.datetime(2026, 3, 3), i + 1, ln) for i, ln in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no bigint, line string")
    got = {r["line_no"]: (r["kind"], r["reason"], r["ts"]) for r in A.classify_lines(df).collect()}
    for i, ln in enumerate(lines):
        kind, reason, ts = parse_reference(ln)
        assert got[i + 1] == (kind, reason, ts), repr(ln)
        if kind == "request":
            local = ts + dt.timedelta(hours=8)
            assert local.hour in range(24)


def test_feature_ranges_and_token_totals(spark):
    from logweave.plans import corpus, weblog
    from tests.conftest import sf_dir

    d = sf_dir("0.01")
    bad = weblog.client_features(spark, d).where(
        (F.col("page_ratio") <= 0) | (F.col("page_ratio") > 1) | ~F.col("has_resource").isin(0, 1)
        | (F.col("active_hours") < 1) | (F.col("active_hours") > 24))
    assert bad.count() == 0
    tokens = corpus.tokenize_whitespace(spark, d).count()
    assert corpus.word_count(spark, d).agg(F.sum("n")).collect()[0][0] == tokens
    per_file = corpus.word_count_per_file(spark, d).agg(F.sum("n")).collect()[0][0]
    assert per_file == tokens
    summary = weblog.client_request_summary(spark, d)
    assert summary.where(F.col("page_requests") + F.col("resource_requests") != F.col("requests")).count() == 0
    assert summary.agg(F.sum("requests")).collect()[0][0] == weblog.access_log_parse(spark, d).count()
