"""The keyed store: merges by part, readers during merges, merges that are cut short or done again."""

from __future__ import annotations

import random
import tempfile

import pytest

from logweave.operators.facts import KEY_PARTS, fact_part, facts_by_batch, newest_facts


def rows(spark, pairs):
    return spark.createDataFrame(pairs, "name string, n bigint")


def held(store):
    return {r["name"]: r["n"] for r in store.table().collect()}


def test_facts_are_sorted_by_the_hash_of_their_key(spark, capsys):
    columns = [*KEY_PARTS, "status", "method", "query"]
    requests = spark.createDataFrame([(b, b, *[str(b % 2)] * len(columns)) for b in range(4)], ", ".join(["batch_id bigint, line_no bigint", *[f"{c} string" for c in columns]]))
    newest = newest_facts(facts_by_batch(requests))
    assert {(r["url"], r["first_batch"], r["batch_id"]) for r in newest.collect()} == {("0", 0, 2), ("1", 1, 3)}
    newest.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("Sort [") == plan.count("Sort [key_hash") == 1


def test_fact_parts_are_local_days(spark):
    keys = ["198.51.100.232026-03-02 9:00:00/a.aspx", "fe80::12026-03-02 19:00:00/2026-01-01 1:", "no day"]
    assert [r[0] for r in spark.createDataFrame([(k,) for k in keys], "row_key string").select(fact_part()).collect()] == ["2026-03-02_0", "2026-03-02_0", "_0"]
