"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from logweave.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best_by_hand(docs, items, nearest):
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, words in asked.items():
        scores = []
        for doc, c in held:
            norm = 8 * (10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1))
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + norm)) for t in words if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc))
        scores.sort()
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scores[:nearest], 1)]
    return found


def run(spark, docs, items, nearest=10):
    # A column of a name that the search uses itself.
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id long")
    return [tuple(r) for r in lexical_search.search(table, asked, nearest).collect()]


def test_best_documents_equal_scores_by_hand(spark):
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdeÉß7", k=rng.randrange(1, 5))) for _ in range(300)]
    text = lambda n: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, weights=[1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(int(rng.paretovariate(0.8) * 5))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " .,!"), (2003, text(60_000)), (None, docs[5][1]), (7, docs[7][1])]
    items = [(i, text(20)) for i in range(30)] + [(50, docs[3][1]), (51, None), (52, "?"), (53, "nowhere"), (None, text(9)), (1, text(5)), (54, text(4000))]
    assert Counter(run(spark, docs, items)) == Counter(best_by_hand(docs, items, 10))
    assert Counter(run(spark, docs, items, 3)) == Counter(best_by_hand(docs, items, 3))


def test_items_are_searched_for_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 3)
    docs = [(i, f"red green blue w{i} w{i % 3}") for i in range(9)]
    items = [(i, f"w{i} blue green") for i in range(4)]
    assert Counter(run(spark, docs, items, 2)) == Counter(best_by_hand(docs, items, 2))


def test_empty_tables(spark):
    assert run(spark, [], [(1, "a")]) == [] and run(spark, [(1, "a")], []) == []
