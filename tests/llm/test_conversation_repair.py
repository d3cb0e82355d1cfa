"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

from logweave.llm import conversation_repair
from logweave.llm.conversation_repair import Repair, cheapest_edits

TURNS = "conv_id long, turn long, role string, text string, at string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def all_edits(roles, faults):
    """The cheapest edits by trying every one; more than one insertion in a row never pays."""

    @lru_cache(None)
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(roles) and last in ("", "a") else []
        add = lambda price, letter, way: ways.append((price + way[0], letter + way[1]))
        if not inserted:
            for r in AFTER[last].replace("s", ""):
                add(2, "I", rest(i, r, True))
        if i < len(roles):
            add(3, "D", rest(i + 1, last, False))
            if faults[i] != "-":
                broken = int(faults[i] == "t")
                if roles[i] in AFTER[last]:
                    add(broken, "K", rest(i + 1, roles[i], False))
                for r in AFTER[last].replace("s", ""):
                    add(2 + broken, "R", rest(i + 1, r, False))
        return min(ways, default=(10**9, ""))

    return rest(0, "", False)


def test_cheapest_edits_equal_a_search_over_all():
    rng = random.Random(12)
    for _ in range(3000):
        n = rng.randrange(0, 12)
        roles, faults = "".join(rng.choices("suax", [1, 4, 4, 1], k=n)), "".join(rng.choices(".t-", [6, 2, 1], k=n))
        got = min(filter(None, (cheapest_edits(roles, faults, 0, leave) for leave in (0, 3))))
        assert got == all_edits(roles, faults), (roles, faults)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "assistant", "Hello.", ""),
        (2, 0, "user", "Why?", ""), (2, 0, "user", "Why?", ""), (2, 3, "assistant", "Because ", ""), (2, 4, None, None, ""),
        (3, 5, "assistant", "So.\n", ""), (None, None, "user", "Lost.", ""),
    ]
    repair = Repair(spark.createDataFrame(rows, TURNS))
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in repair.report(ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 7, "KDKD", digest("user:Why?", "assistant:Because ")),
        3: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:So.\n")),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Lost.", "assistant:")),
    }
    turns = [tuple(r) for r in repair.repaired_turns().where("conv_id = 3").orderBy("segment", "step").select("edit", "role", "text").collect()]
    assert turns == [("I", "user", ""), ("K", "assistant", "So.\n")]


def test_long_conversations_in_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", 3)
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["", "a.", f"{t}.", f"{t}"]), "") for c, n in enumerate([150, 1, 9, 40]) for t in range(n)]
    got = {r["conv_id"]: r for r in Repair(spark.createDataFrame(rows, TURNS)).report(spark.range(0).withColumnRenamed("id", "conv_id")).collect()}
    for c in range(4):
        seen, faults, roles = set(), "", ""
        for _, _, role, text, _ in (r for r in rows if r[0] == c):
            faults += "-" if not text or (role, text) in seen else "." if text.endswith(".") else "t"
            seen.add((role, text))
            roles += role[0]
        assert (got[c]["cost"], got[c]["audit"]) == all_edits(roles, faults)
        assert got[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert Repair(empty).report(empty).isEmpty()
