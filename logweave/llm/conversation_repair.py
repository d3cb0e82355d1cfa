"""Repair of broken conversations: the cheapest edits that make turns alternate as they should.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn; the first letter of a role tells which it is. Blank and repeated turns have to go. The edits
and their costs: K keep a turn 0, R give it the role user or assistant 2, D delete it 3, I insert an
empty user or assistant turn 2. A turn that stays although its text breaks off costs 1 more. Of
equally cheap repairs the one whose edits, written as letters, come first is taken.

The edits form a lattice: how many turns are done, and which turn was written last. The cheapest
path is searched from both ends at once. Long conversations are cut into segments, which are solved
side by side for all states at their ends and then put together.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

#: Segments have at most 2 to the power of this many turns.
SEGMENT_BITS = 9
BLANKS = " \t\n\v\f\r"

# What was written last: nothing, a system, a user or an assistant turn; and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FOLLOWS = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_SOUND = (NOTHING, ASSISTANT)
_NAMES = {USER: "user", ASSISTANT: "assistant"}


def _moves(role: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Edits of one turn: state before, state after, cost, letter. ``fault`` is '-' if the turn has to go, 't' if it breaks off."""
    moves = [(state, state, 3, "D") for state in range(4)]
    if fault != "-":
        broken = int(fault == "t")
        kept = _STATES.get(role)
        moves += [(before, kept, broken, "K") for before in _FOLLOWS.get(kept, ())]
        moves += [(before, state, 2 + broken, "R") for state in _NAMES for before in _FOLLOWS[state]]
    return moves


_INSERTS = [(before, state, 2, "I") for state in _NAMES for before in _FOLLOWS[state]]


# What the functions on whole columns return.
_SEGMENT_PATHS = "array<struct<entry int, leave int, cost long, edits string>>"
_JOINED_PATHS = "struct<cost long, audit string, entries array<int>, edits array<string>>"
_WRITTEN_TURNS = "array<struct<edit string, turn int, role string>>"


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str, entry: int, leave: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``entry`` to ``leave`` over all turns.

    Both searches settle places by cost, and at equal cost those first that free moves lead away
    from. They end when no cheaper or equally cheap way can still cross, then the least letters of all
    crossings are taken.
    """
    n = len(roles)
    moves = [_moves(r, f) for r, f in zip(roles, faults)]
    labels: list[dict] = [{(0, entry): (0, "")}, {(n, leave): (0, "")}]
    heaps, settled = [[(0, 0, entry)], [(0, 0, leave)]], [set(), set()]
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        way = int(heaps[1][0] < heaps[0][0])
        cost, done, state = heapq.heappop(heaps[way])
        at = (n - done if way else done, state)
        if at in settled[way]:
            continue
        settled[way].add(at)
        letters = labels[way][at][1]
        row = at[0] - 1 if way else at[0]
        steps = [(0, m) for m in _INSERTS] + ([(1, m) for m in moves[row]] if 0 <= row < n else [])
        for used, (before, after, price, letter) in steps:
            here, there = (after, before) if way else (before, after)
            if here != state:
                continue
            place = (at[0] - used if way else at[0] + used, there)
            label = (cost + price, letter + letters if way else letters + letter)
            if place not in labels[way] or label < labels[way][place]:
                labels[way][place] = label
                heapq.heappush(heaps[way], (label[0], done + used, there))
                other = labels[1 - way].get(place)
                if other and (best is None or label[0] + other[0] < best):
                    best = label[0] + other[0]
        if at in labels[1 - way] and (best is None or cost + labels[1 - way][at][0] < best):
            best = cost + labels[1 - way][at][0]
    crossings = [(a[0] + b[0], a[1] + b[1]) for at, a in labels[0].items() if (b := labels[1].get(at))]
    return min(crossings, default=None)


def _segment_paths(roles: pa.Array, faults: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    found = []
    for r, f, begins, ends in zip(*(c.to_pylist() for c in (roles, faults, first, last))):
        pairs = [(a, b) for a in ((NOTHING,) if begins else range(4)) for b in (_SOUND if ends else range(4))]
        paths = [(pair, cheapest_edits(r, f, *pair)) for pair in pairs]
        found.append([{"entry": a, "leave": b, "cost": path[0], "edits": path[1]} for (a, b), path in paths if path])
    return pa.array(found, pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))


def _joined_paths(segments: pa.Array) -> pa.Array:
    """The cheapest way through all segments of a conversation, with each one's entry state and edits."""
    found = []
    for parts in segments.to_pylist():
        best, back = {NOTHING: (0, "")}, []
        for part in parts:
            reached: dict[int, tuple] = {}
            for p in part["paths"]:
                if p["entry"] in best:
                    cost, letters = best[p["entry"]]
                    way = (cost + p["cost"], letters + p["edits"], p["entry"], p["edits"])
                    reached[p["leave"]] = min(way, reached.get(p["leave"], way))
            back.append(reached)
            best = {state: way[:2] for state, way in reached.items()}
        state = min((s for s in _SOUND if s in best), key=best.get)
        total, entries, edits = best[state], [], []
        for reached in reversed(back):
            _, _, entry, letters = reached[state]
            entries.append(entry)
            edits.append(letters)
            state = entry
        found.append({"cost": total[0], "audit": total[1], "entries": entries[::-1], "edits": edits[::-1]})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("entries", pa.list_(pa.int32())), ("edits", pa.list_(pa.string()))]))


def _written_turns(roles: pa.Array, entries: pa.Array, edits: pa.Array) -> pa.Array:
    """The turns that a segment's edits write: the edit, the place of the turn it keeps, and the role it gives."""
    found = []
    for r, state, letters in zip(roles.to_pylist(), entries.to_pylist(), edits.to_pylist()):
        written, at = [], 0
        for letter in letters:
            if letter == "K":
                state = _STATES[r[at]]
            elif letter != "D":
                state = ASSISTANT if state == USER else USER
            if letter != "D":
                written.append({"edit": letter, "turn": None if letter == "I" else at, "role": None if letter == "K" else _NAMES[state]})
            at += letter != "I"
        found.append(written)
    return pa.array(found, pa.list_(pa.struct([("edit", pa.string()), ("turn", pa.int32()), ("role", pa.string())])))


class Repair:
    """The repair of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken by turn, those without one first, and equal ones by role, then text.
    A null role or text is an empty one, rows without a conv_id are one conversation. No conversation
    has to fit in one task, but the letters of its edits have to fit in one value.
    """

    def __init__(self, turns: DataFrame):
        rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        # Ranges are cut by the beginnings of texts, which a sample of may go to the driver.
        order = ["conv_id", "turn", "role", F.left("text", F.lit(50))]
        ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
        #: All turns in order; ``at`` grows along every conversation, by 1 within a part.
        self.turns = materialize(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
        self.marked = materialize(self._faults(), "turn-faults")
        self.segments, self.repairs = self._repairs()

    def _faults(self) -> DataFrame:
        """Each turn's first letter and fault: blank, duplicate, truncated or none."""
        firsts = self.turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
        ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
        fault = (F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
                 .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
        initial = F.left("role", F.lit(1))
        letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("letter")
        return self.turns.select("conv_id", "turn", "at", letter, ending.alias("ending")).join(firsts, "at", "left").select("conv_id", "turn", "at", "letter", fault.alias("fault"))

    def _repairs(self) -> tuple[DataFrame, DataFrame]:
        code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", "t").otherwise(".")
        segments = self.marked.groupBy("conv_id", F.shiftright("at", SEGMENT_BITS).alias("segment")).agg(
            F.array_sort(F.collect_list(F.struct("at", "letter", code.alias("code")))).alias("turns"))
        along = Window.partitionBy("conv_id").orderBy("segment")
        text = lambda name: F.array_join(F.transform("turns", lambda t: t[name]), "")
        coded = segments.select("conv_id", "segment", F.col("turns")[0]["at"].alias("at"), text("letter").alias("letters"), text("code").alias("codes"),
                                F.lag("segment").over(along).isNull().alias("first"), F.lead("segment").over(along).isNull().alias("last"))
        solved = coded.select("conv_id", "segment", "at", "letters", F.arrow_udf(_segment_paths, _SEGMENT_PATHS)("letters", "codes", "first", "last").alias("paths"))
        joined = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "at", "letters", "paths"))).alias("parts"))
        repaired = materialize(joined.select("conv_id", F.transform("parts", lambda p: F.struct(p["segment"].alias("segment"), p["at"].alias("at"), p["letters"].alias("letters"))).alias("parts"),
                                             F.arrow_udf(_joined_paths, _JOINED_PATHS)("parts").alias("way")), "conversation-repairs")
        return repaired.select("conv_id", F.explode(F.arrays_zip("parts", "way.entries", "way.edits")).alias("s")), repaired.select("conv_id", "parts", "way.cost", "way.audit")

    def repaired_turns(self) -> DataFrame:
        """The turns of the repaired conversations: conv_id, segment, step (their order), edit, role, text."""
        written = self.segments.select("conv_id", "s.parts.segment", F.col("s.parts.at").alias("begin"),
                                       F.posexplode(F.arrow_udf(_written_turns, _WRITTEN_TURNS)("s.parts.letters", "s.entries", "s.edits")).alias("step", "w"))
        placed = written.select("conv_id", "segment", "step", "w.edit", F.col("w.role").alias("given"), (F.col("begin") + F.col("w.turn")).alias("at"))
        return placed.join(self.turns.select("at", "role", "text"), "at", "left").select(
            "conv_id", "segment", "step", "edit", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def report(self, conversations: DataFrame) -> DataFrame:
        """One row for each conv_id of ``conversations`` or the turns, with what was wrong and how it was repaired.

        gaps counts the turn numbers missing between the first and the last, illegal the neighbours
        whose roles may not follow each other, and blank, duplicate and truncated the turns with that
        fault. repaired_sha256 is the digest of the repaired turns as lines ``role:text``. A conversation
        without turns has zeros, an empty audit and the digest of an empty text.
        """
        turns = self.marked.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
        letters = F.array_join(F.transform("parts", lambda p: p["letters"]), "")
        pairs = F.transform(F.sequence(F.lit(1), F.length("letters") - 1), lambda i: F.substring("letters", i, F.lit(2)))
        illegal = F.when(F.length("letters") > 1, F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))).otherwise(0).cast("long")
        repairs = self.repairs.select("conv_id", "cost", "audit", letters.alias("letters")).select("conv_id", "cost", "audit", illegal.alias("illegal"))
        parts = [conversations.select("conv_id").distinct(), turns, repairs, digests(self.repaired_turns())]
        both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("conv_id")
        numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        texts = {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
        return both.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in numbers], *[F.coalesce(F.max(c), F.lit(v)).alias(c) for c, v in texts.items()])


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256 of each conversation with turns. Turns are hashed as they come, so none has to be held whole."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field("conv_id").type), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "repaired_sha256"])
            last = batch.schema.field("conv_id").type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], last), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(rows, f"conv_id {kind}, repaired_sha256 string")
