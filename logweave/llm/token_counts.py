"""Exact token counts of byte-level BPE tokenizers, by finite-state transducers.

Two deterministic transducers take the place of the tokenizer:

* The splitter reads characters by class and emits 1 where a new piece (a word with its leading
  space, a number, a run of signs or white space, a contraction) starts. It has eight states, so a
  chunk of text is a map from states to states. Chunks are read side by side, their maps are
  composed by a parallel prefix scan, and a second reading from the then known states emits.
* The merger reads the bytes of a piece. The tokens of a prefix of a piece are known at every byte,
  so each transition is annotated with the change of their number; the sum along a piece is its
  token count. States are made when first met and kept while the worker lives.

Special tokens inside a text count as one token each, as the library's default has it.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.wordscan import text_bytes

CHUNK = 64
SLICE = 1 << 19
MOST_STATES = 350_000
#: Pairs of tokens whose fit a worker remembers, about 0.1 GB.
MOST_PAIRS = 500_000
LONG_PIECE = 512
NO_MERGE = 1 << 40

#: Options of a tokenizer file that change its tokens and aren't compiled.
MODEL_OPTIONS = ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"]
TOKEN_OPTIONS = ["single_word", "lstrip", "rstrip"]

LETTER, NUMBER, SIGN, SPACE_THEN_TEXT, BLANK_THEN_TEXT, BLANK, SHORT_CONTRACTION, LONG_CONTRACTION = range(8)
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_BLANKS, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)


def _split_step(state: int, symbol: int) -> tuple[int, int]:
    """Next state of the splitter, and 1 if a piece starts with the character just read."""
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (FRESH if state == ONE_LEFT else ONE_LEFT), 0
        return IN_LETTERS, int(state not in (IN_LETTERS, AFTER_SPACE))
    if symbol == NUMBER:
        return IN_NUMBERS, int(state not in (IN_NUMBERS, AFTER_SPACE))
    if symbol == SPACE_THEN_TEXT:
        return AFTER_SPACE, 1
    if symbol == BLANK_THEN_TEXT:
        return FRESH, 1
    if symbol == BLANK:
        return IN_BLANKS, int(state != IN_BLANKS)
    if symbol != SIGN and state not in (IN_SIGNS, AFTER_SPACE):
        return (ONE_LEFT if symbol == SHORT_CONTRACTION else TWO_LEFT), 1
    return IN_SIGNS, int(state not in (IN_SIGNS, AFTER_SPACE))


class Splitter:
    """Finds where pieces start. Symbols 8 to 15 are 0 to 7 as the first character of a text."""

    def __init__(self) -> None:
        steps = [[_split_step(state if symbol < 8 else FRESH, symbol % 8) for state in range(8)] for symbol in range(16)]
        self.next_state = np.array([[s[0] for s in row] for row in steps], np.uint8)
        self.starts = np.array([[s[1] for s in row] for row in steps], bool)
        maps = {tuple(range(8)): 0}
        order = [tuple(range(8))]
        for one in order:  # grows while it is read, until every composition is in it
            for row in self.next_state.tolist():
                after = tuple(row[state] for state in one)
                if after not in maps:
                    maps[after] = len(order)
                    order.append(after)
        self.then_symbol = np.array([[maps[tuple(row[s] for s in one)] for row in self.next_state.tolist()] for one in order], np.uint16)
        self.then_map = np.array([[maps[tuple(b[s] for s in a)] for b in order] for a in order], np.uint16)
        self.from_fresh = np.array([one[FRESH] for one in order], np.uint8)
        self.classes = np.full(0x110000, SIGN, np.uint8)
        for code in range(0x110000):
            kind = unicodedata.category(chr(code))[0]
            if kind in "LN":
                self.classes[code] = LETTER if kind == "L" else NUMBER
        self.classes[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK

    def symbols(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Splitter symbols of the characters; texts start at firsts."""
        kinds = self.classes[codes]
        blank = kinds == BLANK
        text_next = np.zeros(len(codes), bool)
        text_next[:-1] = ~blank[1:]
        text_next[firsts[firsts > 0] - 1] = False
        kinds[blank & text_next] = BLANK_THEN_TEXT
        kinds[(codes == 32) & text_next] = SPACE_THEN_TEXT
        ends = np.append(firsts[1:], len(codes))
        marks = np.flatnonzero(codes == 39)
        if len(marks):
            room = ends[np.searchsorted(firsts, marks, "right") - 1] - marks
            padded = np.append(codes, [0, 0])
            one, two = padded[marks + 1], padded[marks + 2]
            kinds[marks[(room > 1) & np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
            pairs = one.astype(np.int64) * 65536 + two
            kinds[marks[(room > 2) & np.isin(pairs, [ord(a) * 65536 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG_CONTRACTION
        kinds[firsts] += 8
        return kinds

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions at which pieces start."""
        chunks = -(-len(symbols) // CHUNK)
        padded = np.full(chunks * CHUNK, BLANK, np.uint8)
        padded[: len(symbols)] = symbols
        rows = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        maps = np.zeros(chunks, np.uint16)
        for row in rows:
            maps = self.then_symbol[maps, row]
        step = 1
        while step < chunks:  # after it, each map takes in all chunks before it
            maps[step:] = self.then_map[maps[:-step], maps[step:]]
            step *= 2
        states = np.append(np.uint8(FRESH), self.from_fresh[maps[:-1]])
        begins = np.empty(rows.shape, bool)
        for k, row in enumerate(rows):
            begins[k] = self.starts[row, states]
            states = self.next_state[row, states]
        return np.flatnonzero(begins.T.ravel()[: len(symbols)])


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins of byte-level vocabularies: printable bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merger:
    """Counts BPE tokens of pieces; a state holds what later bytes can still change.

    A state lists the places before which a token may still end up starting: for each, the node of
    the vocabulary's trie that the bytes since then reach, the last token before it, and how many
    tokens fewer there are up to it.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.child: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, bytes] = {}
        nodes, self.inner = 1, {0}
        for token in tokens:
            node = 0
            for byte in token:
                self.inner.add(node)
                if (node, byte) not in self.child:
                    self.child[node, byte] = nodes
                    nodes += 1
                node = self.child[node, byte]
            self.token_at[node] = token
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: list[tuple] = [((0, None, 0),)]
        self.ids = {self.states[0]: 0}
        self.table = np.full((1024, 64), -1, np.int32)
        self.column = np.full(256, -1, np.int32)
        self.bytes: list[int] = []

    def encode(self, piece: bytes) -> list[bytes]:
        """BPE by its definition: merge the pair of lowest rank until none is left."""
        parts = [bytes([b]) for b in piece]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
            if (lowest := min(ranks)) == NO_MERGE:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        if (known := self.fits.get((left, right))) is None:
            known = self.fits[left, right] = self.encode(left + right) == [left, right]
        return known

    def _add(self, key: int) -> None:
        """Make the transition of one state and byte: next state * 64 + change of the token count + 32."""
        width = self.table.shape[1]
        state, byte = self.states[key // width], self.bytes[key % width]
        moved = [(self.child[node, byte], last, fewer) for node, last, fewer in state if (node, byte) in self.child]
        last, change = next(
            (token, fewer + 1) for node, before, fewer in moved
            if (token := self.token_at.get(node)) and (before is None and self.encode(token) == [token] or before is not None and self._stay_apart(before, token)))
        after = tuple((node, before, fewer - change) for node, before, fewer in moved if node in self.inner) + ((0, last, 0),)
        if after not in self.ids:
            self.ids[after] = len(self.states)
            self.states.append(after)
            if len(self.states) > len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table[: len(self.table) // 2], -1)])
        self.table.ravel()[key] = self.ids[after] * 64 + change + 32

    def _columns(self, data: np.ndarray) -> np.ndarray:
        """The table columns of the data's bytes; a byte gets its column when it first occurs."""
        present = np.flatnonzero(np.bincount(data, minlength=256))
        for byte in present[self.column[present] < 0].tolist():
            self.column[byte] = len(self.bytes)
            self.bytes.append(byte)
        if len(self.bytes) > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
            return self._columns(data)
        return self.column[data]

    def counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Token counts of the pieces of data, read side by side, the longest first."""
        if len(self.states) > MOST_STATES:
            self.clear()
        if len(self.fits) > MOST_PAIRS:
            self.fits.clear()
        columns = self._columns(data)
        width = self.table.shape[1]
        order = np.argsort(-lengths, kind="stable")
        at, left = starts[order], lengths[order]
        total, states = np.zeros(len(order), np.int64), np.zeros(len(order), np.int32)
        long = int(np.searchsorted(-left, -LONG_PIECE, "left"))
        for k in range(long):
            state = 0
            for column in columns[at[k] : at[k] + left[k]].tolist():
                if self.table[state, column] < 0:
                    self._add(state * width + column)
                step = int(self.table[state, column])
                state, total[k] = step >> 6, total[k] + (step & 63) - 32
        active = np.searchsorted(-left[long:], -np.arange(int(left[long]) if long < len(left) else 0), "left") + long
        for k, end in enumerate(active.tolist()):
            keys = states[long:end] * width + columns[at[long:end] + k]
            steps = self.table.ravel()[keys]
            if steps.min() < 0:
                for key in np.unique(keys[steps < 0]).tolist():
                    self._add(key)
                steps = self.table.ravel()[keys]
            total[long:end] += (steps & 63) - 32
            states[long:end] = steps >> 6
        out = np.empty_like(total)
        out[order] = total
        return out


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file (.json) defines them."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be compiled")
        chosen = [o for o in MODEL_OPTIONS if spec["model"].get(o)] + [o for t in spec["added_tokens"] for o in TOKEN_OPTIONS if t.get(o)]
        if splitter.get("add_prefix_space", True) or not splitter.get("use_regex", True) or chosen:
            raise ValueError(f"tokenizer options that can't be compiled: {chosen or splitter}")
        letters = _byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merger = Merger([tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs])
        self.splitter = Splitter()
        self.special = [t["content"] for t in spec["added_tokens"]]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null counts as an empty text."""
        found = np.zeros(len(texts), np.int64)
        owner, pieces = None, np.ones(len(texts), np.int64)
        for mark in self.special:
            if pc.any(pc.match_substring(texts, mark)).as_py():
                parts = [(t or "").split(mark) for t in texts.to_pylist()]
                sizes = np.array([len(p) for p in parts])
                owner = np.repeat(np.arange(len(parts)) if owner is None else owner, sizes)
                found += np.bincount(owner, minlength=len(found)) - pieces
                pieces = np.bincount(owner, minlength=len(found))
                texts = pa.array([x for p in parts for x in p], pa.large_string())
        data, offsets = text_bytes(texts)
        each, first = np.zeros(len(texts), np.int64), 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
            each[first:last] = self._slice(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last
        return found + (each if owner is None else np.bincount(owner, each, len(found)).astype(np.int64))

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        filled = np.unique(offsets[:-1][np.diff(offsets) > 0])
        starts = heads[self.splitter.piece_starts(self.splitter.symbols(codes, np.searchsorted(heads, filled)))]
        counts = self.merger.counts(data, starts, np.diff(np.append(starts, len(data))))
        sums = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(sums[np.searchsorted(starts, offsets)])


_counters: dict[int, TokenCounter] = {}


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Token counts of whole texts: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer_file`` is read here and sent to the executors. Null and empty texts have no bytes
    and no tokens. Every input row gives one row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        key = hash(definition.value)
        if key not in _counters:
            _counters[key] = TokenCounter(definition.value)
        return pa.array(_counters[key].count(texts), pa.int64())

    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE in the folder TOKENIZER_DIR names."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
