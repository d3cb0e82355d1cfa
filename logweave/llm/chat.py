r"""Format conversations for training, token by token.

A turn is formatted as ``<|turn|>role<|text|>text<|end|>``. The three marks are reserved token ids
beyond the tokenizer's vocabulary. Role and text are encoded on their own and the marks spliced in,
so no text can produce a mark. In the written form, ``<|`` inside a role or text is escaped: one
backslash is added between ``<`` and ``|``, after any that stand there. The loss mask is the prefix
sum of +1 where an assistant's text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = "conv_id long, turn long, formatted string, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = True  # their strings in a text are ordinary text
    return found


def _definition(conversations: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return conversations.sparkSession.sparkContext.broadcast(f.read())


def format_turns(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, token_ids, loss_mask.

    Turns of a conversation, put together by turn, are its training sequence. Null roles and texts
    are empty. Every input row gives one row; other columns are ignored.
    """
    definition = _definition(conversations, tokenizer_file)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        turn_id, text_id, end_id = (tokenizer.get_vocab_size() + k for k in range(3))
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                roles, texts = ([escape(x or "") for x in batch.column(c).to_pylist()] for c in ("role", "text"))
                coded = tokenizer.encode_batch([*roles, *texts], add_special_tokens=False)
                tokens, masks = [], []
                for i, role in enumerate(roles):
                    head, body = coded[i].ids, coded[len(roles) + i].ids
                    tokens.append([turn_id, *head, text_id, *body, end_id])
                    change = np.zeros(len(tokens[-1]), np.int8)
                    if role == "assistant":
                        change[len(head) + 2] += 1
                        change[-1] -= 1
                    masks.append(np.cumsum(change) > 0)
                written = [f"{TURN}{r}{TEXT}{t}{END}" for r, t in zip(roles, texts)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id").cast(pa.int64()), batch.column("turn").cast(pa.int64()), pa.array(written, pa.string()),
                                                  pa.array(tokens, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))], names=["conv_id", "turn", "formatted", "token_ids", "loss_mask"])

    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(rows, FORMATTED)


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What the token sequences of ``format_turns`` say, read back, one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of the text under the loss mask) and formatted_chars. Turns are read
    in order and hashed as they come, so a conversation may be longer than memory.
    """
    definition = _definition(formatted, tokenizer_file)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        text_id = tokenizer.get_vocab_size() + 1
        read = lambda ids: unescape(tokenizer.decode(ids, skip_special_tokens=False))
        current, begun = None, False
        for batch in batches:
            done = []
            for conv, written, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "token_ids", "loss_mask"))):
                if not begun or conv != current:
                    if begun:
                        done.append((current, turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, begun, turns, said, loss_chars, loss, chars = conv, True, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                middle = ids.index(text_id)
                said.update(f"{read(ids[1:middle])}\n{read(ids[middle + 1 : -1])}\n".encode())
                learnt = read([i for i, m in zip(ids, mask) if m])
                loss.update(learnt.encode())
                turns, loss_chars, chars = turns + 1, loss_chars + len(learnt), chars + len(written)
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))
        if begun:
            yield pa.RecordBatch.from_pydict(dict(zip(names, ([x] for x in (current, turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars)))))

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
