"""Conversations as token sequences with a loss mask.

A turn reads ``### role: text</turn>`` and a line break. The three markers are reserved token ids after
those of the vocabulary; roles and texts are encoded on their own and spliced between them, so no text can
produce a marker or merge with one. In the text form, markers that occur inside roles and texts carry a
backslash, as do backslashes, which makes that form reversible too.

The loss mask covers the texts of the ``assistant`` and nothing else. It is the running sum of steps: one up
where such a text begins, one down where it ends.

Turns are ordered by ``turn`` (nulls first), then role and text; null roles and texts are empty. A conversation is one
row of the result, so it must fit in a task's memory. Other columns are ignored.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm.bpe import BytePairTokenizer, encoded

#: Texts of the reserved ids, in order: a turn begins, its text begins, it ends.
MARKERS = ("### ", ": ", "</turn>\n")
LEARNED_ROLE = "assistant"

_CONTROL = r"\\|###|</turn>"
_READ = T.StructType([
    T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
    T.StructField("loss_text", T.StringType()),
    T.StructField("formatted", T.StringType()),
])
_TOKENS = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("loss_mask", T.BinaryType())])


def escape(text: str, more: str = "") -> str:
    """Put a backslash before control strings; ``more`` is a pattern of others."""
    return re.sub(_CONTROL + more, r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(rf"\\({_CONTROL}|:)", r"\1", text)


def format_chats(conversations: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """``(conv_id, token_ids, loss_mask)``: packed ids, four bytes a token, and one byte a token, 1 where it counts."""
    begin, middle, end = (np.array([tokenizer.size + k], "<u4").tobytes() for k in range(len(MARKERS)))

    @F.arrow_udf("string")
    def escaped(texts: pa.Array, is_role: pa.Array) -> pa.Array:
        return pa.array([escape(t.as_py() or "", "|:" if r.as_py() else "") for t, r in zip(texts, is_role)], pa.string())

    @F.arrow_udf(_TOKENS)
    def assembled(turns: pa.Array) -> pa.Array:
        ids, masks = [], []
        for conversation in turns:
            parts, steps = [], []
            for turn in conversation.as_py():
                parts += [begin, turn["role_ids"], middle, turn["text_ids"], end]
                steps += [0, 0, 0, int(turn["learned"]), 0]
            lengths, steps = np.fromiter(map(len, parts), np.int64, len(parts)) // 4, np.array(steps)
            starts = np.cumsum(lengths) - lengths
            change = np.zeros(int(lengths.sum()) + 1, np.int64)
            np.add.at(change, starts, steps)
            np.add.at(change, starts + lengths, -steps)
            ids.append(b"".join(parts))
            masks.append(np.cumsum(change)[:-1].astype(np.uint8).tobytes())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(masks, pa.binary())], ["token_ids", "loss_mask"])

    def segment(column: str, is_role: bool):
        return encoded(escaped(F.col(column), F.lit(is_role)), tokenizer, special=False)

    turns = conversations.select(
        "conv_id", "turn", "role", "text", segment("role", True).alias("role_ids"), segment("text", False).alias("text_ids"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"),
    )
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids", "text_ids", "learned"))).alias("turns")
    )
    slim = F.transform("turns", lambda t: F.struct(t.role_ids.alias("role_ids"), t.text_ids.alias("text_ids"), t.learned.alias("learned")))
    return grouped.select("conv_id", assembled(slim).alias("made")).select("conv_id", "made.*")


def read_chats(formatted: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """``(conv_id, turns, loss_text, formatted)`` from token ids and mask alone.

    ``loss_text`` joins all text under the mask, ``formatted`` is the whole sequence in its text form.
    """
    first = tokenizer.size

    def text(ids: np.ndarray) -> str:
        return tokenizer.decode(ids.tobytes())

    @F.arrow_udf(_READ)
    def read(token_ids: pa.Array, loss_mask: pa.Array) -> pa.Array:
        rows = []
        for packed, mask in zip(token_ids, loss_mask):
            ids, counts = np.frombuffer(packed.as_py(), "<u4"), np.frombuffer(mask.as_py(), np.uint8)
            marks = np.flatnonzero(ids >= first).tolist()
            parts = [text(ids[a + 1 : b]) for a, b in zip(marks, [*marks[1:], len(ids)])]
            rows.append({
                "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in zip(parts[::3], parts[1::3])],
                "loss_text": unescape(text(ids[counts == 1])),
                "formatted": "".join(MARKERS[ids[m] - first] + part for m, part in zip(marks, parts)),
            })
        return pa.array(rows, pa.struct([
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.string()), ("formatted", pa.string()),
        ]))

    return formatted.select("conv_id", read("token_ids", "loss_mask").alias("read")).select("conv_id", "read.*")
