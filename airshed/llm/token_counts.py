"""Token counts of texts, without keeping the tokens.

Texts are cut where the supported tokenizers never join or merge anything: at ASCII white space, and between a
plain letter or digit and a sign. The counts of the parts then add up to the text's, whatever its length. Each
distinct part is encoded once in an Arrow batch, in groups of about equal bytes, and only its length is kept;
a worker remembers the lengths of short parts for its next batches. A part too long for that, such as an encoded
image, is cut before its digits, which stand alone too.

Null and empty texts have no tokens. Strings of special tokens inside a text count as the library reads them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text that are split, or of distinct parts that are encoded, at once; a single part can be longer.
GROUP_BYTES = 1 << 18
#: Longer parts are cut before their digits.
LONG_BYTES = 1 << 16
#: Lengths that a Python worker remembers, of parts of at most ``SHORT_BYTES`` bytes.
REMEMBERED = 1_000_000
SHORT_BYTES = 64

_PARTS = re.compile(rb"[a-z0-9]+(?=[!-/:-@\[-`{-~])|\S+")
_BEFORE_DIGIT = re.compile(rb"(?<=[!-~])(?=[0-9])")


def check_definition(definition: str) -> str:
    """The JSON text of a tokenizer, if the parts of a text can be counted on their own."""
    found = json.loads(definition)
    steps = (found["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    pattern = steps[0].get("pattern", {}).get("Regex", "")
    apart = r"|[\p{L}]+|[\p{N}]|" in pattern and pattern.endswith(r"[^\s\p{L}\p{N}]+") and steps[0]["behavior"] == "Removed"
    lower = {"type": "Lowercase"} in (found["normalizer"] or {}).get("normalizers", [])
    if not (apart and steps[0]["invert"] and lower) or found["post_processor"]:
        raise ValueError("only tokenizers that ignore case, drop white space and part words, digits and signs are supported")
    if any(token["single_word"] or re.search(r"[\s\d]", token["content"]) for token in found["added_tokens"]):
        raise ValueError("added tokens with white space, digits or rules on their surroundings are not supported")
    return definition


class _Counter:
    """Counts tokens within one Python worker."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token["content"].lower().encode() for token in json.loads(definition)["added_tokens"]]
        self.known: dict[bytes, int] = {}

    def split(self, text: bytes) -> list[bytes]:
        lower = text.lower()
        if any(token in lower for token in self.special):
            parts = text.split()  # signs belong to these tokens, and case matters in them
        else:
            parts = _PARTS.findall(lower)
        if len(text) > LONG_BYTES and len(max(parts, key=len, default=b"")) > LONG_BYTES:
            parts = [x for part in parts for x in (_BEFORE_DIGIT.split(part) if len(part) > LONG_BYTES else [part])]
        return parts

    def lengths(self, parts: Iterable[bytes]) -> dict[bytes, int]:
        """Number of tokens of each part; a group of parts is encoded as one text."""
        found, group, size = {}, [], 0

        def finish() -> None:
            words = [part.decode() for part in group]
            encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            starts = np.cumsum([0, *(len(word) + 1 for word in words)])
            tokens = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
            found.update(zip(group, np.diff(np.searchsorted(tokens, starts)).tolist()))
            group.clear()

        for part in parts:
            group.append(part)
            size += len(part)
            if size >= GROUP_BYTES:
                finish()
                size = 0
        finish()
        return found

    def count(self, texts: list[bytes]) -> list[int]:
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        found = self.lengths(set().union(*split) - self.known.keys())
        self.known.update(found)
        counts = [sum(map(self.known.__getitem__, parts)) for parts in split]
        for part in found:
            if len(part) > SHORT_BYTES:
                del self.known[part]
        return counts


@cache
def _counter(definition: str) -> _Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return _Counter(definition)


def count_tokens(text: Column | str, definition: str) -> Column:
    """Column with the number of tokens of each text; ``definition``: the JSON text of the tokenizer."""
    check_definition(definition)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter, found, group, size = _counter(definition), [], [], 0
        for text in texts.cast(pa.large_binary()):
            group.append(text.as_py() or b"")
            size += len(group[-1])
            if size >= GROUP_BYTES:
                found += counter.count(group)
                group, size = [], 0
        return pa.array(found + counter.count(group), pa.int64())

    return counted(text)
