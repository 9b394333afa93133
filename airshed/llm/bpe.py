"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into pieces (words with their leading space, numbers, punctuation, white space), and
each piece is merged on its own. A piece's adjacent pairs are the leaves of a segment tree that keeps
the smallest (merge rank, position): its root names the leftmost pair of the lowest rank. Each merge
updates three leaves and their paths to the root, until no pair can be merged. Many short pieces are
merged side by side as rows of one array; long ones one at a time.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column: four bytes a
token, so ``length(ids) / 4`` counts them. A null text is encoded as an empty one. Special tokens that
occur in a text are taken as such, as the tokenizers library does by default.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Pieces with more bytes are merged one at a time.
LONG = 64
#: Pieces merged side by side at once.
ROWS = 5_000
#: Merged pieces that a Python worker remembers, over all its tasks.
REMEMBERED = 200_000
#: Characters of text split at once.
GROUP = 1 << 20

_NONE = np.iinfo(np.int32).max
_known: dict[tuple, dict[str, bytes]] = {}


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(c): b for b, c in [*zip(printable, printable), *zip(hidden, range(256, 512))]}


@cache
def _other_numbers() -> frozenset[str]:
    """Numbers that are no decimal digits, such as fractions and Roman numerals."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))


@cache
def _pieces(numbers: str = "") -> re.Pattern:
    """How byte-level tokenizers of this family split a text before merging.

    English contractions; letters, numbers or other signs with a space before them; white space up to the next piece.
    ``numbers``: the text's numbers that are no decimal digits.
    """
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_{numbers}]+| ?[\d{numbers}]+| ?(?:[^\w{_SPACE}]|_)+"
        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


def _split_plain(text: str) -> list[str]:
    numbers = "" if text.isascii() else "".join(sorted(_other_numbers() & set(text)))
    return _pieces(numbers).findall(text)


class BytePairTokenizer:
    """The merges and vocabulary of one tokenizer file."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a byte-level BPE tokenizer without normalisation."""
        found = json.loads(definition)
        model, split = found["model"], found["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or found["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = found["added_tokens"]
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        vocabulary, characters = model["vocab"], _byte_characters()
        self.special = {token["content"]: token["id"] for token in added}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.tokens = [b""] * self.size
        for token, number in vocabulary.items():
            if token not in self.special:
                self.tokens[number] = bytes(characters[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(characters.items(), key=lambda x: x[1])], np.int32)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_pair_ranks", "_byte_pair_ranks")}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; a negative token or an unknown pair has none."""
        pairs = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((self.keys[at] == pairs) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        """Merge ranks of all pairs of two bytes, flat."""
        return self._rank(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def _merge_rows(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and their number by piece, of pieces of 1 to ``width`` bytes merged side by side.

        Arrays are flat, a piece every ``width`` (tokens) or ``2 * width`` (tree) entries; ``width`` is a power of two.
        """
        count = len(starts)
        place = np.arange(width, dtype=np.int32)
        inside = place < lengths[:, None]
        at = np.minimum(starts[:, None] + np.arange(width), len(raw) - 1)
        symbols = raw[at].astype(np.int32)
        tokens = np.where(inside, self.byte_ids[symbols], np.int32(-1))
        tree = np.full((count, 2 * width), _NONE, np.int32)
        ranks = self._byte_pair_ranks[symbols[:, :-1] * 256 + symbols[:, 1:]]
        tree[:, width:-1] = np.where(inside[:, 1:] & (ranks < _NONE), ranks * width + place[:-1], _NONE)
        half = width
        while half > 1:
            np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2], out=tree[:, half // 2 : half])
            half //= 2
        after = np.where(place + 1 < lengths[:, None], place + 1, np.int32(-1))
        before = np.tile(place - 1, (count, 1))
        tokens, tree, after, before = tokens.ravel(), tree.ravel(), after.ravel(), before.ravel()
        rows = np.arange(count)
        while len(rows := rows[tree[2 * width * rows + 1] < _NONE]):
            base, top = width * rows, 2 * width * rows
            best = tree[top + 1]
            here = best % width
            gone = after[base + here]
            following, previous = after[base + gone], before[base + here]
            own = self.merged[best // width]
            tokens[base + here], tokens[base + gone] = own, -1
            after[base + here] = following
            more = following >= 0
            before[(base + following)[more]] = here[more]
            tree[top + width + gone] = _NONE
            rank = self._rank(own, np.where(more, tokens[base + following], -1))
            tree[top + width + here] = np.where(rank < _NONE, rank * width + here, _NONE)
            more = previous >= 0
            rank = self._rank(tokens[(base + previous)[more]], own[more])
            tree[(top + width + previous)[more]] = np.where(rank < _NONE, rank * width + previous[more], _NONE)
            for node in (gone + width, here + width, np.where(more, previous, here) + width):
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    below = top + 2 * node
                    tree[top + node] = np.minimum(tree[below], tree[below + 1])
        left = tokens >= 0
        return tokens[left], left.reshape(count, width).sum(1)

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece; the same tree in plain lists."""
        ranks, size, merged = self._pair_ranks, self.size, self.merged
        tokens = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        none, width = (_NONE, 0), 1 << (len(piece) - 1).bit_length()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))

        def leaf(at: int) -> tuple[int, int]:
            right = tokens[after[at]]
            rank = ranks.get(tokens[at] * size + right) if right >= 0 else None
            return none if rank is None else (rank, at)

        tree = [none] * (2 * width)
        tree[width : width + len(piece)] = map(leaf, range(len(piece)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] is not none:
            rank, here = tree[1]
            gone = after[here]
            tokens[here], tokens[gone] = int(merged[rank]), -1
            after[here] = after[gone]
            if after[here] < len(tokens):
                before[after[here]] = here
            for at in (gone, here, before[here]):
                if at >= 0:
                    node = at + width
                    tree[node] = none if at == gone else leaf(at)
                    while node := node >> 1:
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def merge(self, pieces: Iterable[str], special: bool = True) -> dict[str, bytes]:
        """Packed token ids of each piece."""
        pieces = sorted(pieces, key=len)
        raws = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, raws), np.int64, len(raws))
        starts, held = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(raws) or b" ", np.uint8)
        found = {}
        width = 2
        while width <= LONG:
            group = np.flatnonzero((lengths > width // 2) & (lengths <= width) if width > 2 else lengths <= 2)
            for at in range(0, len(group), ROWS):
                some = group[at : at + ROWS]
                tokens, count = self._merge_rows(held, starts[some], lengths[some], width)
                packed, ends = tokens.astype("<u4").tobytes(), [0, *(4 * np.cumsum(count)).tolist()]
                found.update(zip(map(pieces.__getitem__, some.tolist()), [packed[a:b] for a, b in zip(ends, ends[1:])]))
            width *= 2
        found.update((pieces[at], self._merge_long(raws[at])) for at in np.flatnonzero(lengths > LONG).tolist())
        if special:
            found.update((token, np.array([number], "<u4").tobytes()) for token, number in self.special.items() if token in found)
        return found

    def _split(self, text: str) -> list[str]:
        if not any(token in text for token in self.special):
            return _split_plain(text)
        tokens = sorted(self.special, key=len, reverse=True)
        parts = re.split(f"({'|'.join(map(re.escape, tokens))})", text)
        return [x for part in parts for x in ([part] if part in self.special else _split_plain(part))]

    def encode(self, texts: Iterable[str | None], special: bool = True) -> list[bytes]:
        """Packed token ids of each text. Without ``special``, special tokens in a text are ordinary text."""
        split = self._split if special else _split_plain
        known = _known.setdefault((special, self.size, len(self.keys), int(self.keys.sum()), int((self.keys * self.ranks).sum())), {})
        found, group, characters = [], [], 0

        def finish() -> None:
            pieces = set().union(*group)
            if len(known) + len(pieces) > REMEMBERED:
                known.clear()
            known.update(self.merge(pieces - known.keys(), special))
            found.extend(b"".join(map(known.__getitem__, of)) for of in group)
            group.clear()

        for text in texts:
            group.append(split(text or ""))
            characters += len(text or "")
            if characters >= GROUP:
                finish()
                characters = 0
        finish()
        return found

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encoded(text: Column | str, tokenizer: BytePairTokenizer, special: bool = True) -> Column:
    """Binary column of a text column's packed token ids."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encode((x.as_py() for x in texts), special), pa.binary())

    return encode(text)


def decoded(ids: Column | str, tokenizer: BytePairTokenizer) -> Column:
    """Text column of a column of packed token ids; null stays null."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array((None if x.as_py() is None else tokenizer.decode(x.as_py()) for x in packed), pa.string())

    return decode(ids)
