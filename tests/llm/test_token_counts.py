"""Token counts equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import json
import os

import pytest
from tokenizers import Tokenizer

from airshed.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def definition() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library(spark, definition):
    texts = [
        None, "", " \n\t", "It's Bob's 2nd e-mail, isn't it?! (no...)", "a.b.c 1.2.3 x_y", "caf\u00e9. cafe\u0301. \u2014. \u0130stanbul",
        "a \u0301b", "<|endoftext|>.x <|ENDOFTEXT|> a<|startoftext|>9", "\ud55c\uad6d\uc5b4 \u4e2d\u6587\u3002\u00bd\u2160", "a\x85b\x1c\x1dc\u3000d",
        "x" * 70_000 + "1" + "y" * 9 + "'s2'3", "7" * 70_000, "word " * 50_000, "word " * 50_000,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(rows.select("doc_id", count_tokens("text", definition)).collect())
    library = Tokenizer.from_str(definition)
    assert found == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert rows.limit(0).select(count_tokens("text", definition)).collect() == []


def test_other_tokenizers_are_refused(definition):
    other = json.loads(definition)
    other["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False}
    with pytest.raises(ValueError):
        count_tokens("text", json.dumps(other))
