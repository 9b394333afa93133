"""Importance resampling against a plain version in Python. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from airshed.llm.importance import BUCKETS, reached_by, resample

SCHEMA = "doc_id long, text string, weight string, rank int"


def plain(docs, target, percent, least):
    def buckets(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % BUCKETS for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]

    held, wanted = Counter(b for _, t in docs for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    s, t = held.total() + BUCKETS, wanted.total() + BUCKETS
    rows = []
    for doc_id, text in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((held[b] + 1) * t))) for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_resampling_equals_a_plain_version(spark):
    draw = random.Random(3)
    words = ["Apfel", "pear", "\u00fcber", "\u00dcber", "x9", "kiwi", "fig", "w" * 100, "W" * 64]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(-150, 150)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "fig-fig " * 30_000)]
    target = ["pear kiwi, pear", None, "KIWI fig"]
    rows = spark.createDataFrame([(*d, "clash", 5) for d in docs], SCHEMA).repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least in ((10, 20), (100, 0), (0, 20), (50, 5)):
        found = sorted(map(tuple, resample(rows, wanted, percent, least).collect()))
        assert found == plain(docs, target, percent, least)
    assert resample(rows.limit(0), wanted).collect() == []


def test_repeated_rows_and_rows_without_an_id(spark):
    rows = spark.createDataFrame([(4, "a b", "", 0)] * 6 + [(None, "a b", "", 0)] * 3, SCHEMA)
    found = resample(rows, rows, 50, 1).collect()
    assert len(found) == 9 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert all(r["doc_id"] == 4 for r in found if r["rank"])


def test_thresholds_are_exact(spark):
    draw = random.Random(1)
    values = [draw.choice([draw.randint(-9, 9), draw.randint(-(2**62), 2**62)]) for _ in range(400)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 2, 57, 399, 400):
        assert reached_by(rows, F.col("v"), k) == sorted(values, reverse=True)[k - 1]
