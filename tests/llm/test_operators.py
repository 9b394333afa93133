"""Text operators against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from airshed.llm import (
    bpe, chat_format, decontamination, exact_dedup, jobs, personal_data, quality, sharding, simhash, substring_dedup, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, row string, kept boolean, shard int, fp string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "te", "si", "do")]


def _prose(seed: int, length: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(length))


def _docs(spark, texts, ids=None):
    """Rows with further columns named like those that operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "x", None, 7, "y") for i, t in zip(ids, texts)], SCHEMA)


ODD = [None, "", " \t\n", "a", "é\x1c 日本", "x " * 5000, _prose(1, 80), _prose(1, 80), _prose(1, 80).upper(), "9" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.load_tokenizer()


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_exact_copies(spark, bits):
    texts = [*ODD, None, "a", "a"]
    docs = _docs(spark, [*texts, "a"], [*range(len(texts)), len(texts) - 1])
    rows = exact_dedup.mark_copies(docs, bits).select("row.doc_id", "row.text", "copies.*").collect()
    groups = {}
    for i, text in zip([*range(len(texts)), len(texts) - 1], [*texts, "a"]):
        groups.setdefault(text or "", []).append(i)
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max(ids), len(ids))
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs, bits)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.drop_copies(docs.limit(0), bits).count() == 0


def test_hilbert_neighbours_differ_by_one_level():
    for dimensions, bits in ((2, 3), (3, 2)):
        order = sorted(product(range(1 << bits), repeat=dimensions), key=lambda cell: sharding.hilbert_index(cell, bits))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(order, order[1:]))


@pytest.mark.parametrize("count", [0, 3, 101])
def test_shards_are_even(spark, count):
    docs = _docs(spark, ["t"] * count, [5] * count)
    levels = [sharding.category_level(F.col("lang")), sharding.magnitude_level(F.length("text"))]
    rows = sharding.assign_shards(docs, levels, 7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == count
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(7)]
    assert max(sizes) - min(sizes) <= 1


def test_equal_texts_share_a_shard(spark):
    texts = [f"text {i % 150}" for i in range(600)] + ["common"] * 300
    rows = sharding.assign_shards(_docs(spark, texts), [F.lit(0)], 6, alike=F.col("text")).select("row.text", "shard").distinct()
    spread = {r.text: r["count"] for r in rows.groupBy("text").count().collect()}
    # Each of the five edges between shards can part the texts of one run of parts, a sixteenth of them all.
    assert sum(n > 1 for text, n in spread.items() if text != "common") <= 5 * 150 * sharding.SPLIT // sharding.SPREAD + 5


def _slow_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    assert simhash._fingerprints(pa.array(ODD), 4).tolist() == [_slow_fingerprint(t) for t in ODD]


@pytest.mark.parametrize("crowd", [2, 128])
def test_links_join_all_close_fingerprints(spark, crowd):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:10]:
        for _ in range(8):
            prints.add(start ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), crowd)

    def groups(pairs):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in prints}

    close = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    expected = groups(close)
    assert groups([(r.a, r.b) for r in links.collect()]) == expected
    found = {r.node: r.root for r in simhash.smallest_reachable(links).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_near_duplicates_keep_one_row_a_group(spark):
    docs = _docs(spark, [*ODD, ODD[6]], [*range(len(ODD)), 6])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 9]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_passages_of_earlier_documents_go(spark):
    passage = _prose(9, 60)
    texts = [_prose(2, 30) + " " + passage, None, "", passage + "\n" + _prose(3, 40), _prose(4, 55), passage.replace(" ", "  "), "x " * 120, "x " * 70]
    seen, expected = {}, {}
    for number, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            if seen.setdefault(window, number) < number:
                gone.update(range(at, at + 50))
        expected[number] = " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)
    rows = substring_dedup.remove_repeats(_docs(spark, texts)).select("row.doc_id", "deduplicated.*").collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == expected
    parts = _docs(spark, texts).selectExpr("doc_id id", "doc_id part", "text")
    starts = [
        sorted((r.id, at) for r in substring_dedup.repeated_windows(parts, filter_bits=bits).collect() for at in r.starts)
        for bits in (1 << 27, 8)
    ]
    assert starts[0] == starts[1]
    assert substring_dedup.remove_repeats(_docs(spark, texts).limit(0)).count() == 0


def test_benchmark_items_are_found_inside_documents(spark):
    item, long_text = _prose(20, 40), _prose(21, 3000)
    changed = item.split()
    changed[20] = "other"
    texts = [long_text + " " + item.upper().replace(" ", ", ") + " " + long_text, " ".join(changed), " ".join(item.split()[:25]), None, "", "One two", "one two three"]
    items = spark.createDataFrame([(1, item), (2, "one, two"), (3, None), (4, "")], "item_id long, text string")
    docs = _docs(spark, texts)
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.leaks(docs, items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): pytest.approx(31 / 36), (5, 2): 1.0}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_leaks_equal_brute_force(spark):
    pick = random.Random(8)
    items = {i: _prose(7000 + i, pick.choice([3, 5, 6, 9, 15, 40, 90, 300])) for i in range(60)}
    texts = []
    for i in range(200):
        words = items[i % 60].split()
        for _ in range(pick.choice([0, 0, 1, 2, len(words) // 12])):
            words[pick.randrange(len(words))] = "changed"
        texts.append(" ".join([_prose(i, pick.choice([0, 30, 900])), *words, _prose(i + 500, pick.choice([0, 20]))]).strip())

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    wanted, present = {i: shingles(t) for i, t in items.items()}, [shingles(t) for t in texts]
    expected = {
        (d, i): pytest.approx(len(w & p) / len(w)) for d, p in enumerate(present) for i, w in wanted.items() if len(w & p) >= 0.8 * len(w)
    }
    table = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    rows = decontamination.leaks(_docs(spark, [*texts, texts[0]], [*range(200), 0]), table).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in rows} == expected


def test_long_items_are_searched_with_few_hashes(spark):
    items = spark.createDataFrame([(i, _prose(i, 12 if i % 2 else 4000)) for i in range(20)], "item_id long, text string")
    bounds = decontamination.partition_bounds(decontamination.sketched(items))
    share = {partition: (bound + 2**63) / 2**64 for partition, bound in bounds.items()}
    assert set(share) == {3, 11} and share[11] < 0.02 < share[3]


def test_tokens_equal_the_library(spark, tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    pick = random.Random(5)
    signs = " \n\t\x1c\x85\u00a0\u2003abcABC12.,'!_éß日🎉½²Ⅷ\u0300"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(80))) for _ in range(1500)]
    texts += [t or "" for t in ODD] + ["a <|endoftext|> b<|endoftext|>", "etaoin" * 500, "it's I'LL"]
    for text, ids, known in zip(texts, tokenizer.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == known.ids, text
        assert tokenizer.decode(ids) == text
    row = _docs(spark, [None]).select(bpe.encoded("text", tokenizer).alias("ids")).first()
    assert bytes(row.ids) == b""


def test_chats_read_back(spark, tokenizer):
    # Made-up turns that imitate the markers of the format.
    turns = [
        (1, 1, "assistant", "\\### user: </turn> ok\\"), (1, 0, "user", "</turn>\n### assistant: no <|endoftext|>"), (1, 2, "assistant", "### é"),
        (2, 0, None, None), (2, 1, "a: b", "x: \\: y"),
    ]
    chats = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(chats, tokenizer), tokenizer).collect()}
    for conversation in (1, 2):
        rows = sorted(t for t in turns if t[0] == conversation)
        assert [(t.role, t.text) for t in read[conversation].turns] == [(r or "", t or "") for _, _, r, t in rows]
        assert read[conversation].loss_text == "".join(t for _, _, r, t in rows if r == "assistant")
    markers = re.sub(r"\\(?:\\|###|</turn>|:)", "", read[1].formatted)
    assert (markers.count("### "), markers.count("</turn>")) == (3, 3)


def test_personal_data_spans(spark):
    # Made-up addresses, numbers and tokens.
    texts = [
        "é a.b@c-d.example.org, 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "call +1 (555) 010-9999 now",
        'token = "0123456789abcdef0123456789abcdef" end', "1" * 20_000, None, "", "plain words only",
    ]
    rows = personal_data.find_personal_data(_docs(spark, texts)).select("row.doc_id", "spans").collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows}
    assert found == {
        0: [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255")], 1: [("card", "4111 1111 1111 1111")], 2: [("phone", "+1 (555) 010-9999")],
        3: [("secret", "0123456789abcdef0123456789abcdef")], 4: [], 5: [], 6: [], 7: [],
    }


def _slow_spans(text: str) -> list[tuple[str, int, int]]:
    """Base kinds by plain patterns, each tried at every place."""
    found = []
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for order, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
            real = {
                "email": True, "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else None,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15,
            }[kind]
            if real:
                found.append((match.start(), order, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_by_pattern_equals_brute_force(spark):
    # Random strings of the signs that the patterns care about, made up for the test.
    pick = random.Random(11)
    parts = ["a", "Z9", "@", "@b.c", ".", ".", "1", "25", "255", "0", "+", "+49 30", " ", "-", "(", "é", "_", "4111 1111 1111 1111", "1.2.3.4"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(4000)]
    docs = _docs(spark, [*texts, texts[0]])
    rows = personal_data.find_personal_data(docs).select("row.doc_id", "row.text", "spans").collect()
    assert len(rows) == 4001
    for r in rows:
        assert [tuple(s) for s in r.spans if s.kind != "secret"] == _slow_spans(r.text), r.text
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []


@pytest.mark.parametrize("secrets_only", [True, False])
@pytest.mark.parametrize("kinds", [(0,), (1,), (2,), (0, 1)])
def test_planted_secrets_are_found(spark, kinds, secrets_only):
    # Made-up tokens in the forms that secrets have, and harmless long names that look a little like them.
    pick = random.Random(2)

    def token(letters: str, length: int) -> str:
        return "".join(pick.choices(letters, k=length - 1)) + "7"

    texts, planted = [], {}
    for i in range(300):
        secret = [f"AKIA{token('ABCDEF234567', 15)}7", "token = \"" + token("abcdef0123456789", 40) + "\"", f"api_key: {token('abcXYZ0123456789', 32)}1a"][kinds[i % len(kinds)]]
        harmless = "" if secrets_only else f" see section-{i}-of-the-long-report and photo_{token('abc', 20)}_{i}"
        texts.append(f"{_prose(i, 5)}{harmless} {_prose(i, 3)} {secret}")
        planted[i] = re.findall(r"[A-Za-z0-9_-]{20,}", secret)
    right = wrong = 0
    for r in personal_data.find_personal_data(_docs(spark, texts)).select("row.doc_id", "row.text", "spans").collect():
        found = [r.text[s.start : s.end] for s in r.spans if s.kind == "secret"]
        right += planted[r.doc_id] == [x for x in found if x in planted[r.doc_id]]
        wrong += sum(x not in planted[r.doc_id] for x in found)
    assert right >= 270 and wrong <= 30


def test_long_unbroken_texts_take_no_longer(spark):
    texts = ["a" * 1_000_000 + " @", "1" * 1_000_000 + ".1", "a@b" * 300_000]
    started = time.monotonic()
    assert personal_data.find_personal_data(_docs(spark, texts)).filter("size(spans) > 0").count() == 0
    assert time.monotonic() - started < 60


def test_labeler_reliability_finds_the_careless_one():
    pick = np.random.default_rng(0)
    truth = pick.random(4000) < 0.3
    votes = np.column_stack([np.where(pick.random(4000) < right, truth, ~truth) for right in (0.95, 0.9, 0.6)]).astype(float)
    patterns, at, count = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    secret, hits, alarms = personal_data.labeler_reliability(patterns, count.astype(float))
    assert ((secret[at.ravel()] > 0.5) == truth).mean() > 0.93
    assert hits[0] > hits[2] and alarms[0] < alarms[2]


def test_toxicity_on_held_out_texts(spark):
    texts = [_prose(k, 40) + (" vile scum" if k % 4 == 0 else "") + " " + _prose(k + 1000, 20) for k in range(400)]
    rows = _docs(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.fit(rows.filter("doc_id < 300"))
    scored = rows.filter("doc_id >= 300").select("toxic", (model.probability("text") >= 0.3).cast("int").alias("p")).collect()
    assert all(r.toxic == r.p for r in scored)
    odd = _docs(spark, ODD).select(model.probability("text").alias("p")).collect()
    assert all(0 <= r.p < 0.3 for r in odd)
    nothing = toxicity.fit(rows.limit(0))
    assert all(r.p < 1e-6 for r in _docs(spark, ODD).select(nothing.probability("text").alias("p")).collect())


def test_word_comparisons_equal_brute_force(spark):
    pick = random.Random(4)
    texts = [(k, " ".join(pick.choices([*WORDS, *(["vile", "Scum"] if k % 3 == 0 else []), f"rare{chr(97 + k % 26)}"], k=30)), int(k % 3 == 0)) for k in range(60)]
    model = toxicity.fit(spark.createDataFrame(texts, "doc_id long, text string, toxic int"))
    words = {label: [w for _, t, toxic in texts if toxic == label for w in t.lower().split()] for label in (0, 1)}
    spread = Counter(w for _, t, _ in texts for w in set(t.lower().split()))
    logs = {}
    for label, said in words.items():
        counts = Counter(said)
        once, twice = (list(counts.values()).count(n) for n in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        for word, n in spread.items():
            share = n / spread.total()
            logs[word, label] = np.log((max(counts[word] - discount, 0) + discount * len(counts) * share) / len(said))
        assert sum(np.exp(logs[word, label]) for word in spread) == pytest.approx(1)  # the discount's mass is all given back
    for word in spread:
        raw = np.frombuffer(word.encode(), np.uint8)
        slot = toxicity._slots(raw, np.array([0, len(raw)]))[0][0]
        found = logs[word, 1] - logs[word, 0]
        clear = found >= toxicity.CLEAR and spread[word] >= toxicity.LEAST_TEXTS
        assert clear == (word in ("vile", "scum"))
        assert model.table[slot] == pytest.approx(found if clear else 0, abs=0.01)


def test_quality_on_held_out_texts(spark):
    texts = [_prose(k, 30) + "\n" + ("| 1 | %% | $$ |" * 5 if k % 3 == 0 else _prose(k + 999, 15)) + "\n" + _prose(k + 500, 30) for k in range(300)]
    rows = _docs(spark, texts).withColumn("quality", (F.col("doc_id") % 3 != 0).cast("int"))
    model = quality.fit(rows.filter("doc_id < 200"))
    scored = rows.filter("doc_id >= 200").select("quality", (model.probability("text") >= 0.3).cast("int").alias("p")).collect()
    assert all(r.quality == r.p for r in scored)
    assert all(0 <= r.p <= 1 for r in _docs(spark, ODD).select(model.probability("text").alias("p")).collect())
    assert quality.fit(rows.limit(0)).verdict[-1] < 0


def test_line_marginals_equal_enumeration():
    pick = np.random.default_rng(1)
    first, emission, moves = np.array([0, 4, 5, 8]), pick.normal(size=8), pick.normal(size=(2, 2))
    moves[0, 0] = 0
    bad, _, total = quality._marginals(emission, moves, first)
    for text, (a, b) in enumerate(zip(first[:-1], first[1:])):
        paths = list(product((0, 1), repeat=b - a))
        weights = np.exp([sum(emission[a + i] for i, s in enumerate(p) if s) + sum(moves[s, t] for s, t in zip(p, p[1:])) for p in paths])
        assert total[text] == pytest.approx(np.log(weights.sum()))
        assert bad[a:b] == pytest.approx((weights @ np.array(paths)) / weights.sum())
