"""Personal data in texts, by patterns and by a weakly supervised span classifier.

E-mail addresses, IP addresses, card numbers and phone numbers have exact forms, so patterns and checksums
decide about them. Secrets such as access tokens have none. Candidates, long runs of letters and digits,
get votes from three kinds of labelers: patterns of known formats, a word list of what secrets are called,
and the context they stand in. Nobody has labelled the candidates; expectation-maximisation estimates from
the votes how reliable each labeler is and how likely each candidate is a secret. These probabilities train
a classifier over the votes and further traits of the span, which decides. Both fits see counts by pattern of
votes and traits only, at most ``2**9`` rows whatever the corpus.

Positions count code points, ends exclusive. A null text is empty. Columns of the input keep their names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import logistic

#: In the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Loops that cannot give back what they took are possessive, which keeps long runs of digits from exhausting the stack.
# A match starts where its first run of characters does, or where the last match ended: no other place in a run can
# do better, and trying them all takes hours on one long unbroken text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    SECRET: r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
#: A character without which a text has no match.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}

#: Forms that issuers of tokens use for nothing else. Hexadecimal runs can also be checksums.
_ISSUED = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opusr]_\w+|sk-[\w-]+|eyJ[\w-]+)$"
_FORMATS = rf"^(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}})$|{_ISSUED}"
_NAMES = r"(?i)\b(?:token|secret|key|api_?key|password|passwd|pwd|bearer|credentials?|auth)\b[\x20=:\"']*$"
_ASSIGNED = r"[=:]\x20?[\"']?$"
_VOTES = ("known_format", "named", "assigned")
_TRAITS = ("quoted", "many_digits", "one_case", "long", "hyphened", "issued")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _of_order(spans: Column, order: int) -> Column:
    """Spans as structs that sort by start, then kind."""
    return F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), F.lit(order).alias("order"), s.end.alias("end"), s.kind.alias("kind"))
    )


def _real(kind: str) -> Column:
    """The matches of a base pattern that are what they look like."""
    return F.filter(kind, lambda span: _passes(kind, span.text))


def _passes(kind: str, text: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(text, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    if kind == "card":
        digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d, i: F.ascii(d) - 48 + F.when(i % 2 == 1, F.ascii(d) - 48).otherwise(0))
        total = F.aggregate(digits, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0))
        return F.when(F.length(_digits(text)).between(14, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _located(rows: DataFrame, kind: str) -> DataFrame:
    """Adds a column named after the kind: ``(kind, start, end, text, before)`` of each match, in order."""
    pattern, found, parts = F.lit(PATTERNS[kind]), f"_{kind}_found", f"_{kind}_parts"
    searched = F.regexp_extract_all("text", pattern, F.lit(0))
    if kind in _SIGNS:
        searched = F.when(F.contains("text", F.lit(_SIGNS[kind])), searched).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn(found, searched)
    # The text between matches gives their places; most texts have none and are not split.
    rows = rows.withColumn(parts, F.when(F.size(found) > 0, F.split("text", PATTERNS[kind], -1)))
    kinds = "array<struct<kind:string,start:int,end:int,text:string,before:string>>"
    none = F.array().cast(kinds)

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.match)
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair.match.alias("text"),
            F.right(pair.gap, F.lit(40)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span).cast(kinds)).alias("spans"))

    pairs = F.zip_with(F.slice(parts, F.lit(1), F.size(found)), found, lambda b, m: F.struct(b.alias("gap"), m.alias("match")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state.spans)
    return rows.withColumn(kind, F.when(F.size(found) > 0, spans).otherwise(none)).drop(found, parts)


def _bits(span: Column) -> Column:
    """Votes and traits of a candidate as the bits of one number."""
    text, before = span.text, span.before
    digits = F.length(_digits(text))
    signs = [
        text.rlike(_FORMATS), before.rlike(_NAMES), before.rlike(_ASSIGNED),
        before.rlike("[\"']$"), digits * 4 >= F.length(text), (text == F.lower(text)) | (text == F.upper(text)),
        F.length(text) >= 32, text.contains("-"), text.rlike(_ISSUED),
    ]
    number = F.lit(0)
    for bit, sign in enumerate(signs):
        number = number + F.when(sign, 1 << bit).otherwise(0)
    return number


#: Labelers are taken to vote for one in twenty harmless candidates, with the weight of a quarter of all candidates.
#: Without that, a corpus in which every candidate is a secret would look like one in which the labelers tell nothing.
USUAL_ALARMS, ALARMS_WEIGHT = 0.05, 0.25


def labeler_reliability(
    votes: np.ndarray, count: np.ndarray, certain: np.ndarray | float = 0.0, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(secret, hits, false alarms)`` by expectation-maximisation over patterns of votes and their counts.

    ``secret`` is each pattern's probability; the others say how often each labeler votes for a secret and for
    anything else. Starts from the share of votes, so the group with more votes is that of the secrets. ``certain``
    is 1 for patterns known to be secrets, whatever the other labelers say; patterns without votes are hardly any.
    """
    most = np.where(votes.any(1), 1, USUAL_ALARMS)
    secret = np.minimum((votes.sum(1) + 1) / (votes.shape[1] + 1), most)
    for _ in range(rounds):
        yes, no = count * secret, count * (1 - secret)
        # Two made-up candidates, which a good labeler gets right more often, keep rates off 0 and 1.
        hits = (yes @ votes + 1.6) / (yes.sum() + 2)
        usual = 2 + ALARMS_WEIGHT * count.sum()
        alarms = (no @ votes + USUAL_ALARMS * usual) / (no.sum() + usual)
        prior = (yes.sum() + 1) / (count.sum() + 2)
        odds = np.log(prior / (1 - prior)) + votes @ np.log(hits / alarms) + (1 - votes) @ np.log((1 - hits) / (1 - alarms))
        secret = np.clip(1 / (1 + np.exp(-np.clip(odds, -50, 50))), certain, most)
    return secret, hits, alarms


def secret_patterns(candidates: DataFrame) -> list[int]:
    """Which of the patterns of votes and traits among the candidates the trained classifier calls secrets."""
    counts = candidates.groupBy("bits").count().orderBy("bits").collect()
    if not counts:
        return []
    width = len(_VOTES) + len(_TRAITS)
    signs = np.array([[row["bits"] >> bit & 1 for bit in range(width)] for row in counts], float)
    count = np.array([row["count"] for row in counts], float)
    secret, _, _ = labeler_reliability(signs[:, : len(_VOTES)], count, signs[:, -1])
    found = logistic.fit(signs, secret, count)
    return [row["bits"] for row, chosen in zip(counts, logistic.predict(found, signs) >= 0.5) if chosen]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All rows as ``(row, spans)``: ``(kind, start, end)`` of all personal data by start, then kind."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    candidates = _located(rows.select("text"), SECRET).select(F.explode(SECRET).alias("span"))
    secrets = secret_patterns(candidates.select(_bits(F.col("span")).alias("bits")))
    for kind in PATTERNS:
        rows = _located(rows, kind)
    kept = [_real(kind) for kind in BASE_KINDS]
    kept.append(F.filter(SECRET, lambda span: _bits(span).isin(secrets) if secrets else F.lit(False)))
    order = [_of_order(spans, number) for number, spans in enumerate(kept)]
    spans = F.transform(F.array_sort(F.concat(*order)), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return rows.select("row", spans.alias("spans"))
