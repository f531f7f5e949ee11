"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns. Tokens,
keys and passwords have no such pattern, so long strings of letters and digits, and whatever
follows a word that announces a credential, are candidates on which several labelers vote, each right only most of the time: the string's form, a
gazetteer of words that announce a credential, and the signs around it. Expectation
maximisation over the counts of all vote patterns estimates how reliable each labeler is, and a
logistic classifier trained on the resulting labels decides every span from its own features.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import text_pieces
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
#: Words that announce a credential.
GAZETTEER = {"token", "key", "apikey", "api_key", "secret", "password", "passwd", "pwd", "bearer", "credential"}
#: Shortest candidate that no such word announces, and the number of candidates that the span classifier is trained on.
SHORTEST = 16
TRAINING_SPANS = 50_000
LABELERS = 4

_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_ANNOUNCED = re.compile(
    rf"(?<![A-Za-z])(?:{'|'.join(sorted(GAZETTEER, key=len, reverse=True))})(?![A-Za-z_])[\"']?\s{{0,3}}(?:(?:[:=]|is\b)\s{{0,3}})?"
    r"(?:\"([^\"\s]+)\"|'([^'\s]+)'|([^\s\"':=]\S*))",
    re.IGNORECASE,
)
_ALNUM = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _back(text: str, at: int, floor: int, allowed: frozenset[str]) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns, leftmost and non-overlapping by kind.

    Each pattern can only begin where a run of digits, a plus sign or the characters before an
    at sign begin, so the text is searched for those and never retried letter by letter.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = _back(text, at, done, _LOCAL), _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(done, at + 1))
    ip_end = card_end = 0
    for run in _DIGITS.finditer(text):
        at = run.start()
        if at >= ip_end and (m := _IP.match(text, at)):
            ip_end = m.end()
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((at, 1, ip_end))
        if at >= card_end and (m := _CARD.match(text, at)):
            card_end = m.end()
            digits = _only_digits(m[0]) if card_end - at < 64 else ""
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((at, 2, card_end))
    at = text.find("+")
    while at >= 0:
        m = _PHONE.match(text, at)
        if m and 9 <= len(_only_digits(m[0])) <= 15:
            found.append((at, 3, m.end()))
        at = text.find("+", m.end() if m else at + 1)
    return sorted(found)


def candidate_spans(text: str) -> Iterator[tuple[int, int, list[int], list[float]]]:
    """``(start, end, votes, features)`` of strings that may be credentials.

    A vote is 1 (credential), -1 (something else) or 0 (no opinion).
    """
    spans, done = set(), 0
    for run in _DIGITS.finditer(text):
        if run.start() < done:
            continue
        start = _back(text, run.start(), done, _ALNUM)
        done = _TOKEN.match(text, run.start()).end()
        if done - start >= SHORTEST and not text[start:done].isdigit():
            spans.add((start, done))
    for m in _ANNOUNCED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(".,;)\"'"))
        if start < end:
            spans.add((start, end))
    for start, end in sorted(spans):
        value = text[start:end]
        digits, signs = sum(c in "0123456789" for c in value), sum(not c.isalnum() for c in value)
        before, after = text[max(0, start - 24) : start], text[end : end + 1]
        sign, share = before.rstrip(" ")[-1:], digits / len(value)
        lower, hexadecimal = value.lower(), not set(value.lower()) - set("0123456789abcdef")
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:])) / len(value)
        announced = bool(GAZETTEER & set(re.findall(r"[a-z_]+", before.lower())))
        mixed = 0.15 <= share <= 0.85 and changes >= 0.2
        if len(value) < SHORTEST or signs:  # a single digit or sign is telling in a short value
            mixed = 0 < digits + signs < len(value)
        signed = bool(sign) and sign in "=:\"'"
        doubt = 0 if announced and signed else -1  # what is given as a password may have any form
        votes = [
            1 if hexadecimal and len(value) in (32, 40, 64) else doubt if changes < 0.1 and not signs else 0,
            1 if announced else 0,
            1 if signed else -1 if before[-1:] == "/" or after == "." else 0,
            1 if mixed else doubt,
        ]
        letters = len(set(lower)) / len(value)
        yield start, end, votes, [share, changes, letters, float(hexadecimal), float(signed), min(len(value), 64) / 64, float(announced), float(mixed)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    candidates = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.float64()))]))
    for batch in text_pieces(batches, "text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        base = [[dict(zip(("start", "kind", "end"), s)) for s in pattern_spans(t)] for t in texts]
        more = [[dict(zip(("start", "end", "votes", "features"), c)) for c in candidate_spans(t)] for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(base, spans), pa.array(more, candidates)], names=["id", "base", "more"])


_SCAN = (
    "id long, base array<struct<start:long,kind:int,end:long>>, "
    "more array<struct<start:long,end:long,votes:array<int>,features:array<double>>>"
)


def label_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a vote pattern means a credential, from how often each pattern
    occurs, by expectation maximisation over labelers that err independently."""
    patterns = np.array(list(counts), int).reshape(-1, LABELERS)
    n = np.array(list(counts.values()), float)
    # The start, and the weight of ten made-up candidates of each kind: a vote is right 8 times
    # in 10 when a labeler has an opinion.
    prior = np.array([[0.45, 0.45, 0.1], [0.1, 0.45, 0.45]])[:, None, :].repeat(LABELERS, axis=1)
    chance, share = prior.copy(), 0.5
    for _ in range(rounds):
        like = [np.prod([chance[y, j, patterns[:, j] + 1] for j in range(LABELERS)], axis=0) for y in (0, 1)]
        belief = share * like[1] / (share * like[1] + (1 - share) * like[0])
        for y, weight in enumerate((n * (1 - belief), n * belief)):
            for j, v in itertools.product(range(LABELERS), (0, 1, 2)):
                chance[y, j, v] = (weight[patterns[:, j] + 1 == v].sum() + 10 * prior[y, j, v]) / (weight.sum() + 10)
        share = ((n * belief).sum() + 5) / (n.sum() + 10)
    return {tuple(int(v) for v in p): float(b) for p, b in zip(patterns, belief)}


def _classifier(scanned: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept of the span classifier; without candidates, it accepts nothing."""
    spans = scanned.select(F.explode("more").alias("c")).select("c.*")
    counts = {tuple(r.votes): r["count"] for r in spans.groupBy("votes").count().collect()}  # 3^LABELERS at most
    if not counts:
        return np.zeros(1), -1.0
    belief = label_votes(counts)
    if len({b >= 0.5 for b in belief.values()}) == 1:
        return np.zeros(1), 1.0 if next(iter(belief.values())) >= 0.5 else -1.0
    known = scanned.sparkSession.createDataFrame([(list(p), b) for p, b in belief.items()], "votes array<int>, belief double")
    sample = spans.orderBy(F.xxhash64("features", "start")).limit(TRAINING_SPANS).join(F.broadcast(known), "votes")
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("w")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("w"))))
    rows = sample.select(array_to_vector("features").alias("features"), both.alias("y")).select("features", "y.*")
    model = LogisticRegression(weightCol="w", regParam=1e-3, maxIter=50).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)


def find_personal_data(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, spans)`` of every row: the spans of the fixed patterns, and all spans.

    A span is ``(start, kind, end)`` in code points, the end exclusive, the kind an index into
    ``KINDS``; both lists are sorted. A NULL text counts as empty. ``folder`` is a new shared
    folder for the table of spans and candidates, so texts are read once.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = stored(texts.mapInArrow(_scan, _SCAN), folder, "spans")
    weights, bias = _classifier(scanned)

    def accepted(c):
        terms = [F.get(c["features"], i) * float(w) for i, w in enumerate(weights)]
        return sum(terms, F.lit(bias)) >= 0

    secrets = F.transform(
        F.filter("more", accepted),
        lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), c["end"].alias("end")),
    )
    return scanned.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", secrets)).alias("spans"))


def _written(spans: str):
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: str):
    return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` of every document."""
    found = find_personal_data(read_table(spark, folder, "documents"), work_folder(spark, "personal-data"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
