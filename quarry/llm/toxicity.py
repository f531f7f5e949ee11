"""Toxic documents, found by a support vector machine over a gapped string kernel.

The kernel compares two words by the three-letter subsequences they share, gaps included: a
subsequence counts less the wider it is spread. ``id-iot``, ``idxiot`` and ``i d i o t`` thus
stay close to the plain word. Words that are most typical of toxic training documents serve as
Nystroem landmarks: a sentence is described by its closest match to each of them, mapped so
that inner products reproduce the kernel. A linear support vector machine, trained on one
sentence of every training document, the most suspicious one, weighs the landmarks. A document
is as toxic as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exprs import let
from quarry.llm.words import Words, split_words, text_pieces
from quarry.sources.readers import read_table

#: Training documents, at most.
TRAINING_DOCUMENTS = 20_000
#: Landmarks are the words that stand out most in toxic documents: so many in any case, and all
#: others that are found there mostly, with a share that many standard deviations above the usual
#: one, up to a number whose table tasks can hold.
FEWEST_LANDMARKS = 40
SURPLUS = 4.0
MOST_LANDMARKS = 400
#: A word this similar to a landmark is none of its own.
SAME_WORD = 0.5
#: Letters of a subsequence lie within this many places; each place costs this factor.
SPREAD = 5
DECAY = 0.8
#: Words less similar than this to every landmark are left out.
LEAST_SIMILAR = 0.1
_AT_ONCE = 8192
#: Longer words are compared in overlapping stretches of this many bytes.
STRETCH = 24

# Codes 1 to 26 for letters, 0 for anything else. Digits and signs often written for letters
# count as those: 0 o, 1 i, 3 e, 4 a, 5 s, $ s, @ a, ! i.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
for _sign, _letter in zip(b"01345$@!", b"oieassai"):
    _CODE[_sign] = _letter - 96
# The letter that each character of the first plane counts as: a-z without their marks, and
# those of other scripts dealt over the same 26 letters. 0 for everything else.
_FIRST_PLANE = 1 << 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    table = np.zeros(_FIRST_PLANE, np.uint8)
    for point in range(128, _FIRST_PLANE):
        if chr(point).isalpha():
            plain = ord(normalize("NFD", chr(point).lower())[0])
            table[point] = plain if 97 <= plain <= 122 else 97 + plain % 26
    return table


def plain_letters(words: Words) -> Words:
    """``words`` with one byte for each character: ASCII as it is, other letters as a to z."""
    data = words.data
    if not len(data) or data.max() < 128:
        return words
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    plain, wide = data[starts], np.flatnonzero(data[starts] >= 0xC0)
    at, lead = starts[wide], plain[wide].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        point[more] = point[more] << 6 | (data[at[more] + k] & 0x3F)
    plain[wide] = np.where(point < _FIRST_PLANE, _letters()[point % _FIRST_PLANE], 0)
    return words._replace(starts=np.searchsorted(starts, words.starts), ends=np.searchsorted(starts, words.ends), data=plain)


_STEPS = [(a, b) for a in range(1, SPREAD) for b in range(1, SPREAD) if a + b <= SPREAD]
# Which subsequence indexes consist of three letters.
_LETTERS = np.zeros((27, 27, 27), bool)
_LETTERS[1:, 1:, 1:] = True
_LETTERS = _LETTERS.ravel()


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Index (0: none) and weight of the three-letter subsequences of each row of ``codes``."""
    width = codes.shape[1]
    for a, b in _STEPS:
        if a + b < width:
            x, y, z = codes[:, : width - a - b], codes[:, a : width - b], codes[:, a + b :]
            yield np.where((x > 0) & (y > 0) & (z > 0), (x * 27 + y) * 27 + z, 0), DECAY ** (a + b - 2)


def _codes(words: list[str]) -> np.ndarray:
    split = plain_letters(split_words(pa.array(words)))
    out = np.zeros((len(words), max(3, *map(len, words))), np.int64)
    for i, (a, b) in enumerate(zip(split.starts, split.ends)):
        out[i, : b - a] = _CODE[split.data[a:b]]
    return out


@dataclass
class StringKernel:
    """``table``: the landmarks' weights of every subsequence, a column each."""

    table: np.ndarray

    @classmethod
    def of(cls, landmarks: list[str]) -> StringKernel:
        table = np.zeros((27**3, len(landmarks)), np.float32)
        codes = _codes(landmarks)
        for index, weight in _subsequences(codes):
            for i, row in enumerate(index):
                np.add.at(table[:, i], row[row > 0], weight)
        return cls(table / np.maximum(np.linalg.norm(table, axis=0), 1e-9))

    def similar(self, codes: np.ndarray) -> np.ndarray:
        """The squared kernel of each row with each landmark: 1 for the landmark itself."""
        known, norm = self.table.any(axis=1), np.full(len(codes), 1e-9)
        rows, places, weights = [], [], []
        for index, weight in _subsequences(codes):
            norm += weight**2 * np.count_nonzero(index, axis=1)
            row, at = np.nonzero(known[index])
            rows.append(row)
            places.append(index[row, at])
            weights.append(np.full(len(row), weight, np.float32))
        total = np.zeros((len(codes), self.table.shape[1]), np.float32)
        row = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        if len(row):
            order = np.argsort(row, kind="stable")
            terms = self.table[np.concatenate(places)[order]] * np.concatenate(weights)[order, None]
            starts = np.flatnonzero(np.diff(row[order], prepend=-1))
            total[row[order][starts]] = np.add.reduceat(terms, starts, axis=0)
        return np.minimum(total / np.sqrt(norm)[:, None].astype(np.float32), 1) ** 2

    def worth_comparing(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Rows that may reach ``LEAST_SIMILAR``: a row's kernel is at most what it would be with
        a landmark that has the largest weight of all landmarks at every subsequence."""
        peak, found = self.table.max(axis=1), np.zeros(len(codes), bool)
        for low, high in ((2, 4), (4, 6), (6, 8), (8, 10), (10, 14), (14, STRETCH)):
            every = np.flatnonzero((lengths > low) & (lengths <= high))
            for rows in (every[i : i + _AT_ONCE] for i in range(0, len(every), _AT_ONCE)):
                part = codes[rows, :high]
                bound, norm = np.zeros(len(rows), np.float32), np.full(len(rows), 1e-9, np.float32)
                for a, b in _STEPS:
                    if a + b < high:
                        weight = DECAY ** (a + b - 2)
                        index = part[:, : high - a - b] * 729 + part[:, a : high - b] * 27 + part[:, a + b :]
                        bound += weight * peak[index].sum(axis=1)
                        norm += weight**2 * _LETTERS[index].sum(axis=1, dtype=np.int32)
                found[rows] = bound**2 >= 0.999 * LEAST_SIMILAR * norm  # with room for rounding
        return np.flatnonzero(found)


def _units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, lengths, owner, which)``: the stretches of the distinct words, the distinct word
    that each belongs to, and the distinct word of every word.

    A closing exclamation mark may be an i or just end the sentence, so such words are read both ways.
    """
    _, one, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    shouted = words.data[words.ends[one] - 1] == ord("!")
    form = np.repeat(np.arange(len(one)), 1 + shouted)
    starts, ends = words.starts[one][form], words.ends[one][form]
    marked = np.flatnonzero(np.diff(form, prepend=-1) == 0)
    while len(marked):
        ends[marked] -= 1
        marked = marked[ends[marked] > starts[marked]]
        marked = marked[words.data[ends[marked] - 1] == ord("!")]
    pieces = np.maximum(1, -(-(ends - starts - STRETCH // 2) // (STRETCH // 2)))
    reading = np.repeat(np.arange(len(form)), pieces)
    step = np.arange(len(reading)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = starts[reading] + step * (STRETCH // 2)
    left, owner = np.minimum(STRETCH, ends[reading] - at), form[reading]
    codes = np.zeros((len(at), STRETCH), np.int32)
    for k in range(min(STRETCH, int(left.max(initial=0)))):
        some = left > k
        codes[some, k] = _CODE[words.data[at[some] + k]]
    return codes, left, owner, which


def _spelled_out(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Three or more one-letter words in a row (a sign may follow each), read as one: ``(codes, first word)``."""
    length, last = words.ends - words.starts, _CODE[words.data[words.ends - 1]]
    single = np.concatenate([[False], (length == 1) | (length == 2) & (last == 0), [False]])
    edges = np.flatnonzero(np.diff(single.astype(np.int8)))
    rows, at = [], []
    for a, b in zip(edges[::2], edges[1::2]):
        for c in range(a, b, STRETCH // 2) if b - a >= 3 else ():
            letters = _CODE[words.data[words.starts[c : min(b, c + STRETCH)]]]
            rows.append(np.pad(letters, (0, STRETCH - len(letters))))
            at.append(c)
    return np.array(rows, np.int32).reshape(-1, STRETCH), np.array(at, np.int64)


def sentence_features(words: Words, kernel: StringKernel) -> tuple[np.ndarray, np.ndarray]:
    """``(row, features)`` of every sentence that resembles a landmark at all."""
    words = plain_letters(words)
    codes, lengths, owner, which = _units(words)
    spelled, first = _spelled_out(words)
    near = kernel.worth_comparing(codes, lengths)
    # The more landmarks, the fewer words at a time.
    step = max(256, _AT_ONCE * FEWEST_LANDMARKS // max(FEWEST_LANDMARKS, kernel.table.shape[1]))
    slices = [near[i : i + step] for i in range(0, max(1, len(near)), step)]
    values = np.concatenate([kernel.similar(codes[part]) for part in slices])
    alike = values.max(axis=1, initial=0) >= LEAST_SIMILAR
    near, values = near[alike], values[alike]
    forms, group = np.unique(owner[near], return_index=True)
    by_form = np.maximum.reduceat(values, group, axis=0) if len(forms) else values
    slot = np.full((which.max() + 1) if len(which) else 0, -1)
    slot[forms] = np.arange(len(forms))
    word = np.flatnonzero(slot[which] >= 0)
    features = np.concatenate([by_form[slot[which[word]]], kernel.similar(spelled)])
    word = np.concatenate([word, first])
    if not len(word):
        return word, features
    last = words.data[words.ends - 1]
    closes = np.isin(last, np.frombuffer(b".!?", np.uint8))
    closes[words.first[1:][words.first[1:] > 0] - 1] = True
    sentence = (np.cumsum(closes) - closes)[word]
    order = np.argsort(sentence, kind="stable")
    starts = np.flatnonzero(np.diff(sentence[order], prepend=-1))
    row = np.searchsorted(words.first, word[order][starts], side="right") - 1
    return row, np.maximum.reduceat(features[order], starts, axis=0)


@dataclass
class ToxicityModel:
    kernel: StringKernel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for every text; from 0.5 on it counts as toxic."""
        margin = np.full(len(texts), self.bias)
        row, features = sentence_features(split_words(texts), self.kernel)
        np.maximum.at(margin, row, features @ self.weights + self.bias)
        return 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))


def word_counts(training: DataFrame) -> DataFrame:
    """``(word, bad, n)``: in how many documents a word of three letters or more is, and how many of them are toxic.

    Documents in which a word has the same neighbours (at one place, which is chosen by hash) count
    once, as copies of a toxic document share all its rare words.
    """
    texts = training.groupBy("text").agg(F.avg("toxic").alias("toxic"))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,24})"), 1)
    # A text's only word has no neighbours, which says nothing about copies; the text stands for them.
    alone = let(words, lambda x: F.when(F.size(x) == 1, F.col("text")))
    places = let(words, lambda x: F.transform(x, lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get(x, i - 1), F.get(x, i + 1), "alone").alias("near"))))
    chosen = let(F.array_sort(places), lambda x: F.filter(x, lambda p, i: (i == 0) | (F.get(x, i - 1)["word"] != p["word"])))
    found = texts.withColumn("alone", alone).select("toxic", F.inline(chosen))
    # One shuffle serves both counts. A word has a row for each text at most, so common ones stay small.
    found = found.repartition(int(training.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    return found.groupBy("word", "near").agg(F.avg("toxic").alias("toxic")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))


def _landmark_words(training: DataFrame) -> list[str]:
    """Words of three letters or more whose share of toxic documents stands out most."""
    counts = word_counts(training)
    share = training.agg(F.avg("toxic")).first()[0] or 0.0
    surplus = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    counts = counts.where("bad > 1").select("word", (F.col("bad") / F.col("n")).alias("share"), surplus.alias("surplus"))
    top = counts.orderBy(F.col("surplus").desc(), "word").limit(MOST_LANDMARKS).collect()
    return _unlike([r.word for i, r in enumerate(top) if i < FEWEST_LANDMARKS or r.surplus >= SURPLUS and r.share > 0.5])


def _unlike(words: list[str]) -> list[str]:
    """``words`` without those that an earlier one already stands for, such as other endings."""
    if not words:
        return words
    alike, kept = StringKernel.of(words).similar(_codes(words)), []
    for i in range(len(words)):
        if not kept or alike[i, kept].max() < SAME_WORD:
            kept.append(i)
    return [words[i] for i in kept]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    It uses the first ``TRAINING_DOCUMENTS`` labelled ids in hash order. Rows with a NULL label
    or text teach nothing; with labels of one kind only, every text scores near that kind.
    """
    chosen = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("key"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "toxic").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    training = texts.join(F.broadcast(chosen), "key").select("text", "toxic").persist()
    kinds = {r.toxic for r in training.select("toxic").distinct().collect()}
    landmarks = _landmark_words(training) if len(kinds) == 2 else []
    if not landmarks:
        training.unpersist()
        return ToxicityModel(StringKernel.of(["none"]), np.zeros(1), 1.0 if kinds == {1} else -1.0)
    kernel = StringKernel.of(landmarks)
    values, vectors = np.linalg.eigh(kernel.similar(_codes(landmarks)).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T

    def worst_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            row, features = sentence_features(split_words(batch.column("text")), kernel)
            out = np.zeros((batch.num_rows, len(landmarks)))
            order = np.argsort(features.max(axis=1) if len(features) else [], kind="stable")
            out[row[order]] = features[order]  # a document's last one is its most suspicious
            mapped = pa.ListArray.from_arrays(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32), (out @ root).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), mapped], names=["toxic", "features"])

    rows = training.mapInArrow(worst_sentences, "toxic int, features array<double>")
    rows = rows.select(F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features")).persist()
    model = LinearSVC(maxIter=50, regParam=1e-3).fit(rows)
    rows.unpersist()
    training.unpersist()
    return ToxicityModel(kernel, root @ model.coefficients.toArray(), float(model.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every row; a NULL or empty text scores as one without any insult."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(batch.column("text")))], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``model`` finds toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, text_col):
            yield batch.filter(pa.array(model.score(batch.column(text_col)) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def _held_out(column: str):
    """A fifth of the ids, on which the model is judged and never trained."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~_held_out("doc_id")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
