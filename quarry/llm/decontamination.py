"""Documents that hold benchmark items, also edited or partly paraphrased ones.

1. Two neighbouring words of an item are a pair. A text has a pair where both words follow each
   other, with at most one word between. An edit breaks two pairs at most, so a text that aligns
   well enough must have a certain number of the item's pairs close together.
2. The pairs of an item that are rarest in the whole corpus are its seeds: so many that a leak has at
   least two of them, whichever pairs it lost. Common pairs never meet an item.
3. Passages around two close seeds are joined to the items that own these seeds.
4. Smith-Waterman alignment, word by word, scores each passage as a share of a full match.

Rarity only decides which pairs are looked for. No document is passed over because of the size of
the corpus or the number of other copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix, split_words, text_pieces
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

LEAST_WORDS = 5
#: An alignment scores 2 for an equal word and -1 for a changed, missing or added one. From this
#: share of an unchanged item's score on, the document counts as a leak: a third may be edited.
LEAST_SCORE = 0.5
#: Shorter items need more, up to an unchanged copy at LEAST_WORDS words: ordinary sentences share
#: most words with a short question, but ask something else.
FULL_WORDS = 15
#: Seeds that a passage must have to be compared with an item.
SEEDS = 2
_CELLS = 1 << 19  # of the alignments made at a time
_SLOTS = 18, 22  # a filter of pairs has 2^18 to 2^22 words of 64 bits

_ITEM = "item long, words array<long>, pairs array<long>, least double, need long, reach long"
_PASSAGE = "id long, words array<long>, pairs array<long>, places array<long>"


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.view(np.int64))


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _items(least: float):
    """Each item's words and pairs, the score that a leak must reach, and how many of the pairs it
    must have within how many words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            found = split_words(batch.column("text"), lower=True)
            long = np.flatnonzero(np.diff(found.first) >= LEAST_WORDS)
            if not len(long):
                continue
            words = [found.hashes[found.first[i] : found.first[i + 1]] for i in long]
            sizes = np.array([len(w) for w in words])
            share = np.maximum(least, 1 - (1 - least) * (sizes - LEAST_WORDS) / (FULL_WORDS - LEAST_WORDS))
            # The score may fall short by ``lost``. A changed or missing word costs 3 and breaks two
            # pairs, an added one costs 1 and breaks none, two added in one place break one.
            lost = 2 * sizes * (1 - share)
            need = np.maximum(1, np.ceil(sizes - 1 - lost * 2 / 3 - 1e-6)).astype(np.int64)
            reach = (sizes + np.floor(lost + 1e-6)).astype(np.int64)
            pairs = np.concatenate([_pairs(w[:-1], w[1:]) for w in words])
            lists = [_lists(np.concatenate(words), sizes), _lists(pairs, sizes - 1)]
            columns = [batch.column("id").take(pa.array(long)), *lists, pa.array(share), pa.array(need), pa.array(reach)]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "words", "pairs", "least", "need", "reach"])

    return run


def _filter(pairs: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the distinct values of ``pair``: the highest bits of a pair choose one
    word, in which it sets two bits. Tasks pass over almost all other pairs with it."""
    slots = min(_SLOTS[1], max(_SLOTS[0], pairs.count().bit_length()))
    bits = F.expr("shiftleft(1L, CAST(shiftright(pair, 20) & 63 AS INT)) | shiftleft(1L, CAST(shiftright(pair, 26) & 63 AS INT))")
    rows = pairs.groupBy(F.shiftrightunsigned("pair", 64 - slots).alias("slot")).agg(F.bit_or(bits).alias("bits")).toPandas()
    known = np.zeros(1 << slots, np.uint64)
    known[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return known


def _hits(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(pair, place)`` of the pairs of a text that the filter lets pass, by place."""
    shift, found, places = np.uint64(65 - len(known).bit_length()), [], []
    for step in (1, 2):
        pairs = _pairs(hashes[:-step], hashes[step:])
        word = known[pairs >> shift]
        at = np.flatnonzero(word)
        word, pairs = word[at], pairs[at]
        both = (word >> ((pairs >> np.uint64(20)) & np.uint64(63))) & (word >> ((pairs >> np.uint64(26)) & np.uint64(63))) & np.uint64(1)
        found.append(pairs[both > 0])
        places.append(at[both > 0])
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(found)[order], np.concatenate(places)[order]


def _frequencies(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            pairs, n = np.unique(_hits(split_words(batch.column("text"), lower=True).hashes, known)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], names=["pair", "n"])

    return run


def _passages(known: np.ndarray, seeds: int, reach: int):
    """The parts of texts with ``seeds`` seeds (1 or 2) within ``reach`` words, and as many words around
    them; with the seeds and their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            found = split_words(batch.column("text"), lower=True)
            pairs, places = _hits(found.hashes, known)
            at = np.unique(places)
            row = np.searchsorted(found.first, at, side="right") - 1
            close = (np.diff(at) < reach) & (np.diff(row) == 0)
            if seeds > 1:
                held = np.append(close, False) | np.append(False, close) if len(at) else np.zeros(0, bool)
                at, row = at[held], row[held]
            if not len(at):
                continue
            opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=0) > 2 * reach))
            closes = np.append(opens[1:], len(at)) - 1
            low = np.maximum(found.first[row[opens]], at[opens] - reach)
            high = np.minimum(found.first[row[opens] + 1], at[closes] + reach + 1)
            kept = np.isin(places, at)
            pairs, places = pairs[kept], places[kept]
            owner = np.searchsorted(low, places, side="right") - 1
            count = np.bincount(owner, minlength=len(low))
            words = np.concatenate([found.hashes[a:b] for a, b in zip(low, high)])
            lists = [_lists(words, high - low), _lists(pairs, count), _lists(places - low[owner], count)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row[opens])), *lists], names=["id", "words", "pairs", "places"])

    return run


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """The best local alignment of each item with a part of its text, as a share of a full match."""
    sizes, ends = np.array([len(a) for a in items]), np.array([len(b) for b in texts])
    item, text = np.zeros((sizes.max(), len(items)), np.uint64), np.zeros((len(items), ends.max()), np.uint64)
    for i, (a, b) in enumerate(zip(items, texts)):
        item[: len(a), i], text[i, : len(b)] = a, b
    inside = np.arange(text.shape[1]) < ends[:, None]
    best, above = np.zeros(len(items), np.int32), np.zeros((len(items), text.shape[1] + 1), np.int32)
    steps = np.arange(text.shape[1] + 1, dtype=np.int32)
    for k, word in enumerate(item):
        same = (text == word[:, None]) & inside & (k < sizes)[:, None]
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(same, np.int32(2), np.int32(-1)), above[:, 1:] - 1)
        # Words added in the text cost 1 each: a running maximum along the row.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps, axis=1) - steps, 0)
        best = np.maximum(best, above.max(axis=1))
    return best / (2 * sizes)


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, item, score)`` of the passages that align well enough with their item."""
    for batch in batches:
        items, texts = _rows(batch.column("words")), _rows(batch.column("passage"))
        order, scores = np.argsort([len(t) for t in texts], kind="stable"), np.zeros(len(texts))
        while len(order):
            size = max(1, _CELLS // max(1, len(texts[order[-1]])))
            some, order = order[-size:], order[:-size]
            scores[some] = align([items[i] for i in some], [texts[i] for i in some])
        good = pa.array(np.flatnonzero(scores >= batch.column("least").to_numpy() - 1e-9))
        yield pa.RecordBatch.from_arrays([batch.column("id").take(good), batch.column("item").take(good), pa.array(scores).take(good)], names=["id", "item", "score"])


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    folder: str,
    least: float = LEAST_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(id, item, score)`` of every document and benchmark item that align well enough: from
    ``least`` on for items of ``FULL_WORDS`` words or more, and more for shorter ones.

    Letter case doesn't count. Items of fewer than five words match nothing, since ordinary
    text holds them by chance; nor do NULL or empty texts. Rows with a NULL id aren't reported.
    ``folder`` is a new shared folder for intermediate tables.
    """
    items = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    items = stored(items.mapInArrow(_items(least), _ITEM), folder, "items")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col(id_col).isNotNull())
    known = _filter(items.select(F.explode("pairs").alias("pair")).distinct())
    counts = texts.mapInArrow(_frequencies(known), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    seeds = stored(rarest_pairs(items, counts), folder, "seeds")
    widest = seeds.agg(F.min("seeds").alias("seeds"), F.max("reach").alias("reach")).first()
    if widest.reach is None:
        return docs.select(id_col, F.lit(0).cast("long").alias(item_col), F.lit(0.0).alias("score")).where("false")

    passages = texts.mapInArrow(_passages(_filter(seeds.select("pair").distinct()), widest.seeds, widest.reach), _PASSAGE)
    passages = stored(passages.withColumn("key", F.monotonically_increasing_id()), folder, "passages")
    hits = passages.select("key", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("places").alias("place"))))
    # The places of one item's seeds in one passage: never more than its words.
    met = hits.join(seeds, "pair").groupBy("key", "item", "seeds", "reach").agg(F.sort_array(F.collect_set("place")).alias("at"))
    close = F.exists(F.sequence(F.lit(1), F.size("at") - 1), lambda i: F.get("at", i) - F.get("at", i - 1) < F.col("reach"))
    met = met.where((F.col("seeds") == 1) | F.when(F.size("at") > 1, close))

    low = F.greatest(F.get("at", F.lit(0)) - F.col("reach"), F.lit(0))
    part = F.slice(F.col("held"), (low + 1).cast("int"), (F.element_at("at", -1) + F.col("reach") + 1 - low).cast("int"))
    met = met.join(passages.select("key", "id", F.col("words").alias("held")), "key").select("id", "item", part.alias("passage"))
    met = met.join(items.select("item", "words", "least"), "item")
    scored = met.mapInArrow(_scores, "id long, item long, score double")
    best = scored.groupBy("id", "item").agg(F.max("score").alias("score"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "score")


def rarest_pairs(items: DataFrame, counts: DataFrame) -> DataFrame:
    """``(pair, item, seeds, reach)``: each item's pairs without those most frequent by ``counts``, and
    how many of them every leak has within how many words.

    A leak has ``need`` of the item's pairs, so ``need - seeds`` of them can be left out."""
    pairs = items.select("item", "need", "reach", F.explode("pairs").alias("pair"))
    pairs = pairs.groupBy("item", "need", "reach", "pair").agg(F.count("*").alias("own"))
    commonest = Window.partitionBy("item").orderBy(F.desc_nulls_last("n"), "pair").rowsBetween(Window.unboundedPreceding, 0)
    ranked = pairs.join(counts, "pair", "left").select("*", F.sum("own").over(commonest).alias("passed"), F.least(F.lit(SEEDS), "need").alias("seeds"))
    return ranked.where(F.col("passed") > F.col("need") - F.col("seeds")).select("pair", "item", "seeds", "reach")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, item_id, score)``: which documents hold which items of ``benchmark``."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return find_leaks(docs, items, work_folder(spark, "leaks"))
