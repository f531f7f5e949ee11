"""Removal of repeated passages: every word that lies in a window of 20 words seen earlier.

All windows of a text that contain the same smallest five-word hash, its anchor, form a
fragment. Equal windows have equal anchors, so they only have to be sought among fragments of
the same anchor, and the corpus falls into shards by anchor.

1. Fragments are counted by anchor and fingerprint. A fragment that an earlier document has too
   is repeated as a whole.
2. Different fragments with a common anchor may still share windows, at the edges of copied
   passages, and a fragment may repeat a window of its own. Only those go to the shards, each once. A shard builds an FM-index of its
   fragments and streams them through it by backward search.
3. The texts are read again, and the covered words go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.fm_index import ShardIndex
from quarry.llm.row_keys import ids_repeat, named_by_id, with_row_keys
from quarry.llm.words import Words, power_tables, grams, mix, split_words, text_pieces
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

WINDOW = 20
ANCHOR = 5
#: Windows of a fragment, and words of a shard's index (more only for a single anchor).
LONGEST = 128
SHARD_WORDS = 1 << 20


def _fragments(words: Words, window: int) -> dict[str, np.ndarray]:
    """``row``, ``anchor``, ``print``, ``start`` (among all words), ``size`` (windows) and ``key``
    (all of row, anchor and print) of every fragment, in text order."""
    low = grams(words.hashes, ANCHOR)
    width, reach = window - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low, reach = np.minimum(low[: max(0, len(low) - step)], low[step:]), reach + step
    at = np.arange(len(low))
    row = np.searchsorted(words.first, at, side="right") - 1
    inside = at + window <= words.first[row + 1] if len(at) else np.zeros(0, bool)
    at, row, low = at[inside], row[inside], low[inside]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(low, prepend=~low[:1]) != 0))
    run = np.repeat(new, np.diff(np.append(new, len(at))))
    new = np.flatnonzero((np.arange(len(at)) - run) % LONGEST == 0)
    start, size = at[new], np.diff(np.append(new, len(at)))
    power, inverse = power_tables(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * power[: len(words.hashes)], out=sums[1:])
    content = mix((sums[start + size + window - 1] - sums[start]) * inverse[start] + size.astype(np.uint64))
    found = {"row": row[new], "anchor": low[new], "print": content, "start": start, "size": size}
    return found | {"key": _key(found["row"], found["anchor"], content)}


def _key(row: np.ndarray, anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    return mix(mix(anchor + row.astype(np.uint64)) ^ content)


def _listed(column: pa.Array, field: str) -> np.ndarray:
    return column.flatten().field(field).to_numpy(zero_copy_only=False)


def _rows_of(column: pa.Array) -> np.ndarray:
    sizes = np.array([0 if x is None else x for x in pc.list_value_length(column).to_pylist()], np.int64)
    return np.repeat(np.arange(len(column)), sizes)


def _repetitive(words: Words, found: dict[str, np.ndarray], window: int) -> np.ndarray:
    """Fragments with two windows that occur more than once in the batch, perhaps the same one."""
    windows = grams(words.hashes, window)
    ordered = np.sort(windows)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    sums = np.concatenate([[0], np.cumsum(np.isin(windows, repeated))]) if len(repeated) else np.zeros(len(windows) + 1, int)
    return sums[found["start"] + found["size"]] - sums[found["start"]] > 1


def _outline(window: int):
    """Each document's distinct fragments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            words = split_words(batch.column("text"))
            found = _fragments(words, window)
            _, one = np.unique(found["key"], return_index=True)
            columns = [batch.column("id").take(pa.array(found["row"][one])), *(pa.array(found[k][one].view(np.int64)) for k in ("anchor", "print"))]
            columns.append(pa.array(_repetitive(words, found, window)[one]))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "anchor", "print", "loops"])

    return run


def _contents(window: int):
    """The words of the fragments in ``marks``, at their first place in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            words, marks = split_words(batch.column("text")), batch.column("marks")
            found = _fragments(words, window)
            wanted = _key(_rows_of(marks), *(_listed(marks, k).view(np.uint64) for k in ("anchor", "print")))
            keys, one = np.unique(found["key"], return_index=True)
            one = np.sort(one[np.isin(keys, wanted)])
            start, end = found["start"][one], found["start"][one] + found["size"][one] + window - 1
            texts = pa.array([words.hashes[a:b].view(np.int64) for a, b in zip(start, end)], pa.list_(pa.int64()))
            row = found["row"][one]
            columns = [batch.column("id").take(pa.array(row)), pa.array(found["anchor"][one].view(np.int64)), pa.array(start - words.first[row]), texts]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "anchor", "start", "words"])

    return run


def _search(window: int):
    """Windows of each shard that occur earlier in it, as ``(id, at)``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(anchors)) + 1), len(anchors)] if len(anchors) else []
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if size >= SHARD_WORDS and held[-1].column("anchor")[-1] != part.column("anchor")[0]:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                held.append(part)
                size += len(part.column("words").flatten())
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            shard = shard.sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
            lengths = pc.list_value_length(shard["words"]).to_numpy().astype(np.int64)
            words = pc.list_flatten(shard["words"]).to_numpy().view(np.uint64)
            sequence, offset = ShardIndex(words, lengths, window).earlier()
            columns = [shard["id"].to_numpy()[sequence], shard["start"].to_numpy()[sequence] + offset]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "at"])

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            words, marks, places = split_words(batch.column("text")), batch.column("marks"), batch.column("places")
            found = _fragments(words, window)
            wanted = _key(_rows_of(marks), *(_listed(marks, k).view(np.uint64) for k in ("anchor", "print")))
            again = np.ones(len(found["key"]), bool)
            again[np.unique(found["key"], return_index=True)[1]] = False
            again |= np.isin(found["key"], wanted)
            single = words.first[_rows_of(places)] + places.flatten().to_numpy(zero_copy_only=False)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, np.concatenate([found["start"][again], single]), 1)
            np.add.at(change, np.concatenate([(found["start"] + found["size"])[again] + window - 1, single + window]), -1)
            kept = np.cumsum(change[:-1]) == 0
            out = []
            for text, a, b in zip(batch.column("text"), words.first, words.first[1:]):
                parts = (text.as_py() or "").encode().split()
                rest = b" ".join(compress(parts, kept[a:b]))
                out.append((b - a, b - a - int(kept[a:b].sum()), rest.decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(
    docs: DataFrame, folder: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_words, n_removed, text)``: the words left of each text, joined by one space.

    Of equal windows, the one in the document with the smallest id stays, and in it the first.
    Windows are judged on the input, not on what is left. NULL texts and texts without words
    become empty. Rows with a NULL id lose only what they repeat themselves. Rows that share an id
    are documents of their own, in the order of their texts' hashes. ``folder`` is a new shared
    folder for intermediate tables.
    """
    if ids_repeat(docs, id_col):
        keyed = with_row_keys(docs, folder, id_col, text_col)
        cut = remove_repeated_passages(keyed, f"{folder}/keyed", window, "row_key", "content")
        return named_by_id(cut, keyed, id_col).withColumnRenamed("content", text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    key = ["anchor", "print"]
    outline = texts.where("id IS NOT NULL").mapInArrow(_outline(window), "id long, anchor long, print long, loops boolean")
    kinds = outline.groupBy(*key).agg(F.min("id").alias("first"), F.count("*").alias("n"), F.max("loops").alias("loops"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    shared = kinds.join(anchors, "anchor").where("n > 1 OR kinds > 1 OR loops")
    shared = stored(shared, folder, "shared")
    later = outline.join(shared.where("n > 1").select(*key, "first"), key).where("id > first")
    marks = later.groupBy("id").agg(F.collect_list(F.struct(*key)).alias("marks"))

    contested = shared.where("kinds > 1 OR loops").groupBy(F.col("first").alias("id")).agg(F.collect_list(F.struct(*key)).alias("marks"))
    contents = texts.join(contested, "id").mapInArrow(_contents(window), "id long, anchor long, start long, words array<long>")
    sharded = contents.repartition("anchor").sortWithinPartitions("anchor")
    places = sharded.mapInArrow(_search(window), "id long, at long").groupBy("id").agg(F.collect_set("at").alias("places"))
    cut = texts.join(marks, "id", "left").join(places, "id", "left")
    return cut.mapInArrow(_cut(window), "id long, n_words long, n_removed long, text string").withColumnsRenamed({"id": id_col, "text": text_col})


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` of every document, the hash over what is left."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), work_folder(spark, "passages"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
