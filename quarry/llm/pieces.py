"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. All adjacent pairs that form a piece of the vocabulary wait
in an agenda ordered by score, then by place; the best pair is merged, and its new neighbours
join the agenda, until none is left. Characters that are no piece become bytes.

In most vocabularies no piece goes on past a word into the next space, so merges never cross
that border. Such texts are encoded word by word, and each task remembers the words it has seen.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from quarry.llm.words import text_pieces
from quarry.sources.readers import read_table

SPACE = "▁"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Words that a task remembers, at most, and up to which length.
_REMEMBERED = 1 << 19
_WORD_LENGTH = 40
_NEVER = 1 << 40


class PieceCodec(dict):
    """Encoder and decoder of one model file; as a dictionary, the ids of the words seen."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        self.bytes, self.silent, merged = {}, set(), {}
        for i, piece in enumerate(self.pieces):
            if self.library.is_byte(i):
                self.bytes[int(_BYTE_PIECE.fullmatch(piece)[1], 16)] = i
            elif self.library.is_control(i):
                self.silent.add(i)
            elif not self.library.is_unknown(i):
                merged[piece] = i
        if any(self.library.is_unused(i) for i in ids):
            raise ValueError("vocabularies with unused pieces aren't supported")
        self.shown = [piece.replace(SPACE, " ") for piece in self.pieces]
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = self.library.unk_id()
        # Symbols are pieces, by their ids, and characters that occur in pieces but aren't any. The
        # last one stands for all characters outside the vocabulary.
        lone = sorted({c for piece in merged for c in piece} - merged.keys())
        self.symbols = merged | {c: len(self.pieces) + i for i, c in enumerate(lone)}
        self.other = len(self.pieces) + len(lone)
        order = {score: k for k, score in enumerate(sorted({self.library.get_score(i) for i in merged.values()}, reverse=True))}
        # For each symbol, by the one after it: what both make, and the place of its score.
        self.made, self.places = [{} for _ in range(self.other + 1)], [{} for _ in range(self.other + 1)]
        for piece, i in merged.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    self.made[left][right], self.places[left][right] = i, order[self.library.get_score(i)]
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        whole = any(crossing.search(p) for p in merged)
        self.parts = re.compile(r"(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __missing__(self, word: str) -> list[int]:
        symbols = [self.symbols.get(c, self.other) for c in word]
        merged = (self._merge_short if len(word) <= _WORD_LENGTH else self._merge_long)(symbols)
        ids = merged if max(merged) < len(self.pieces) else self._with_bytes(merged, word)
        if len(word) <= _WORD_LENGTH:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def _merge_short(self, symbols: list[int]) -> list[int]:
        """``symbols`` after merging the best-scored adjacent pair again and again. The agenda holds
        each pair at its place in the word; a few places are quicker to look through than to sort."""
        made, places = self.made, self.places
        agenda = [places[a].get(b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            i = agenda.index(best)
            symbols[i] = new = made[symbols[i]][symbols.pop(i + 1)]
            del agenda[i]
            if i < len(agenda):
                agenda[i] = places[new].get(symbols[i + 1], _NEVER)
            if i:
                agenda[i - 1] = places[symbols[i - 1]].get(new, _NEVER)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same for words of any length, with the agenda as a heap. A waiting pair is one number:
        the place of its score, then its own place in the word."""
        made, places, n = self.made, self.places, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [places[a][b] * n + i for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if b in places[a]]
        heapify(agenda)
        while agenda:
            score, left = divmod(heappop(agenda), n)
            right = after[left]
            # Either of the two may have been merged with something else since.
            if symbols[left] is None or right == n or places[symbols[left]].get(symbols[right]) != score:
                continue
            symbols[left], symbols[right] = made[symbols[left]][symbols[right]], None
            after[left] = right = after[right]
            if right < n:
                before[right] = left
            for a, b in ((before[left], left), (left, right)):
                if a >= 0 and b < n and symbols[b] in places[symbols[a]]:
                    heappush(agenda, places[symbols[a]][symbols[b]] * n + a)
        return [s for s in symbols if s is not None]

    def _with_bytes(self, merged: list[int], word: str) -> list[int]:
        """``merged`` with each character that is no piece as its bytes, or as the unknown piece."""
        ids, at = [], 0
        for symbol in merged:
            if symbol < len(self.pieces):
                ids.append(symbol)
                at += len(self.pieces[symbol])
            else:
                ids += [self.bytes[b] for b in word[at].encode()] if self.bytes else [self.unknown]
                at += 1
        return ids

    def encode(self, text: str, ends: bool = True) -> array:
        """The ids of ``text``; with ``ends``, between the begin and end ids."""
        found = array("I", chain.from_iterable(map(self.__getitem__, self.parts.findall(self.library.normalize(text)))))
        if not self.bytes:
            # Neighbouring unknown characters count as one piece.
            found = array("I", (x for i, x in enumerate(found) if x != self.unknown or not i or found[i - 1] != x))
        return array("I", [self.library.bos_id(), *found, self.library.eos_id()]) if ends else found

    def decode(self, ids: array) -> str:
        """The text of ``ids``: control ids are silent, and one space before the first word,
        which encoding put there, goes."""
        out, pending, byte_of = [], bytearray(), self.byte_of
        for i in ids:
            if i in byte_of:
                pending.append(byte_of[i])
                continue
            if pending:
                out.append(pending.decode("utf-8", "mark-each-byte"))
                pending.clear()
            if i == self.unknown:
                out.append(" ⁇ ")
            elif i not in self.silent:
                out.append(self.shown[i] if out else self.shown[i].removeprefix(" "))
        out.append(pending.decode("utf-8", "mark-each-byte"))
        return "".join(out)


# The library shows every byte that belongs to no whole character as one replacement mark.
codecs.register_error("mark-each-byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))

@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec for each model that a worker process meets, so that remembered words outlive a task."""
    return PieceCodec(model)


def _mapped(df: DataFrame, column: str, new: str, kind: DataType, each: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with a column ``new``, which ``each`` makes from the Arrow arrays of ``column``."""
    rest = df if new == column else df.drop(new)
    names = [n for n in rest.columns if n != new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, column):
            values = pa.array(each(batch.column(column)), pa.binary() if kind == BinaryType() else pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], names=[*names, new])

    return rest.mapInArrow(run, StructType([*(f for f in rest.schema.fields if f.name != new), StructField(new, kind)]))


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids", ends: bool = True) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col``: unsigned 32-bit integers,
    lowest byte first. ``model`` is the content of a SentencePiece model file.

    A NULL text counts as empty and has the begin and end ids only. A column that is already
    called ``ids_col`` is replaced. A model that isn't of the merge type is refused.
    """

    def each(texts: pa.Array) -> list[bytes]:
        codec = _codec(model)
        return [codec.encode(text or "", ends).tobytes() for text in texts.to_pylist()]

    PieceCodec(model)
    return _mapped(docs, text_col, ids_col, BinaryType(), each)


def decode_ids(rows: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of the ids that :func:`encode_texts` made (NULL: an empty text)."""

    def each(ids: pa.Array) -> list[str]:
        codec = _codec(model)
        return [codec.decode(array("I", x or b"")) for x in ids.to_pylist()]

    return _mapped(rows, ids_col, text_col, StringType(), each)


def library_differences(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` for which the sentencepiece library finds other ids or decodes them
    to another text than this module does: none, unless a vocabulary has features unknown here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in text_pieces(batches, text_col):
            texts = [text or "" for text in batch.column(text_col).to_pylist()]
            ids = codec.library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
            own = [codec.encode(text) for text in texts]
            differs = [list(a) != b or codec.decode(a) != codec.library.decode(b) for a, b in zip(own, ids)]
            yield batch.filter(pa.array(differs, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of every document's piece ids
    and of the text they decode to. The model is ``piece_bpe_32k.model`` of the folder that
    ``TOKENIZER_DIR`` names, unless ``model_path`` says otherwise."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = decode_ids(encode_texts(docs, model).drop("text"), model)
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
