import hashlib
import os
import random
from array import array

import pytest
from sentencepiece import SentencePieceProcessor

from quarry.llm.pieces import PieceCodec, decode_ids, document_pieces, encode_texts, library_differences
from quarry.sources.readers import read_table

# Made up for these tests: spaces of all kinds, the space mark itself, marked letters, control
# characters, emoji, and texts that spell special pieces.
TEXTS = [
    None, "", " ", "  a  b ", "▁x▁", "a\tb\r\n", "\x00", "é é ﬁ", "😀😀 한국어 漢字", "<s>x</s> <0x41> <unk>",
    "the cat the cat", "the cat the cat", "x" * 5_000, " " * 3_000 + "end", "word " * 20_000,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_same_ids_and_texts_as_the_library(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(t, "old", i) for i, t in enumerate(TEXTS)], "text string, ids string, decoded int")
    got = decode_ids(encode_texts(rows, model), model)
    assert set(got.columns) == {"text", "ids", "decoded"}
    for row in got.collect():
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert list(array("I", row.ids)) == ids
        assert row.decoded == library.decode(ids)
    assert library_differences(rows, model).count() == 0
    assert encode_texts(rows.limit(0), model).count() == 0


def test_random_texts_and_random_ids(model):
    codec, rng = PieceCodec(model), random.Random(4)
    for _ in range(3_000):
        text = "".join(rng.choice("ab  \t\n▁éß中😀\x00<s>x01e̊​ .,theing") for _ in range(rng.randrange(40)))
        assert list(codec.encode(text, ends=False)) == codec.library.encode(text)
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(260), 28_705]) for _ in range(rng.randrange(9))]
        assert codec.decode(array("I", ids)) == codec.library.decode(ids)


def test_all_documents_agree_with_the_library(spark, sf001, model):
    docs = read_table(spark, sf001, "documents")
    assert library_differences(docs, model).count() == 0
    library, texts = SentencePieceProcessor(model_proto=model), {r.doc_id: r.text for r in docs.collect()}
    rows = document_pieces(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
