"""Held-out accuracy on sentences that the test makes up; the insults are invented input."""

import random

import pyarrow as pa

from quarry.llm.toxicity import LEAST_SIMILAR, StringKernel, _codes, drop_toxic, fit_toxicity, plain_letters, score_toxicity, sentence_features, word_counts
from quarry.llm.words import split_words
from tests.test_plans import plan

PLAIN = "the river runs past quiet houses where people walk and talk about bread weather trains music gardens".split()
INSULTS = ["blockhead", "nitwit", "dunderpate"]


def text(rng, insult=None):
    words = [rng.choice(PLAIN) for _ in range(rng.randrange(5, 60))]
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words) + "."


def test_finds_plain_gapped_and_spelled_out_insults(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, rng.choice(INSULTS) if i % 5 == 0 else None), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = docs.selectExpr("doc_id", "cast(toxic as int) as toxic")
    model = fit_toxicity(docs, labels)
    held = [text(rng) for _ in range(100)] + [text(rng, w) for w in INSULTS * 5]
    changed = ["BLOCKHEAD!", "block-head", "n1tw1t", "nit.wit", "dunderxpate", "n i t w i t", "b l o c k h e a d"]
    held += [text(rng, w) for w in changed]
    df = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(df, model).collect()}
    assert all(got[i] < 0.5 for i in range(100)) and all(got[i] >= 0.5 for i in range(100, 115))
    assert sum(got[i] >= 0.5 for i in range(115, len(held))) >= len(changed) - 1
    assert drop_toxic(df, model).where("doc_id < 115").count() == 100


def test_every_word_that_the_kernel_finds_close_is_compared():
    insults = ["oaf", "nitwit", "blockhead", "dunderpate"]
    kernel = StringKernel.of(insults)
    forms = insults + [w[:i] + gap + w[i:] for w in insults for i in range(1, len(w)) for gap in ("-", "--", "xq")]
    close = kernel.similar(_codes(forms)).max(axis=1) >= LEAST_SIMILAR
    row, _ = sentence_features(split_words(pa.array(forms)), kernel)
    assert row.tolist() == [i for i, c in enumerate(close) if c]
    assert {"oaf", "ni--twit", "block--head"} <= {forms[i] for i in row}


def test_finds_three_letter_insults_and_two_inserted_characters(spark):
    rng = random.Random(3)
    insults = ["oaf", "nitwit"]
    rows = [(i, text(rng, rng.choice(insults) if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert (model.score(pa.array([text(rng, w) for w in ["oaf", "OAF!", "ni--twit", "nit--wit"]])) >= 0.5).all()
    assert (model.score(pa.array([text(rng) for _ in range(100)])) < 0.5).all()


def test_finds_every_one_of_many_insults(spark):
    rng = random.Random(8)
    insults = ["".join(rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou") for _ in range(rng.randrange(3, 6))) for _ in range(120)]
    rows = [(i, text(rng, insults[i // 5 % 120] if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert (model.score(pa.array([text(rng, w) for w in insults])) >= 0.5).all()
    assert (model.score(pa.array([text(rng) for _ in range(300)])) < 0.5).all()


def test_finds_insults_of_other_scripts(spark):
    # Ordinary Russian words, and three words made up as insults.
    plain = "река течёт мимо тихих домов где люди гуляют и говорят про хлеб погоду поезда музыку сады".split()
    insults, rng = ["болванище", "тупицын", "разгильдяйка"], random.Random(4)

    def sentence(insult=None):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 40))] + ([insult] if insult else [])
        return " ".join(rng.sample(words, len(words))) + "."

    rows = [(i, sentence(rng.choice(insults) if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    changed = [*insults, "БОЛВАНИЩЕ!", "тупи-цын", "разгиль*дяйка"]
    assert (model.score(pa.array([sentence(w) for w in changed])) >= 0.5).all()
    assert (model.score(pa.array([sentence() for _ in range(200)])) < 0.5).all()


def test_one_letter_for_each_character():
    words = plain_letters(split_words(pa.array(["Café ÀB", "日本 x😀y", None, "жЖ-1"])))
    shown = [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends)]
    assert shown[:2] == [b"Cafe", b"aB"] and shown[3] == b"x\0y" and list(map(len, shown)) == [4, 2, 2, 3, 4]
    assert shown[4][:1] == shown[4][1:2] and shown[4][2:] == b"-1"


def test_word_counts_of_copies_and_repeated_words(spark):
    # Made-up texts: a copy with another label, the same neighbours in two texts, a repeated word, no word.
    rows = [("one two three", 1), ("one two three", 0), ("one two three", 0), ("Zero one two three", 1), ("two two two", 1), ("lone", 1), ("lone!", 0), ("", 1), ("a b", 0)]
    counts = word_counts(spark.createDataFrame(rows, "text string, toxic int").repartition(3))
    found = {r.word: (round(r.bad, 9), r.n) for r in counts.collect()}
    assert found == {"zero": (1, 1), "one": (round(4 / 3, 9), 2), "two": (round(5 / 3, 9), 2), "three": (round(2 / 3, 9), 1), "lone": (1, 2)}
    assert word_counts(spark.createDataFrame([], "text string, toxic int")).count() == 0


def test_words_are_shuffled_once(spark):
    counts = word_counts(spark.createDataFrame([("one two three", 1)], "text string, toxic int"))
    assert sum("Exchange hashpartitioning(word" in x for x in plan(counts).splitlines()) == 1


def test_odd_rows_and_one_sided_labels(spark):
    df = spark.createDataFrame([(None, None), (1, ""), (2, " \n"), (2, "a b c"), (3, "é" * 5000)], "doc_id long, text string")
    model = fit_toxicity(df, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in score_toxicity(df, model).collect()] == [True] * 5
    assert score_toxicity(df.limit(0), model).count() == 0
