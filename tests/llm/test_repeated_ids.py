"""Rows that share an id but not a text or vector: nothing is lost, and nothing crashes."""

import pytest

from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.near_documents import near_copies
from quarry.llm.near_vectors import near_vectors
from quarry.llm.passage_dedup import remove_repeated_passages
from quarry.session import work_folder


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_lines(spark):
    rows = [(1, "a\nb\nc"), (7, "a\nb\nc"), (7, "x\ny\nz"), (7, "x\ny\nz"), (8, "x\ny\nz\nown")]
    got = remove_repeated_lines(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "a\nb\nc"), (7, ""), (7, "x\ny\nz"), (7, "x\ny\nz"), (8, "own")]


@pytest.mark.parametrize("copies", [1, 3])
def test_passages(spark, copies):
    first, other, own = words("f", 30), words("o", 50), words("u", 25)
    rows = [(1, first), (7, f"{own} {first}"), *[(7, other)] * copies, (7, None), (9, other), (None, other)]
    got = remove_repeated_passages(table(spark, rows), work_folder(spark, "passages")).collect()
    kept = sorted((r.doc_id or 0, r.text) for r in got)
    assert kept == sorted([(0, other), (1, first), (7, own), (7, other), *[(7, "")] * copies, (9, "")])


def test_near_documents(spark):
    a, b = words("a", 60), words("b", 60)
    rows = [(3, f"{a} end"), (7, a), (7, b), (9, b), (7, "a text unlike all others here"), (None, a)]
    got = near_copies(table(spark, rows), work_folder(spark, "near")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(3, 3, True), (7, 3, False), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_near_vectors(spark):
    rows = [(3, [1.0, 0.0]), (7, [1.0, 0.01]), (7, [0.0, 1.0]), (9, [0.0, 1.0]), (7, [-1.0, 0.0]), (7, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = near_vectors(df, work_folder(spark, "near")).collect()
    assert sorted((r.vec_id, r.component_id, r.n_links, r.kept) for r in got) == [
        (3, 3, 1, True), (7, 3, 1, False), (7, 7, 0, True), (7, 7, 0, True), (7, 7, 1, True), (9, 7, 1, False),
    ]
