"""Repeated line windows against a brute-force version over small rows."""

import random

import pytest

from quarry.llm import line_dedup
from quarry.llm.line_dedup import remove_repeated_lines


def brute_force(rows, width=3):
    seen, out = set(), {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines = [] if text is None else text.split("\n")
        covered = set()
        for p in range(len(lines) - width + 1):
            w = tuple(lines[p : p + width])
            if not "".join(w).strip(" "):
                continue
            if w in seen:
                covered.update(range(p, p + width))
            seen.add(w)
        kept = [x for p, x in enumerate(lines) if p not in covered]
        out[i] = (None if text is None else "\n".join(kept), len(lines), len(covered))
    return out


@pytest.mark.parametrize("common", [1, 5, 1_000])
def test_matches_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n\n\n"), (103, "\n\n\n\n"), (104, "x\nx\nx\nx\nx"), (105, "a\nb"), (106, "a\nb")]
    df = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, lines string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(df).collect()}
    assert got == brute_force(rows)


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "p\nq\nr"), (None, "p\nq\nr")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_lines(df).collect()] == [0, 0]
    assert remove_repeated_lines(df.limit(0)).collect() == []
