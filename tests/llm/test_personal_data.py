"""Spans against the plain patterns. All addresses, numbers and tokens are made up for the test."""

import hashlib
import random
import re
import uuid

from quarry.llm.personal_data import document_personal_data, find_personal_data, pattern_spans


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_equal_a_plain_search():
    rng = random.Random(6)
    alphabet = "ab1+5 0.-@()é٣_%\n"
    for _ in range(4000):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
        assert pattern_spans(text) == plain(text), text
    for _ in range(300):
        text = " ".join(rng.choice(["4111 1111 1111 1111", "+1 (212) 555-0100", "10.0.0.255.1.2.3.4", "a.b@c.d.e@f.g", "0001.2.3.04", "5"]) for _ in range(5))
        assert pattern_spans(text) == plain(text), text


def test_credentials_are_added(spark, scratch):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        token = hashlib.sha1(str(i).encode()).hexdigest()
        other = "chapter" + "section" * 2 + str(rng.randrange(10, 99))
        rows.append((i, f"some words token = \"{token}\" and more" if i % 2 else f"see {other}. Then on"))
    rows += [(900, None), (901, ""), (None, "mail a@b.cc")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(df, f"{scratch}/{uuid.uuid4().hex}").collect()}
    assert all([s.kind for s in got[i].spans] == [4] * (i % 2) for i in range(300))
    assert got[900].spans == got[901].spans == [] and [tuple(s) for s in got[None].spans] == [(5, 0, 11)]
    assert find_personal_data(df.limit(0), f"{scratch}/{uuid.uuid4().hex}").count() == 0


def test_passwords_of_any_length_and_form_are_found(spark, scratch):
    rng = random.Random(5)
    values = ["hunter2abc", "p@ss-w0rd!", "correcthorse", "x7", "Tr0ub4dor&3"]
    rows = [(i, f"note {rng.randrange(99)} password: {values[i % 5]} and more") for i in range(100)]
    rows += [(i, f"the key {rng.choice(['idea', 'point', 'reason'])} of it all") for i in range(100, 200)]
    rows += [(i, f"words token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" and more") for i in range(200, 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [rows[r.doc_id][1][s.start : s.end] for s in r.spans] for r in find_personal_data(df, f"{scratch}/{uuid.uuid4().hex}").collect()}
    assert {v: got[i] for i, v in enumerate(values)} == {v: [v] for v in values}
    assert not any(got[i] for i in range(100, 200)) and all(len(got[i]) == 1 for i in range(200, 300))


def test_counts_and_hash_of_a_table(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, "a@b.cc 10.1.2.3 c@d.ee")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    row = document_personal_data(spark, folder).first()
    assert tuple(row)[1:5] == (2, 1, 0, 0) and row.spans == "email:0:6,ip:7:15,email:16:22"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
