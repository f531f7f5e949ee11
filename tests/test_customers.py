import datetime as dt
import os
import random
from collections import Counter
from itertools import product

import pytest

from quarry.plans.baskets import association_rules
from quarry.plans.customers import customer_recommendations, frequent_sequences, purchase_sequences, recommend_items
from quarry.session import work_folder
from tests.oracle import duckdb_rows

LINES = "CustomerID int, InvoiceNo string, StockCode string, Description string, InvoiceDate string"
RETAIL = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, CustomerID int, Country string"


def follows(visits, codes):
    at = 0
    for code in codes:
        while at < len(visits) and code not in visits[at]:
            at += 1
        if at == len(visits):
            return False
        at += 1
    return True


def sequences(rows, support):
    """Every followed sequence by growing them code by code, straight from the definition.
    ``rows`` are (customer, invoice, code, description, date text)."""
    histories = {}
    for customer, invoice, code, _, text in rows:
        try:
            at = dt.datetime.strptime(text or "", "%m/%d/%Y %H:%M")
        except ValueError:
            continue
        if customer is not None and invoice is not None and not invoice.startswith("C"):
            histories.setdefault(customer, {}).setdefault(at, set()).add(code)
    visits = [[v[t] for t in sorted(v)] for v in histories.values()]
    least = support * len(visits)

    def count(codes):
        return sum(follows(v, codes) for v in visits)

    single = [c for c in {c for v in visits for codes in v for c in codes if c is not None} if count((c,)) >= least]
    found, level = {}, [(c,) for c in single]
    while level:
        grown = {s + (c,): count(s + (c,)) for s, c in product(level, single)}
        level = [s for s, n in grown.items() if n >= least]
        found |= {s: grown[s] for s in level}
    return found


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_sequences_match_brute_force(spark, request, name):
    folder = request.getfixturevalue(name)
    _, rows = duckdb_rows(folder, "SELECT CustomerID, InvoiceNo, StockCode, Description, InvoiceDate FROM retail_lines")
    got = purchase_sequences(spark, folder).collect()
    assert len({tuple(r.codes) for r in got}) == len(got)
    assert {tuple(r.codes): r.customers for r in got} == sequences(rows, 0.1)


def test_sequences_of_made_up_customers(spark):
    rng, rows = random.Random(2), []
    for customer in range(40):
        for _ in range(rng.randrange(1, 25)):
            day = rng.randrange(1, 7)
            rows.append((customer, rng.choice(["1", "2", "C3"]), rng.choice("AAABCD"), None, f"2/{day}/2024 9:0{rng.randrange(2)}"))
    rows += [(90, "1", None, None, "2/1/2024 9:00"), (91, "1", "A", None, "never"), (None, "1", "A", None, "2/1/2024 9:00"), (92, None, "A", None, "2/1/2024 9:00")]
    got = frequent_sequences(spark.createDataFrame(rows, LINES), work_folder(spark, "sequences"), 0.2).collect()
    expected = sequences(rows, 0.2)
    assert {tuple(r.codes): r.customers for r in got} == expected
    assert max(map(len, expected)) > 3 and ("A", "A", "A") in expected
    assert frequent_sequences(spark.createDataFrame([], LINES), work_folder(spark, "sequences")).count() == 0


def suggestions(owned, rules):
    best = {}
    for customer, codes in owned.items():
        for left, right, confidence in rules:
            if set(left) <= codes and right not in codes:
                best[customer, right] = max(confidence, best.get((customer, right), 0))
    return best


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_recommendations_match_brute_force(spark, root, name):
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    owned = {}
    _, rows = duckdb_rows(folder, "SELECT CustomerID, StockCode FROM retail_lines WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL")
    for customer, code in rows:
        owned.setdefault(customer, set()).add(code)
    rules = [(r.antecedent, r.consequent[0], r.confidence) for r in association_rules(spark, folder).collect()]
    got = customer_recommendations(spark, folder).collect()
    assert Counter((r.CustomerID, r.StockCode) for r in got).most_common(1)[0][1] == 1
    assert {(r.CustomerID, r.StockCode): r.confidence for r in got} == pytest.approx(suggestions(owned, rules))


def test_whole_left_side_is_needed(spark):
    rules = spark.createDataFrame([(["A"], ["B"], 0.2), (["A", "C"], ["B"], 0.9), (["C"], ["A"], 0.5), (["Z"], ["A"], 1.0)], "antecedent array<string>, consequent array<string>, confidence double")
    bought = {1: "A", 2: "AC", 3: "ABC", 4: "C", 5: "D"}
    rows = [(c, "1", code, f"item {code}", None) for c, codes in bought.items() for code in codes] + [(9, "1", "B", None, None)]
    got = {tuple(r) for r in recommend_items(spark.createDataFrame(rows, LINES), rules).collect()}
    assert got == {(1, "B", "item B", 0.2), (2, "B", "item B", 0.9), (4, "A", "item A", 0.5)}


def test_lists_of_codes_are_not_broadcast(spark):
    rows = [(str(i), code, None, 1, None, 1.0, i % 9, None) for i in range(20) for code in ("a", "b")]
    retail = spark.createDataFrame(rows, RETAIL)
    folder = work_folder(spark, "retail")
    retail.write.parquet(folder)
    rules = spark.createDataFrame([(["a"], ["c"], 0.5)], "antecedent array<string>, consequent array<string>, confidence double")
    plan = recommend_items(spark.read.parquet(folder), rules)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [CustomerID" in plan and "SortMergeJoin [StockCode" in plan
