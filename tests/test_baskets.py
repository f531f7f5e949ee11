import os

import pytest

from quarry.plans import baskets as B
from quarry.session import work_folder
from tests.brute_force import association_rules, frequent_itemsets
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (B.invoice_items, B.INVOICE_ITEMS_SQL),
    (B.build_baskets, B.BUILD_BASKETS_SQL),
    (B.item_catalog, B.ITEM_CATALOG_SQL),
    (B.item_description_lookup, B.ITEM_DESCRIPTION_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_basket_queries_match_duckdb(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    for job, sql in CASES:
        assert_same_rows(job(spark, folder), folder, sql)


def _brute(folder):
    _, rows = duckdb_rows(folder, B.BUILD_BASKETS_SQL)
    return [frozenset(items) for _, items in rows]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_itemsets_and_rules_match_brute_force(spark, root, folder_name):
    folder = os.path.join(root, folder_name)
    freq = frequent_itemsets(_brute(folder), B.MIN_SUPPORT)
    got = {frozenset(r["items"]): r["freq"] for r in B.frequent_itemsets(spark, folder).collect()}
    assert got == freq and len(got) > 0
    expected_rules = association_rules(freq, B.MIN_CONFIDENCE)
    got_rules = {(tuple(r.antecedent), r.consequent[0]): r.confidence
                 for r in B.association_rules(spark, folder).collect()}
    assert set(got_rules) == set(expected_rules)
    for k, v in expected_rules.items():
        assert abs(got_rules[k] - v) < 1e-12


def test_threshold_is_exact():
    assert B.min_basket_count(0.02, 2100) == 42
    assert B.min_basket_count(0.02, 2101) == 43
    assert B.min_basket_count(0.02, 50) == 1


def test_support_exactly_at_threshold(spark):
    # 50 baskets, threshold ceil(0.02 * 50) = 1: every item occurring once is frequent.
    rows = [(f"i{k}", [f"x{k}"]) for k in range(48)] + [("a", ["p", "q"]), ("b", ["p", "q"])]
    baskets = spark.createDataFrame(rows, "InvoiceNo string, items array<string>")
    sets = {tuple(r["items"]): r.freq for r in B.mine_itemsets(baskets, work_folder(spark, "sets"), 0.02).collect()}
    assert sets[("p", "q")] == 2 and sets[("x0",)] == 1 and len(sets) == 48 + 3


def test_described_rules(spark):
    retail = spark.createDataFrame(
        [("1", "A", "apple "), ("1", "A", "Apple"), ("1", "B", None), ("2", "A", "apple "), ("2", "B", None),
         ("2", "B", None), ("C3", "C", "cherry")],
        "InvoiceNo string, StockCode string, Description string",
    )
    lookup = {r.StockCode: r.description for r in B.description_lookup(retail).collect()}
    assert lookup == {"A": "Apple", "B": "B", "C": "cherry"}
    sets = B.mine_itemsets(B.baskets_of(retail), work_folder(spark, "sets"), 0.5)
    described = B.describe_rules(B.rules(sets, 0.01), B.description_lookup(retail)).collect()
    got = {(tuple(r.antecedent_codes), r.consequent_code): (r.antecedent, r.consequent, r.confidence) for r in described}
    assert got == {(("A",), "B"): (["Apple"], ["B"], 1.0), (("B",), "A"): (["B"], ["Apple"], 1.0)}
    lines = [r.line for r in B.rule_lines(B.describe_rules(B.rules(sets, 0.01), B.description_lookup(retail))).collect()]
    assert lines == ["[Apple] => [B], 1.0", "[B] => [Apple], 1.0"]


def test_market_basket_rules_match_brute_force(spark, sf001):
    names = dict(duckdb_rows(sf001, B.ITEM_DESCRIPTION_LOOKUP_SQL)[1])
    found = association_rules(frequent_itemsets(_brute(sf001), B.MIN_SUPPORT), B.MIN_CONFIDENCE)
    expected = {(a, c): ([names[x] for x in a], [names[c]], pytest.approx(share)) for (a, c), share in found.items()}
    rows = B.market_basket_rules(spark, sf001).collect()
    assert {(tuple(r.antecedent_codes), r.consequent_code): (r.antecedent, r.consequent, r.confidence) for r in rows} == expected
    assert [r.confidence for r in rows] == sorted((r.confidence for r in rows), reverse=True)
