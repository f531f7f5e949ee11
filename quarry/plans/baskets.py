"""Market baskets: invoice baskets, frequent item sets, association rules and readable rules.

Baskets are built with one ``groupBy`` whose ``collect_set`` de-duplicates inside every map
task, so an invoice with many repeated lines ships each item once per task. Mining uses
Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``): item counts are the only thing
that reaches the driver, and with a support threshold of 2% there are at most 50 times the
average basket size of them. Conditional baskets are shuffled by item group and mined in
parallel; the item sets and rules stay distributed DataFrames. Item descriptions are joined
to the rules as rows (explode, join, regroup), never as a driver-side dictionary.
The mined item sets are written to shared storage, as every rule and report derives from them.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import bracket_list
from quarry.session import stored, work_folder
from quarry.sources.readers import read_csv_typed, read_table
from quarry.sources.schemas import RETAIL_SCHEMA

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.01


def read_retail(spark: SparkSession, path: str) -> DataFrame:
    """The ';'-separated invoice file with its declared schema; empty fields are NULL."""
    return read_csv_typed(spark, path, RETAIL_SCHEMA, sep=";", header=True)


def invoice_lines(retail: DataFrame) -> DataFrame:
    """``(InvoiceNo, StockCode)`` of every line that has both; no other filter."""
    return retail.select("InvoiceNo", "StockCode").where(
        F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull()
    )


def baskets_of(retail: DataFrame) -> DataFrame:
    """``(InvoiceNo, items)``: one duplicate-free, code-point-sorted item list per invoice."""
    return invoice_lines(retail).groupBy("InvoiceNo").agg(F.array_sort(F.collect_set("StockCode")).alias("items"))


def catalog(retail: DataFrame) -> DataFrame:
    """Distinct ``(StockCode, Description)`` pairs with both present, text as stored."""
    return retail.select("StockCode", "Description").where(
        F.col("StockCode").isNotNull() & F.col("Description").isNotNull()
    ).distinct()


def description_lookup(retail: DataFrame) -> DataFrame:
    """One description per item code: the smallest one, or the code itself if it has none."""
    return (
        retail.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(F.coalesce(F.min("Description"), F.col("StockCode")).alias("description"))
    )


def min_basket_count(min_support: float, n_baskets: int) -> int:
    """``ceil(min_support * n_baskets)`` computed exactly on the decimal value of the support."""
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


def mine_itemsets(baskets: DataFrame, folder: str, min_support: float = MIN_SUPPORT, items_col: str = "items") -> DataFrame:
    """``(items, freq)`` of every set of items that at least ``ceil(min_support * baskets)`` baskets
    hold, items sorted.

    The basket count is taken first and the support handed to Spark is placed half a basket
    below that integer threshold, so floating-point rounding inside the estimator cannot move
    the threshold by one. The baskets are cached for the count and the mining, so the invoice
    lines are aggregated once. The item sets are written to ``folder``, a new shared folder, so
    that rules and reports read them instead of mining again, and no executor has to keep them.
    """
    items = baskets.select(items_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = items.count()
        threshold = min_basket_count(min_support, n) if n else 1
        support = min(1.0, (threshold - 0.5) / n) if n else min_support
        found = FPGrowth(itemsCol=items_col, minSupport=support).fit(items).freqItemsets
        return stored(found.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")), folder, "itemsets")
    finally:
        items.unpersist()


def rules(itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(antecedent, consequent, confidence)`` with one consequent, highest confidence first.

    A rule's confidence is the share of the baskets with its antecedent that hold its consequent
    too. Every part of a frequent set is frequent itself, so a join finds the antecedent's count.
    """
    sides = itemsets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item"))
    sides = sides.select(F.array_remove("items", F.col("item")).alias("antecedent"), F.array("item").alias("consequent"), "freq")
    whole = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("all"))
    r = sides.join(whole, "antecedent").select("antecedent", "consequent", (F.col("freq") / F.col("all")).alias("confidence"))
    return r.where(F.col("confidence") >= min_confidence).orderBy(F.col("confidence").desc(), "antecedent", "consequent")


def describe_rules(rule_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rules with both sides rendered as item descriptions, codes kept alongside.

    Antecedent codes are exploded with their positions, joined to the description lookup
    and regrouped in position order, so the rules never pass through the driver. The lookup
    is an aggregate over all invoice lines, so its size is only known at run time: adaptive
    execution measures it after its shuffle and turns the joins into broadcasts when small.
    """
    keyed = rule_rows.select(
        F.col("antecedent").alias("antecedent_codes"),
        F.col("consequent")[0].alias("consequent_code"),
        "confidence",
    )
    parts = keyed.select("antecedent_codes", "consequent_code", F.posexplode("antecedent_codes").alias("pos", "code"))
    named = parts.join(lookup, F.col("code") == F.col("StockCode"), "left")
    regrouped = named.groupBy("antecedent_codes", "consequent_code").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("description", "code").alias("d")))).alias("_p")
    ).select("antecedent_codes", "consequent_code", F.transform("_p", lambda p: p["d"]).alias("antecedent"))
    consequent = keyed.join(lookup, F.col("consequent_code") == F.col("StockCode"), "left").select(
        "antecedent_codes",
        "consequent_code",
        F.array(F.coalesce("description", "consequent_code")).alias("consequent"),
        "confidence",
    )
    out = consequent.join(regrouped, ["antecedent_codes", "consequent_code"], "inner")
    return out.select("antecedent_codes", "consequent_code", "antecedent", "consequent", "confidence").orderBy(
        F.col("confidence").desc(), "antecedent_codes", "consequent_code"
    )


def rule_lines(described: DataFrame) -> DataFrame:
    """``[a,b] => [c], confidence`` text of each described rule, highest confidence first."""
    return described.select(
        F.format_string(
            "%s => %s, %s", bracket_list("antecedent"), bracket_list("consequent"), F.col("confidence").cast("string")
        ).alias("line"),
        "confidence",
        "antecedent_codes",
        "consequent_code",
    ).orderBy(F.col("confidence").desc(), "antecedent_codes", "consequent_code").select("line")


def print_rules(described: DataFrame) -> None:
    """Print every rule line in order, streaming partitions to the driver one at a time."""
    for row in rule_lines(described).toLocalIterator():
        print(row.line)


def market_basket_program(
    spark: SparkSession,
    retail_path: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Read the ';'-separated invoice file, mine rules, print them readably (highest
    confidence first) and return the described rules."""
    retail = read_retail(spark, retail_path)
    itemsets = mine_itemsets(baskets_of(retail), work_folder(spark, "itemsets"), min_support)
    described = describe_rules(rules(itemsets, min_confidence), description_lookup(retail))
    print_rules(described)
    return described


# Jobs over a folder of tables -------------------------------------------------------------


def _retail(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_lines")


def invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    """``(InvoiceNo, StockCode)`` of every line that has both."""
    return invoice_lines(_retail(spark, folder))


def build_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One duplicate-free, sorted item list per invoice."""
    return baskets_of(_retail(spark, folder))


def item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct item codes with each of their descriptions."""
    return catalog(_retail(spark, folder))


def item_description_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One description per item code for rendering rules."""
    return description_lookup(_retail(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every item set bought together in at least ``min_support`` of invoices."""
    return mine_itemsets(build_baskets(spark, folder), work_folder(spark, "itemsets"), min_support)


def association_rules(
    spark: SparkSession,
    folder: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Single-consequent rules over the frequent item sets, by confidence."""
    return rules(frequent_itemsets(spark, folder, min_support), min_confidence)


def market_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules with item descriptions, highest confidence first."""
    return describe_rules(association_rules(spark, folder), description_lookup(_retail(spark, folder)))


# DuckDB statements of the same results, used by the tests -------------------------------

INVOICE_ITEMS_SQL = """
SELECT InvoiceNo, StockCode FROM retail_lines WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
"""

BUILD_BASKETS_SQL = """
SELECT InvoiceNo, list_sort(list(DISTINCT StockCode)) AS items FROM retail_lines
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL GROUP BY InvoiceNo
"""

ITEM_CATALOG_SQL = """
SELECT DISTINCT StockCode, Description FROM retail_lines
WHERE StockCode IS NOT NULL AND Description IS NOT NULL
"""

ITEM_DESCRIPTION_LOOKUP_SQL = """
SELECT StockCode, coalesce(min(Description), StockCode) AS description FROM retail_lines
WHERE StockCode IS NOT NULL GROUP BY StockCode
"""
