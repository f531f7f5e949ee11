"""Shop customers over time: how many come back, and what they buy first and later.

A purchase is a line of a known customer that isn't a cancellation. All purchases of a customer
are first reduced to a few values (months, or the distinct codes of each point in time), which
partial aggregation does before any shuffle, so repeated lines cost nothing later on.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.baskets import association_rules, description_lookup, min_basket_count
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

#: Share of the customers that must follow a sequence.
SEQUENCE_SUPPORT = 0.1
#: No customer makes more purchases than this, so no sequence is cut.
_LONGEST_SEQUENCE = 1_000_000


def invoice_time(text: str = "InvoiceDate") -> Column:
    """The time written as ``M/D/YYYY H:MM``; NULL for any other text."""
    whole = F.col(text).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$")
    return F.when(whole, F.try_to_timestamp(F.col(text), F.lit("M/d/yyyy H:mm")))


def purchases(retail: DataFrame) -> DataFrame:
    """``(CustomerID, StockCode, at)`` of every line with a customer, an invoice that isn't a
    cancellation and a readable time."""
    rows = retail.where(F.col("CustomerID").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
    return rows.select("CustomerID", "StockCode", invoice_time().alias("at")).where("at IS NOT NULL")


def retention(retail: DataFrame) -> DataFrame:
    """``(cohort, month, customers, share)``: the customers won in ``cohort`` who buy in ``month``,
    both written as yyyymm, and their share of all customers won in that month."""
    months = purchases(retail).groupBy("CustomerID").agg(F.collect_set((F.year("at") * 100 + F.month("at")).cast("int")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    won = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "month", "customers", (F.col("customers") / won).alias("share"))


def frequent_sequences(retail: DataFrame, folder: str, support: float = SEQUENCE_SUPPORT) -> DataFrame:
    """``(codes, customers)``: every sequence of two or more codes that at least ``support`` of the
    customers bought in that order, each code in a later purchase than the one before.

    Codes that too few customers buy can't be part of such a sequence and are left out first, which
    keeps the histories short. ``folder`` is a new shared folder for an intermediate table.
    """
    lines = purchases(retail)
    threshold = min_basket_count(support, lines.agg(F.countDistinct("CustomerID")).first()[0])
    lines = lines.where("StockCode IS NOT NULL").distinct()
    common = lines.groupBy("StockCode").agg(F.countDistinct("CustomerID").alias("n")).where(F.col("n") >= threshold)
    # At most 1 / support times the average number of codes a customer buys.
    lines = lines.join(common.select("StockCode"), "StockCode")
    visits = lines.groupBy("CustomerID", "at").agg(F.array_sort(F.collect_set("StockCode")).alias("codes"))
    histories = visits.groupBy("CustomerID").agg(F.array_sort(F.collect_list(F.struct("at", "codes"))).alias("visits"))
    histories = stored(histories.select(F.col("visits.codes").alias("sequence")), folder, "histories")
    n = histories.count()
    if n < threshold:
        return retail.sparkSession.createDataFrame([], "codes array<string>, customers bigint")
    # Half a customer below the whole number, so that rounding can't move the threshold.
    miner = PrefixSpan(minSupport=(threshold - 0.5) / n, maxPatternLength=_LONGEST_SEQUENCE, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories).where(F.size("sequence") > 1)
    single = found.where(F.forall("sequence", lambda codes: F.size(codes) == 1))
    return single.select(F.flatten("sequence").alias("codes"), F.col("freq").alias("customers"))


def recommend_items(retail: DataFrame, rules: DataFrame) -> DataFrame:
    """``(CustomerID, StockCode, description, confidence)``: the codes that ``rules`` suggest to each
    customer who has everything on a rule's left side but not what is on its right.

    A code that several rules suggest has the highest of their confidences. Each rule is looked up
    by the code on its left side that the fewest customers have, so that few customers meet it.

    The joins with customers ask for a merge: compressed files say little about how long the lists
    of codes are, and a broadcast would pass all of them through the driver.
    """
    lines = retail.where("CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL")
    owned = lines.groupBy("CustomerID").agg(F.collect_set("StockCode").alias("owned"))
    codes = lines.select("CustomerID", F.col("StockCode").alias("code")).distinct()
    owners = codes.groupBy("code").agg(F.count("*").alias("owners"))
    sides = rules.select("antecedent", F.col("consequent")[0].alias("StockCode"), "confidence", F.explode("antecedent").alias("code"))
    keyed = sides.join(owners, "code").groupBy("antecedent", "StockCode", "confidence").agg(F.min(F.struct("owners", "code"))["code"].alias("code"))
    met = codes.hint("merge").join(keyed, "code").drop("code").hint("merge").join(owned, "CustomerID")
    fits = (F.size(F.array_except("antecedent", "owned")) == 0) & ~F.array_contains("owned", F.col("StockCode"))
    best = met.where(fits).groupBy("CustomerID", "StockCode").agg(F.max("confidence").alias("confidence"))
    return best.hint("merge").join(description_lookup(retail), "StockCode").select("CustomerID", "StockCode", "description", "confidence")


# Jobs over a folder of tables -------------------------------------------------------------


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each month still buy in the months after."""
    return retention(read_table(spark, folder, "retail_lines"))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of codes that at least a tenth of the customers follow."""
    return frequent_sequences(read_table(spark, folder, "retail_lines"), work_folder(spark, "sequences"))


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer hasn't bought yet but association rules predict from their purchases."""
    return recommend_items(read_table(spark, folder, "retail_lines"), association_rules(spark, folder))


# DuckDB statements of the same results, used by the tests -------------------------------

CUSTOMER_RETENTION_SQL = r"""
WITH p AS (
  SELECT DISTINCT CustomerID, strftime(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), '%Y%m')::INTEGER AS month
  FROM retail_lines
  WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
    AND regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
), c AS (
  SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort FROM p WHERE month IS NOT NULL
), n AS (
  SELECT cohort, month, count(*) AS customers FROM c GROUP BY ALL
)
SELECT cohort, month, customers, customers / max(customers) FILTER (month = cohort) OVER (PARTITION BY cohort) AS share FROM n
"""
