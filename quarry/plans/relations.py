"""Relations between countries over time: monthly cooperation of country pairs, and days on which
a country's hostile actions jump far above their usual level.

Both count an event once, however often it was delivered, and on the day it happened, however
late it was added. Events are reduced to one row per pair and month, or per country and day,
before any window looks at them, so a window never holds more than a calendar of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.readers import read_table

#: Days that make up the usual level, and the deviations above it that count as a jump.
USUAL_DAYS = 28
DEVIATIONS = 3


def _conflict(quad_class: str = "QuadClass"):
    return F.col(quad_class).isin("3", "4")


def monthly_relations(events: DataFrame) -> DataFrame:
    """``(MonthYear, source, target, events, conflicts, mean_goldstein, previous_goldstein)``.

    One row for each month and ordered pair of different countries with events. The previous
    value is that of the pair's latest earlier month with a row.
    """
    columns = ["GLOBALEVENTID", "MonthYear", "Actor1CountryCode", "Actor2CountryCode", "QuadClass", "GoldsteinScale"]
    rows = events.select(*columns).where("Actor1CountryCode <> Actor2CountryCode").dropDuplicates(["GLOBALEVENTID"])
    months = rows.groupBy("MonthYear", F.col("Actor1CountryCode").alias("source"), F.col("Actor2CountryCode").alias("target")).agg(
        F.count("*").alias("events"),
        F.count(F.when(_conflict(), 1)).alias("conflicts"),
        F.round(F.avg("GoldsteinScale"), 6).alias("mean_goldstein"),
    )
    by_pair = Window.partitionBy("source", "target").orderBy("MonthYear")
    return months.withColumn("previous_goldstein", F.lag("mean_goldstein").over(by_pair))


def surges(events: DataFrame, days: int = USUAL_DAYS, deviations: int = DEVIATIONS) -> DataFrame:
    """``(country, day, conflicts, usual, deviation)`` of every day whose conflicts exceed the mean
    of the ``days`` days before by more than ``deviations`` standard deviations.

    Days without conflicts count as 0, also those before a country's first event. The comparison
    is made on whole numbers, so no rounding decides it.
    """
    day = F.try_to_date(F.lpad(F.col("SQLDATE").cast("string"), 8, "0"), "yyyyMMdd")
    rows = events.where(_conflict() & F.col("Actor1CountryCode").isNotNull()).select("GLOBALEVENTID", F.col("Actor1CountryCode").alias("country"), day.alias("day"))
    daily = rows.where("day IS NOT NULL").dropDuplicates(["GLOBALEVENTID"]).groupBy("country", "day").agg(F.count("*").alias("conflicts"))
    before = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    exact = F.col("conflicts").cast("decimal(18,0)")
    total = F.coalesce(F.sum("conflicts").over(before), F.lit(0)).cast("decimal(18,0)")
    squares = F.coalesce(F.sum(exact * exact).over(before), F.lit(0)).cast("decimal(34,0)")
    known = daily.select("country", "day", "conflicts", (exact * days - total).alias("above"), total.alias("total"), (squares * days - total * total).alias("spread"))
    return known.where((F.col("above") > 0) & (F.col("above") * F.col("above") > F.col("spread") * deviations**2)).select(
        "country", "day", "conflicts",
        (F.col("total").cast("double") / days).alias("usual"),
        (F.sqrt(F.col("spread").cast("double")) / days).alias("deviation"),
    )


# Jobs over a folder of tables -------------------------------------------------------------


def country_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, how cooperative each country's actions towards each other country are."""
    return monthly_relations(read_table(spark, folder, "world_events"))


def conflict_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a country's hostile actions far exceed its usual level."""
    return surges(read_table(spark, folder, "world_events"))


# DuckDB statements of the same results, used by the tests -------------------------------

COUNTRY_RELATIONS_SQL = """
WITH e AS (
  SELECT DISTINCT GLOBALEVENTID, MonthYear, Actor1CountryCode AS source, Actor2CountryCode AS target, QuadClass, GoldsteinScale
  FROM world_events WHERE Actor1CountryCode <> Actor2CountryCode
), m AS (
  SELECT MonthYear, source, target, count(*) AS events, count(*) FILTER (QuadClass IN ('3', '4')) AS conflicts,
         round(avg(GoldsteinScale), 6) AS mean_goldstein
  FROM e GROUP BY ALL
)
SELECT *, lag(mean_goldstein) OVER (PARTITION BY source, target ORDER BY MonthYear) AS previous_goldstein FROM m
"""

CONFLICT_SURGES_SQL = """
WITH e AS (
  SELECT DISTINCT GLOBALEVENTID, Actor1CountryCode AS country, try_strptime(lpad(SQLDATE::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS day
  FROM world_events WHERE QuadClass IN ('3', '4') AND Actor1CountryCode IS NOT NULL
), c AS (
  SELECT country, day, count(*) AS conflicts FROM e WHERE day IS NOT NULL GROUP BY ALL
), b AS (
  SELECT c.country, c.day, c.conflicts, coalesce(sum(p.conflicts), 0) AS s, coalesce(sum(p.conflicts * p.conflicts), 0) AS q
  FROM c LEFT JOIN c p ON p.country = c.country AND p.day BETWEEN c.day - 28 AND c.day - 1
  GROUP BY ALL
)
SELECT country, day, conflicts, s / 28 AS usual, sqrt((28 * q - s * s)::DOUBLE) / 28 AS deviation
FROM b WHERE 28 * conflicts > s AND (28 * conflicts - s) * (28 * conflicts - s) > 9 * (28 * q - s * s)
"""
