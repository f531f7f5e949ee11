"""The network of who mentions whom: influential accounts and communities.

An account is a name, and links once to each other account that its posts mention. Both jobs
number the accounts first, so that their rounds move short rows only, and write each round's
result to shared storage, which keeps the plans short and survives lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

#: Share of its score that an account passes on.
DAMPING = 0.85
#: Every score is at most this far from the exact one, as a share of it.
TOLERANCE = 5e-4


def mentions(posts: DataFrame) -> DataFrame:
    """``(source, target)`` names for every mention of another account in a post of ``source``."""
    names = F.array_distinct("twitter_entities.user_mentions.name")
    links = posts.select(F.col("actor.displayName").alias("source"), F.explode(names).alias("target"))
    return links.where("source <> target")


def mention_links(posts: DataFrame) -> DataFrame:
    """Distinct ``(source, target)`` names where a post of ``source`` mentions another account."""
    return mentions(posts).distinct()


def accounts(posts: DataFrame) -> DataFrame:
    """The distinct names of authors and of mentioned accounts."""
    mentioned = posts.select(F.explode("twitter_entities.user_mentions.name").alias("name"))
    return posts.select(F.col("actor.displayName").alias("name")).union(mentioned).where("name IS NOT NULL").distinct()


def _numbered(posts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(id, name)`` of all accounts and ``(source, target)`` ids of all links."""
    nodes = stored(accounts(posts).select(F.monotonically_increasing_id().alias("id"), "name"), folder, "accounts")
    links = mention_links(posts)
    for side in ("source", "target"):
        links = links.hint("merge").join(nodes.select(F.col("name").alias(side), F.col("id").alias(f"{side}_id")), side)
    return nodes, stored(links.select(F.col("source_id").alias("source"), F.col("target_id").alias("target")), folder, "links")


def influence(posts: DataFrame, folder: str, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(name, mentioned_by, score)``: how many accounts link to each account, and its PageRank.

    The scores are positive, sum to 1, and solve ``score = (1 - d)/N + d (L + S/N)``: L is what the
    accounts linking here pass on, each its score shared among its links, and S is the score of
    all accounts without links. ``folder`` is a new shared folder for intermediate tables.

    What accounts without links give to all only scales the scores, so each score is in proportion
    to the sum of what arrives over all paths, when every account starts with 1 and passes on the
    share d at each step. Each round takes one step. Once every arrival lies between ``low`` and
    ``high`` times the one before, so do all later ones, and the rest of the sum is known up to an
    error that ends the rounds when it is below ``tolerance`` for every account, whose sum is 1 at
    least. All joins ask for a merge, as broadcasts would pass the accounts through the driver at
    every step.
    """
    nodes, links = _numbered(posts, folder)
    out = links.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("share"))
    links = stored(links.hint("merge").join(out, "source"), folder, "shares")
    arrived = stored(nodes.select("id", F.lit(1.0).alias("part"), F.lit(1.0).alias("growth")), folder, "step-0")
    steps, count, rest, error = [arrived], arrived.count(), 0.0, 1.0
    while count and error > tolerance:
        passed = links.hint("merge").join(arrived.select(F.col("id").alias("source"), "part"), "source")
        passed = passed.groupBy(F.col("target").alias("id")).agg(F.sum(F.col("part") * F.col("share")).alias("now"))
        # Whatever an account gets at this step came on a path that also brought it something before.
        grown = arrived.hint("merge").join(passed, "id").select("id", F.col("now").alias("part"), (F.col("now") / F.col("part")).alias("growth"))
        arrived, before = stored(grown, folder, f"step-{len(steps)}"), count
        steps.append(arrived)
        count, low, high, most = arrived.agg(F.count("*"), F.min("growth"), F.max("growth"), F.max("part")).first()
        if count and high < 1:
            least, largest = (low / (1 - low) if count == before else 0.0), high / (1 - high)
            rest, error = (least + largest) / 2, (largest - least) / 2 * most
    steps.append(arrived.withColumn("part", F.col("part") * rest))
    sums = reduce(DataFrame.union, steps).groupBy("id").agg(F.sum("part").alias("sum"))
    sums = stored(sums, folder, "sums")
    total = sums.agg(F.sum("sum")).first()[0]
    mentioned = links.groupBy(F.col("target").alias("id")).agg(F.count("*").alias("mentioned_by"))
    scores = nodes.hint("merge").join(sums, "id").hint("merge").join(mentioned, "id", "left")
    return scores.select("name", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"), (F.col("sum") / F.lit(total)).alias("score"))


# Jobs over a folder of tables -------------------------------------------------------------


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with its influence in the network of who mentions whom."""
    return influence(read_table(spark, folder, "posts"), work_folder(spark, "influence"))
