"""Communities of accounts that mention each other more than others.

The grouping seeks a high modularity: many connections inside the communities compared with what
the accounts' numbers of connections would give by chance.

1. Every account starts as a community of its own. In each round a hash deals the communities into
   askers and hosts, each asker asks the host with which a merger gains most for their sizes, and
   each host takes its best asker. Connections between the merged communities are then summed up,
   so the rounds get smaller quickly. Very popular accounts would need a round for each of their
   followers; after many rounds, hosts therefore take all askers that still gain together.
2. Single accounts then move to the community where they gain most, a quarter of them at a time.

All choices follow from names and counts alone, so the same posts always give the same groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.network import accounts, mentions
from quarry.session import stored, work_folder
from quarry.sources.readers import read_table

#: Rounds without any merger that end the first step, as a hash may separate the last pairs.
_QUIET_ROUNDS = 3
#: Rounds in which a host takes one asker only.
_SINGLE_ROUNDS = 32
#: Rounds in which single accounts move, and the parts they are dealt into.
_MOVES, _PARTS = 8, 4
_LEAST_GAIN = 1e-9


def _best(value: Column, *order: Column) -> Column:
    return F.max_by(value, F.struct(*order))


def _crowds(asked: DataFrame, ends: int) -> DataFrame:
    """``(a, b, size)``: each host ``b`` with its best asker and all that gain even if every other asker
    joins too, and the size they have together."""
    hosts = asked.groupBy("b").agg(F.sum("size_a").alias("crowd"), _best(F.col("a"), F.col("value"), F.col("tie")).alias("first"))
    others = F.col("size_b") + F.col("crowd") - F.col("size_a")
    gains = F.col("n") - F.col("size_a") * others / ends > _LEAST_GAIN
    taken = asked.join(hosts, "b").where(gains | (F.col("a") == F.col("first"))).select("a", "b", "size_a", "size_b")
    sizes = taken.groupBy("b").agg((F.max("size_b") + F.sum("size_a")).alias("size"))
    return taken.join(sizes, "b").select("a", "b", "size")


def _merged(links: DataFrame, ends: int, folder: str, single_rounds: int) -> list[DataFrame]:
    """``(name, parent)`` tables of all mergers. ``links`` has every connection once, its smaller name
    in ``a``, with the number of connections of its sides, which add up to ``ends`` over all accounts."""
    mergers, quiet, turn = [], 0, 0
    while quiet < _QUIET_ROUNDS:
        hosts = [F.pmod(F.xxhash64(F.lit(turn), side), F.lit(2)) == 1 for side in ("a", "b")]
        gain = F.col("n") - F.col("size_a") * F.col("size_b") / ends
        value, tie = gain / F.sqrt(F.col("size_a") * F.col("size_b")), F.xxhash64("a", "b")
        sides = [F.when(hosts[1], F.col(x)).otherwise(F.col(y)).alias(x) for x, y in (("a", "b"), ("b", "a"), ("size_a", "size_b"), ("size_b", "size_a"))]
        offers = links.where((hosts[0] != hosts[1]) & (gain > _LEAST_GAIN)).select(*sides, "n", value.alias("value"), tie.alias("tie"))
        whole = F.struct(*offers.columns)
        asked = offers.groupBy("a").agg(_best(whole, F.col("value"), F.col("tie")).alias("offer")).select("offer.*")
        if turn < single_rounds:
            taken = asked.groupBy("b").agg(_best(whole, F.col("value"), F.col("tie")).alias("offer")).select("offer.*")
            taken = taken.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("size"))
        else:
            taken = _crowds(asked, ends)
        taken, turn = stored(taken, folder, f"mergers-{turn}"), turn + 1
        if taken.isEmpty():
            quiet += 1
            continue
        quiet = 0
        mergers.append(taken.select(F.col("a").alias("name"), F.col("b").alias("parent")))
        changed = taken.select(F.explode(F.array("a", "b")).alias("old"), F.col("b").alias("new"), "size")
        if turn > single_rounds:
            changed = changed.distinct()
        for side in ("a", "b"):
            links = links.join(changed.withColumnRenamed("old", side), side, "left")
            links = links.withColumn(side, F.coalesce("new", side)).withColumn(f"size_{side}", F.coalesce("size", f"size_{side}")).drop("new", "size")
        ordered = [F.when(F.col("a") < F.col("b"), F.col(x)).otherwise(F.col(y)).alias(x) for x, y in (("a", "b"), ("b", "a"), ("size_a", "size_b"), ("size_b", "size_a"))]
        links = links.where("a <> b").select(*ordered, "n").groupBy("a", "b", "size_a", "size_b").agg(F.sum("n").alias("n"))
        links = stored(links, folder, f"links-{turn}")
    return mergers


def _moved(links: DataFrame, members: DataFrame, ends: int, part: Column, turn: int) -> DataFrame:
    """``members`` (``name``, ``size``, ``community``) after those of one part have moved."""
    totals = members.groupBy("community").agg(F.sum("size").alias("total"))
    near = links.where(part == turn % _PARTS).join(members.select(F.col("name").alias("b"), "community"), "b")
    near = near.groupBy(F.col("a").alias("name"), "community").agg(F.count("*").alias("n")).join(totals, "community")
    own = members.join(totals, "community").select("name", "size", F.col("community").alias("own"), F.col("total").alias("own_total"))
    inside = F.col("community") == F.col("own")
    gain = F.col("n") - F.col("size") * (F.col("total") - F.when(inside, F.col("size")).otherwise(0)) / ends
    stay = F.coalesce(F.max(F.when(inside, F.col("gain"))), -F.max(F.col("size") * (F.col("own_total") - F.col("size"))) / ends)
    choice = near.join(own, "name").withColumn("gain", gain).groupBy("name").agg(
        _best(F.col("community"), F.col("gain"), F.col("community")).alias("goal"), (F.max("gain") - stay).alias("more")
    )
    moves = choice.where(F.col("more") > _LEAST_GAIN).select("name", "goal")
    return members.join(moves, "name", "left").select("name", "size", F.coalesce("goal", "community").alias("community"))


def communities(posts: DataFrame, folder: str, single_rounds: int = _SINGLE_ROUNDS) -> DataFrame:
    """``(name, community)`` of every account; a community is called after its smallest name.

    Two accounts are connected if either mentions the other. An account without connections is a
    community of its own. ``folder`` is a new shared folder for intermediate tables. After
    ``single_rounds`` rounds, communities may take several others at a time.
    """
    once = mentions(posts).select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    once = stored(once, folder, "pairs")
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    pairs = once.select(both.alias("pair")).select("pair.*")
    sizes = stored(pairs.groupBy(F.col("a").alias("name")).agg(F.count("*").alias("size")), folder, "sizes")
    ends, links = 2 * once.count(), once.withColumn("n", F.lit(1).cast("long"))
    for side in ("a", "b"):
        links = links.join(sizes.select(F.col("name").alias(side), F.col("size").alias(f"size_{side}")), side)
    mergers = _merged(links, ends, folder, single_rounds) if ends else []

    members = sizes.withColumn("community", F.col("name"))
    if mergers:
        # Each community goes into another once at most, so the mergers form trees; following a
        # parent's parent again and again leads to the roots.
        up = reduce(DataFrame.union, mergers)
        for turn in range(len(mergers).bit_length()):
            further = up.select(F.col("name").alias("parent"), F.col("parent").alias("next"))
            up = stored(up.join(further, "parent", "left").select("name", F.coalesce("next", "parent").alias("parent")), folder, f"up-{turn}")
        members = members.join(up, "name", "left").select("name", "size", F.coalesce("parent", "name").alias("community"))
        members = stored(members, folder, "members")
        for turn in range(_MOVES):
            part = F.pmod(F.xxhash64(F.lit(turn // _PARTS), "a"), F.lit(_PARTS))
            members = stored(_moved(pairs, members, ends, part, turn), folder, f"moves-{turn}")
    names = members.groupBy("community").agg(F.min("name").alias("first"))
    found = members.join(names, "community").select("name", "first")
    return accounts(posts).join(found, "name", "left").select("name", F.coalesce("first", "name").alias("community"))


def mention_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with its community in the mention network."""
    return communities(read_table(spark, folder, "posts"), work_folder(spark, "communities"))
