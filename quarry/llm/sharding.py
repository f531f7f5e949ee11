"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal arcs. Every shard stands on it at several points, its virtual nodes,
and an arc's documents belong to the first shard met clockwise. A shard takes only its fair
share; what overflows continues clockwise to the next shard with room. Shard counts therefore
differ by at most one, while most documents keep their shard when the number of shards changes.

Only the arcs' document counts meet in one place, and their number is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.exprs import let
from quarry.sources.readers import read_table

SHARDS = 16
ARCS = 4096
VIRTUAL_NODES = 32


def _clockwise(arc: Column, shards: int, arcs: int, nodes: int) -> Column:
    """The shards in the order in which a walk clockwise from ``arc`` first meets them."""

    def distance(shard: Column) -> Column:
        points = F.transform(
            F.sequence(F.lit(1), F.lit(nodes)), lambda v: F.pmod(F.xxhash64(shard, v) - arc, F.lit(arcs))
        )
        return F.struct(F.array_min(points).alias("steps"), shard.alias("shard"))

    return F.transform(F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), distance)), lambda x: x["shard"])


def _settle(arcs: Column, room: Column) -> Column:
    """Fill the shards arc by arc: pieces ``(arc, low, high, shard, slot)``, where documents
    ranked ``low`` to ``high`` (exclusive) of the arc get the shard's slots from ``slot`` on."""
    pieces_type = "array<struct<arc:int,low:bigint,high:bigint,shard:int,slot:bigint>>"

    def visit(arc: Column):
        def step(state: Column, shard: Column) -> Column:
            free = F.get(state["room"], shard)
            take = F.least(free, arc["n"] - state["done"])
            piece = F.struct(
                arc["arc"].alias("arc"),
                state["done"].alias("low"),
                (state["done"] + take).alias("high"),
                shard.alias("shard"),
                (F.get(room, shard) - free).alias("slot"),
            )
            return F.when(take <= 0, state).otherwise(
                F.struct(
                    F.transform(state["room"], lambda r, i: F.when(i == shard, r - take).otherwise(r)).alias("room"),
                    F.concat(state["pieces"], F.array(piece)).alias("pieces"),
                    (state["done"] + take).alias("done"),
                )
            )

        return step

    def start(room: Column, pieces: Column) -> Column:
        return F.struct(room.alias("room"), pieces.alias("pieces"), F.lit(0).cast("long").alias("done"))

    return F.aggregate(
        arcs,
        start(room, F.array().cast(pieces_type)),
        lambda state, arc: F.aggregate(arc["order"], start(state["room"], state["pieces"]), visit(arc)),
        lambda state: state["pieces"],
    )


def assign_shards(
    docs: DataFrame,
    id_col: str = "doc_id",
    shards: int = SHARDS,
    arcs: int = ARCS,
    nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by at most one row. Columns of ``docs`` named ``shard`` or ``slot`` are
    replaced. Every row gets a place, also those with a NULL or repeated id; rows with the same
    id share an arc and differ only by slot.
    """
    data = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.xxhash64(F.col(id_col))
    arc = F.pmod(key, F.lit(arcs)).cast("int")
    counts = docs.groupBy(arc.alias("arc")).agg(F.count("*").alias("n"))
    ring = counts.withColumn("order", _clockwise(F.col("arc"), shards, arcs, nodes))
    # One row that holds the ring's arcs: at most ``arcs`` of them, whatever the input.
    whole = ring.agg(F.array_sort(F.collect_list(F.struct("arc", "n", "order"))).alias("arcs"), F.sum("n").alias("n"))
    share = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(F.col("n") / shards) + F.when(s < F.col("n") % shards, 1).otherwise(0),
    )
    pieces = whole.where("n > 0").select(F.inline(let(share, lambda room: _settle(F.col("arcs"), room))))

    inner = Window.partitionBy("own_arc").orderBy("key", f"row.{id_col}")
    placed = docs.select(F.struct(*data).alias("row"), key.alias("key"), arc.alias("own_arc")).withColumn(
        "rank", F.row_number().over(inner) - 1
    )
    # A piece ends an arc or fills a shard, so there are at most ``arcs + shards`` of them.
    fits = (F.col("own_arc") == F.col("arc")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return placed.join(F.broadcast(pieces), fits).select(
        "row.*", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` of every document.

    The law is ``rows``: shard counts differ by at most one. ``grown_shard`` is NULL, since
    under this law a further shard also shifts some rows between the old ones.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
