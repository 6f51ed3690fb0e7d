"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring. A row belongs to the next node
clockwise from the hash of its key; rows that overflow a full shard continue to
the next shard clockwise that has room. Each shard's room is its exact share of
all rows, so counts differ by one at most, and another shard mostly takes rows
into itself. Only counts per node are planned in one place: their number
depends on the ring, not on the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

RING_POINTS = 1 << 14
VIRTUAL_NODES = 64


def _ring(spark: SparkSession, shards: int, virtual_nodes: int) -> tuple[DataFrame, DataFrame]:
    """The nodes (``node``: their point, ``shard``), and the node of every point."""
    nodes = (spark.range(shards * virtual_nodes)
             .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("copy"))
             .groupBy(F.pmod(F.xxhash64("shard", "copy"), F.lit(RING_POINTS)).alias("node"))
             .agg(F.min("shard").alias("shard")))
    ahead = Window.orderBy(F.desc("point")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = (spark.range(RING_POINTS).withColumnRenamed("id", "point")
              .join(nodes, F.col("point") == F.col("node"), "left")
              .select("point", F.coalesce(F.min("node").over(ahead), F.min("node").over(Window.partitionBy()))
                      .alias("node")))
    return nodes, points


def _placements(ring: Column, shards: int) -> Column:
    """For each node in ring order: which of its rows go to which shard, at which slot.

    ``ring`` is the sorted array of ``(node, shard, rows)``. The state carries
    the room left in every shard.
    """
    total = F.aggregate(ring, F.lit(0).cast("long"), lambda sum_, node: sum_ + node["rows"])
    share = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda s: F.floor((total + shards - 1 - s) / shards).cast("long"))
    empty = F.from_json(F.lit("[]"), "array<struct<node:bigint,shard:int,first:bigint,rows:bigint,slot:bigint>>")

    def state(of: Column, room: Column, placed: Column, done: Column) -> Column:
        """What never changes rides along, so that it is computed only once."""
        return F.struct(of["owners"].alias("owners"), of["share"].alias("share"), room.alias("room"),
                        placed.alias("placed"), done.alias("done"))

    def place(so_far: Column, at: Column) -> Column:
        node, owners = F.element_at(ring, at), so_far["owners"]
        clockwise = F.array_distinct(F.concat(F.slice(owners, at, F.size(owners)), F.slice(owners, F.lit(1), at - 1)))

        def fill(step: Column, shard: Column) -> Column:
            room = F.element_at(step["room"], shard + 1)
            taken = F.least(room, node["rows"] - step["done"])
            placed = F.struct(node["node"].alias("node"), shard.alias("shard"), step["done"].alias("first"),
                              taken.alias("rows"), (F.element_at(step["share"], shard + 1) - room).alias("slot"))
            return state(step, F.transform(step["room"], lambda r, s: F.when(s == shard, r - taken).otherwise(r)),
                         F.when(taken > 0, F.concat(step["placed"], F.array(placed))).otherwise(step["placed"]),
                         step["done"] + taken)

        return F.aggregate(clockwise, state(so_far, so_far["room"], so_far["placed"], F.lit(0).cast("long")), fill)

    begin = F.struct(F.transform(ring, lambda node: node["shard"]).alias("owners"), share.alias("share"),
                     share.alias("room"), empty.alias("placed"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.size(ring)), begin, place, lambda end: end["placed"])


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Rows with a null key share one point of the ring; equal keys are ordered by
    the other columns. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    nodes, points = _ring(spark, shards, virtual_nodes)
    place = F.xxhash64(F.col(key))
    point = F.pmod(place, F.lit(RING_POINTS))

    counts = rows.groupBy(point.alias("point")).count().join(F.broadcast(points), "point")
    loads = nodes.join(counts.groupBy("node").agg(F.sum("count").alias("rows")), "node", "left")
    ring = F.array_sort(F.collect_list(F.struct("node", "shard", F.coalesce("rows", F.lit(0)).alias("rows"))))
    plan = (loads.groupBy().agg(ring.alias("ring"))
            .select(F.explode_outer(_placements(F.col("ring"), shards)).alias("p"))
            .groupBy(F.col("p.node").alias("node")).agg(F.collect_list("p").alias("parts")))

    others = [c for c in rows.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("__at.node").orderBy("__at.place", *[f"__row.{c}" for c in others])
    placed = (rows.select(F.struct(*others).alias("__row"), place.alias("place"), point.alias("point"))
              .join(F.broadcast(points), "point")
              .select("__row", F.struct("node", "place").alias("__at"))
              .withColumn("__nth", F.row_number().over(order) - 1)
              .join(F.broadcast(plan), F.col("__at.node") == F.col("node"))
              .withColumn("__part", F.filter("parts", lambda p: (F.col("__nth") >= p["first"])
                                             & (F.col("__nth") < p["first"] + p["rows"]))[0]))
    return placed.select("__row.*", F.col("__part.shard").alias("shard"),
                         (F.col("__part.slot") + F.col("__nth") - F.col("__part.first")).alias("slot"))
