"""Shards from a consistent-hash ring whose shards never hold more than their share."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARC_BITS = 13
VIRTUAL_NODES = 64


def _ring(df: DataFrame, shards: int, seed: int) -> list[tuple[int, int]]:
    """Arc and shard of every virtual node, clockwise. A shard's nodes stay where they are when shards are added."""
    nodes = df.sparkSession.range(shards * VIRTUAL_NODES).select(
        F.floor(F.col("id") / VIRTUAL_NODES).cast("int").alias("shard"), F.xxhash64(F.lit(seed), "id").alias("place")
    )
    return [tuple(row) for row in nodes.select(F.shiftrightunsigned("place", 64 - ARC_BITS), "shard").orderBy(F.shiftrightunsigned("place", 1), "shard").collect()]


def plan_arcs(counts: dict[int, int], ring: Sequence[tuple[int, int]], capacity: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Give each arc's rows to the next virtual node clockwise, and what its full shard cannot take to those after it.

    Returns (arc, first row, end row, shard, first slot): the run of an arc's rows that a shard takes, and
    the shard's slot for the first of them.
    """
    places, filled, runs = [place for place, _ in ring], [0] * len(capacity), []
    onward = list(range(1, len(ring))) + [0]  # skips nodes of full shards, learnt on the way
    for arc in sorted(counts):
        row, node = 0, bisect_left(places, arc) % len(ring)
        while row < counts[arc]:
            shard, passed = ring[node][1], []
            while filled[shard] >= capacity[shard]:
                passed.append(node)
                node = onward[node]
                shard = ring[node][1]
            for skipped in passed:
                onward[skipped] = node
            taken = min(counts[arc] - row, capacity[shard] - filled[shard])
            runs.append((arc, row, row + taken, shard, filled[shard]))
            filled[shard] += taken
            row += taken
    return runs


def ring_shards(df: DataFrame, key: Sequence[str], shards: int, slack: float = 0.0, seed: int = 0) -> DataFrame:
    """Add `shard` (from 0) and `slot` (from 0, without gaps in each shard) to every row.

    Keys are hashed onto a ring of 8,192 arcs, on which every shard has 64 virtual nodes. A shard takes at most
    (1 + slack) times the mean number of rows; what overflows continues clockwise. Without slack, the
    shards' row counts differ by one at most. With more slack, fewer rows move when a shard is added.

    Only the rows of each arc are counted first, so the plan has a fixed size, and one shuffle of the rows
    follows. Null keys hash like any value. Rows with equal keys fall into one arc, so the key should
    tell rows apart; columns named `shard` and `slot` are replaced.
    """
    place = F.xxhash64(F.lit(seed), *key)
    placed = df.drop("shard", "slot").withColumn("_place", place).withColumn("_arc", F.shiftrightunsigned("_place", 64 - ARC_BITS))
    counts = {row[0]: row[1] for row in placed.groupBy("_arc").count().collect()}
    total = sum(counts.values())
    if slack:
        capacity = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    runs = plan_arcs(counts, _ring(df, shards, seed), capacity)
    plan = df.sparkSession.createDataFrame(runs, "_arc long, _first long, _end long, shard int, _slot long")
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_place", *key)) - 1
    return (
        placed.withColumn("_row", rank)
        .join(F.broadcast(plan), "_arc")  # at most one row per arc and shard
        .where("_row >= _first and _row < _end")
        .withColumn("slot", F.col("_slot") + F.col("_row") - F.col("_first"))
        .drop("_arc", "_place", "_row", "_first", "_end", "_slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, `shard=<n>`, its files and rows in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
