"""Corrected stop counts: within a trip, so that they add up, and after the fact, so that receivers can replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitcounts.sources.reports import K


def balance_counts(stop_counts: DataFrame) -> DataFrame:
    """Counts changed as little as possible so that nobody alights who is not on board and the vehicle ends empty.

    At every stop passengers first alight, then board. Where more alight than are on board, the surplus alightings are taken
    away. Nobody boards at the last stop, and all who are still on board alight there. `change` is the trip's sum of
    differences to the given counts. No smaller one is possible: each surplus alighting leaves one passenger more to
    set down, so it costs two changes at best. Negative counts are read as 0.
    """
    trip = Window.partitionBy(*K)
    so_far = trip.orderBy("sequence").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = stop_counts.select(*K, "sequence", "stop_id", *(F.greatest(c, F.lit(0)).cast("bigint").alias(c) for c in ("count_in", "count_out")))
    # Alightings up to and at the stop, less boardings before it: above 0, so many were never on board.
    missing = F.sum(F.col("count_out") - F.col("count_in")).over(so_far) + F.col("count_in")
    rows = rows.withColumn("_missing", missing).withColumn("_surplus", F.greatest(F.max("_missing").over(so_far), F.lit(0)))
    before = F.lag("_surplus", 1, 0).over(trip.orderBy("sequence"))
    last = F.col("sequence") == F.max("sequence").over(trip)
    rows = rows.select("*", last.alias("_last"), (F.col("count_out") - F.col("_surplus") + before).alias("_out"))
    # On arrival at the last stop, `_surplus - _missing` passengers stay on board after the alightings kept there.
    balanced = rows.select(
        "*", F.when(F.col("_last"), 0).otherwise(F.col("count_in")).cast("bigint").alias("_new_in"),
        F.when(F.col("_last"), F.col("_out") + F.col("_surplus") - F.col("_missing")).otherwise(F.col("_out")).alias("_new_out"))
    change = F.abs(F.col("_new_in") - F.col("count_in")) + F.abs(F.col("_new_out") - F.col("count_out"))
    return balanced.select(*K, "sequence", "stop_id", F.col("_new_in").alias("count_in"), F.col("_new_out").alias("count_out"),
                           F.sum(change).over(trip).alias("change"))


def count_corrections(sent: DataFrame, right: DataFrame) -> DataFrame:
    """All stops of the trips whose last sent counts differ from the right ones.

    `sent` holds stop counts by `batch_time`, of which each trip's latest counts. A side's counts are null where it lacks the stop;
    a trip with no right counts at all is to be withdrawn.
    """
    trip = Window.partitionBy(*K)
    last = sent.withColumn("_last", F.max("batch_time").over(trip)).where(F.col("batch_time") == F.col("_last"))
    s = last.select(*K, "sequence", "batch_time", F.struct("stop_id", "count_in", "count_out").alias("_sent"))
    r = right.select(*K, "sequence", F.struct("stop_id", "count_in", "count_out").alias("_right"))
    both = s.join(r, [*K, "sequence"], "full").select(
        "*", F.max(~F.col("_sent").eqNullSafe(F.col("_right"))).over(trip).alias("_outdated"),
        F.max("batch_time").over(trip).alias("_batch_time"))
    return both.where("_outdated").select(
        *K, "sequence", F.coalesce("_right.stop_id", "_sent.stop_id").alias("stop_id"), F.col("_batch_time").alias("batch_time"),
        F.col("_sent.count_in").alias("sent_in"), F.col("_sent.count_out").alias("sent_out"),
        F.col("_right.count_in").alias("right_in"), F.col("_right.count_out").alias("right_out"))
