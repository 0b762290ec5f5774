"""The quarantine of rejected uploads, and what can be learnt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rejected(validated: DataFrame, path: str) -> DataFrame:
    """Write every rejected upload with its reason to the table at `path`; returns the table.

    `validated` comes from `validate_reports`.  The table is replaced as a whole.
    """
    rejected = validated.where(~F.col("valid")).select("upload_guid", "received_at", "reason", "body")
    rejected.write.mode("overwrite").parquet(path)
    return validated.sparkSession.read.schema(rejected.schema).parquet(path)


def unrecovered_uploads(quarantine: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upload ids that were only ever rejected: number of attempts and the last text received.

    Exact repeats count as one attempt.  Of several texts received last at
    the same time, the greatest is shown.
    """
    lost = quarantine.join(accepted.select("upload_guid").distinct(), "upload_guid", "left_anti")
    g = lost.groupBy("upload_guid", "received_at", F.sha2("body", 256).alias("_hash")).agg(
        F.max(F.struct("received_at", "body", "reason")).alias("_row"))
    last = g.groupBy("upload_guid").agg(F.count(F.lit(1)).alias("attempts"), F.max("_row").alias("_row"))
    return last.select("upload_guid", "attempts", "_row.received_at", "_row.reason", "_row.body")
