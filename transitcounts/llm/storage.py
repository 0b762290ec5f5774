"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from transitcounts.session import checkpoint_dir, remove_at_end


def new_folder(spark: SparkSession) -> str:
    """Path for a new folder below the session's checkpoint folder."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{folder}/tables/{uuid.uuid4().hex}"


def shared_table(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it back.

    Later steps start from the files, so an executor that is lost costs only its running tasks, and a
    table that several steps read is computed once. The files go when the application ends.
    """
    path = remove_at_end(df.sparkSession, new_folder(df.sparkSession))
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
