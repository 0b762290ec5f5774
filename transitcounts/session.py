"""Session construction and table access."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold), coalesces small
# shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Lets joins on a trip and more columns use tables that are bucketed by trip.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "transitcounts", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if any.

    Reads the folder the cluster names in `spark.checkpoint.dir`.  Only a
    local session (tests, a single machine) without one gets a fresh folder
    of its own; a cluster session without one gets none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named and sc.master.startswith("local"):
        named = tempfile.mkdtemp(prefix="transitcounts-ckpt-")
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError("set spark.checkpoint.dir to a folder all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove_at_end(spark: SparkSession, path: str) -> str:
    """Have a folder that this run is about to write removed when the Spark application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(folder)  # only folders that exist can be marked
    store.deleteOnExit(folder)
    return path


def materialize(df: DataFrame, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (),
                buckets: int = 1) -> DataFrame:
    """Cut the lineage of an intermediate that many later steps share.

    Writes the rows as Parquet below the shared checkpoint folder and reads
    them back.  Later plans start from a scan of only the columns (and, with
    `partition_by`, the partitions) they need, and a lost executor costs its
    running tasks alone.  With `bucket_by`, later joins and groups on these
    columns need no shuffle among tables of equally many `buckets`.  Without a checkpoint folder the rows are persisted
    on local disk, recomputable from lineage.  The files go when the application ends.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.persist(StorageLevel.DISK_ONLY)
    path = remove_at_end(spark, scratch_dir(spark, "intermediate"))
    if not bucket_by:
        df.write.mode("append").partitionBy(*partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(df.columns)
    # Only catalog tables know their buckets.  The entry goes at once; the files and the plan that reads them stay.
    name = f"intermediate_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *bucket_by).mode("append").option("path", path).saveAsTable(name)
    stored = spark.table(name).select(df.columns)
    spark.sql(f"DROP TABLE {name}")
    return stored
