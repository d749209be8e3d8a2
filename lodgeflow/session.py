"""Session helpers: the shared work folder, how joins are made, staging."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "lodgeflow.work.dir"
#: Rows of figures that one task gets after a shuffle.
TASK_ROWS = 250_000
#: Rows of a table to look things up in that are sent to every task whole.
LOOKUP_ROWS = 50_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def work_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write (quarantine, merged tables, stream checkpoints).

    Uses ``lodgeflow.work.dir`` when set, else the cluster's shared ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh temporary folder, because a
    machine-local folder is not visible to executors of a cluster.
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or lodgeflow.work.dir) to a folder shared by the cluster"
            )
        ckpt = tempfile.mkdtemp(prefix="lodgeflow-")
        spark.sparkContext.setCheckpointDir(ckpt)
    base = f"{ckpt.rstrip('/')}/lodgeflow"
    spark.conf.set(WORK_DIR_CONF, base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def fixed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size is fixed by the domain (such as the market list)."""
    return F.broadcast(df)


def growing(df: DataFrame) -> DataFrame:
    """One side of a join that grows with the data, so that both sides are shuffled and sorted.

    Packed files of figures look small enough to broadcast while their rows take a hundred times as much,
    which the driver would have to hold.
    """
    return df.hint("merge")


def hashed(df: DataFrame) -> DataFrame:
    """One side of a join, with far fewer rows than the other, of which each task keeps its part as a hash table.

    The other side's rows then pass by one at a time. Sorting them would take memory that grows with their number.
    """
    return df.hint("shuffle_hash")


def looked_up(df: DataFrame) -> DataFrame:
    """A table that holds each key once, to be joined to many more rows: broadcast while small, else ``hashed``.

    Rows are counted, as the size of packed files says little about what the driver would have to hold.
    """
    return F.broadcast(df) if df.count() <= LOOKUP_ROWS else hashed(df)


def dealt_by(df: DataFrame, *key: str, rows: int | None = None) -> DataFrame:
    """Rows dealt out by a key over as many tasks as there are times ``TASK_ROWS``, so a task's memory stays the same.

    What is grouped by that key, or by it and more, then needs no further shuffle. ``rows`` is their number or
    somewhat more, if known. The size of shuffled figures says little about the memory they take.
    """
    scan_small_pieces(df.sparkSession)
    return df.repartition(1 + (df.count() if rows is None else rows) // TASK_ROWS, *key)


def scan_small_pieces(spark: SparkSession) -> None:
    """From now on, a task reads 4 MB of files at a time, unless the session has a limit of its own.

    Spark's limit is 128 MB. Packed figures then become some fifty million rows, and a task that deals them out over
    more than 200 others holds them all.
    """
    if SCAN_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(SCAN_BYTES_CONF, "4m")


def send_small_batches(spark: SparkSession) -> None:
    """From now on, rows go to Python functions 4 MB at a time, unless the session has a limit of its own.

    Spark's limit is 64 MB, which an executor holds several times over for each of its tasks and then keeps.
    """
    if BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_CONF, "4m")


def stage(spark: SparkSession, df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the work folder (or ``path``) and return it read back.

    Used for intermediates that several later steps read: the written table is durable (an
    executor loss does not recompute it), cuts the lineage, and is split into many files, so
    the readers scan it in parallel.
    """
    target = path or run_dir(spark, f"stage/{label}")
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def free_shuffle_files(spark: SparkSession) -> None:
    """Delete the shuffle files of steps that are done with.

    Spark deletes them once the driver has cleared the step from its memory, which a driver with little to do
    puts off until disks are full. The step's plan goes in a first pass and what it held in a second.
    """
    gc.collect()
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)
