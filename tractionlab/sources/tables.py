"""Reading and writing tables, and the shared folder for stored results.

Tables are Parquet. ``read_table`` declares nothing: Parquet carries its own
schema, and Spark prunes columns and pushes filters into the scan. Results
that must outlive a job (cleaned tables, stored reports, stream state) go
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder,
    which is then also set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before storing results")
    root = tempfile.mkdtemp(prefix="tractionlab-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), purpose, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what that path held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from there.

    Reading back cuts the lineage: later actions scan the written files
    instead of recomputing the plan.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Used for intermediate tables that several branches of a plan read (the
    user-period rollup feeds the period axis, the per-user windows and the
    cohort cells). Without it Catalyst plans each branch from the raw scan
    again; with it the raw events are read once and later stages read the
    much smaller written table, which also survives the loss of executors.
    """
    spark = df.sparkSession
    return stored(spark, df, fresh_folder(spark, purpose))
