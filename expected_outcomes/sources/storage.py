"""Where jobs keep what they write: the shared checkpoint folder and tables.

Jobs write intermediate tables and streaming checkpoints under the folder
named by the session setting `spark.checkpoint.dir`, which a cluster points
at shared storage. Nothing here falls back to a machine-local folder; the
caller must set it. Each run takes a fresh sub-folder, so two runs never
share or delete each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder from the session; also registered as the
    RDD checkpoint folder so `DataFrame.checkpoint()` and MLlib use it."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder on shared storage")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write the frame as parquet to a new folder in the shared folder and
    read it back, cutting its lineage: later stages reuse it, and a lost
    executor recomputes from the written files instead of from the sources.

    A parquet table is computed once, while `DataFrame.checkpoint` computes
    its input twice (once to count, once to save), and it reads back
    columnar, compressed and splittable.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.materialized_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that `materialize` returned, once the
    steps that read them have committed. Other frames are left alone."""
    for table in tables:
        path = getattr(table, "materialized_path", None)
        if path:
            jvm = table.sparkSession.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            conf = table.sparkSession.sparkContext._jsc.hadoopConfiguration()
            target.getFileSystem(conf).delete(target, True)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a table, replacing the previous one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at `path`, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
