"""Reading attempt deliveries and keeping the current version of each attempt.

A tracking vendor delivers attempts more than once: byte-for-byte copies, and
later versions of an attempt with `outcome`, `fouled` or `shotclock` changed.
The version with the latest `ingested_at` holds. Every model and report job
starts from these current attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from expected_outcomes.functions.columns import nan_to_null
from expected_outcomes.schema import ATTEMPT_FIELDS, MODEL_SOURCE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of parquet tables, `<dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | str) -> DataFrame:
    """The same table as a stream of its files, be it one file or a folder of parts.

    Spark streams folders only, so a single file is picked out of its parent."""
    path = table_path(tables_dir, name)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files.getFileStatus(target).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_source(spark: SparkSession, path: str | None, fmt: str = "parquet", **options) -> DataFrame:
    """Any Spark source: a path with a format (parquet, csv, json, orc), a
    catalog table when `fmt` is "table", or a database table through
    `fmt="jdbc"` with the connection in `options` (url, dbtable, ...).
    Pass the result through `conform` to get the attempt schema."""
    if fmt == "table":
        return spark.read.table(path)
    reader = spark.read.format(fmt).options(**options)
    if fmt == "jdbc":
        return reader.load()
    if fmt in ("csv", "json"):
        reader = reader.schema(T.StructType(
            [T.StructField(n, t, True) for n, t in ATTEMPT_FIELDS]))
    return reader.load(path)


def conform(df: DataFrame, fields=ATTEMPT_FIELDS) -> DataFrame:
    """Cast each listed column to its type, in order; NaN becomes null.

    Names match ignoring case. Columns missing from the source are added as
    nulls, so a narrower export still loads, but a source without the key `id`
    is refused. Unlisted columns are dropped.
    """
    present = {c.lower() for c in df.columns}
    if "id" not in present:
        raise ValueError(f"the source has no column id, only {', '.join(df.columns)}")
    cols = []
    for name, dtype in fields:
        c = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def current_attempts(raw: DataFrame, key: str = "id", version: str = "ingested_at") -> DataFrame:
    """One row per attempt: the delivery with the latest `ingested_at`.

    Rows equal in (id, ingested_at) are copies, so which copy survives does
    not matter. The filter on row_number() = 1 lets Spark plan a partial
    group limit before the shuffle on `id`, so copies and old versions are
    dropped map-side before they are exchanged.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (conform(raw)
            .withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def load_current_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_attempts(read_table(spark, tables_dir, "shot_attempts"))


def project_model_columns(current: DataFrame) -> DataFrame:
    """The 21 source columns the model jobs use."""
    return current.select(*MODEL_SOURCE_COLUMNS)


def ingestion_counts(raw: DataFrame, key: str = "id", version: str = "ingested_at") -> DataFrame:
    """Rows read, exact copies dropped and older versions dropped, in one row.

    Two chained partial aggregations over the key columns: only distinct
    (id, version) pairs, then distinct ids, cross the network.
    """
    per_version = raw.groupBy(key, version).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_version.groupBy(key).agg(F.count(F.lit(1)).alias("versions"),
                                           F.sum("copies").alias("rows"))
    totals = per_key.agg(F.sum("rows").alias("rows_read"),
                         F.sum("versions").alias("distinct_versions"),
                         F.count(F.lit(1)).alias("distinct_ids"))
    return totals.select(
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.col("rows_read") - F.col("distinct_versions"), F.lit(0)).cast("bigint").alias("copies_dropped"),
        F.coalesce(F.col("distinct_versions") - F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("older_versions_dropped"),
        F.col("distinct_ids").alias("rows_written"))
