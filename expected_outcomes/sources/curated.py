"""The curated attempts table: one current row per attempt, kept up to date.

Batches, the live feed and stat-crew corrections each add the rows they change
(see `versions`), so an upsert costs what it holds, whatever season it touches,
and one that dies half-way leaves the table as it was. The bulk of the table is
partitioned by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.sources.versions import change_rows, latest_version, read_rows, replace_rows

PARTITION_BY = ("season",)

#: What the table keeps beside the attempt's own columns, so that batches, the
#: feed and corrections can all be applied to it: the side a row came from, its
#: place in the feed, and the last correction applied.
TRACKING = {"origin": F.lit, "feed_offset": lambda _: F.lit(None).cast("bigint"),
            "last_correction_id": lambda _: F.lit(None).cast("bigint")}


def write_curated(df: DataFrame, path: str) -> None:
    """Write the curated table, replacing the previous one. Tracking columns
    that `df` lacks are those of rows from a batch delivery."""
    missing = {name: value("batch") for name, value in TRACKING.items() if name not in df.columns}
    replace_rows(df.withColumns(missing).where(F.col("id").isNotNull()), path, ["id"], PARTITION_BY)


def curated_exists(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None


def read_curated(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The curated table as it is now; later upserts don't change this frame."""
    df = read_rows(spark, path)
    if df is None:
        raise FileNotFoundError(f"no curated table at {path}")
    return df.select(*columns) if columns else df


def rows_of_ids(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The stored rows of the given ids. A narrow pass over ids and seasons finds
    the seasons that hold them, a handful of values; only those are read in full."""
    table = read_curated(spark, path)
    seasons = [r[0] for r in table.select("id", "season").join(ids.select("id"), on="id", how="left_semi")
               .select("season").distinct().collect()]
    held = F.col("season").isin([s for s in seasons if s is not None])
    if None in seasons:
        held = F.col("season").isNull() | held
    return table.where(held).join(ids.select("id"), on="id", how="left_semi").select(*table.columns)


def upsert_curated(spark: SparkSession, path: str, changed: DataFrame, removed_ids: DataFrame | None = None) -> None:
    """Insert or replace the rows in `changed` (complete, one per id) and remove
    `removed_ids`. Running the same upsert twice leaves the same table."""
    change_rows(spark, path, changed, removed_ids)
