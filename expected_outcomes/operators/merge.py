"""Keeping the curated attempts table current: corrections and feed upserts.

Corrections are first reduced to one effect row per attempt (a partial
aggregation over the corrections, which are a small fraction of attempts),
then joined to the attempts by id. The join is a shuffle join: both sides
grow with the data, so neither is assumed to fit in a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.schema import ATTEMPT_COLUMNS, SHOT_CORRECTION_FIELDS


def correction_effects(corrections: DataFrame) -> DataFrame:
    """Per corrected attempt: deleted flag, last value of each corrected field
    and the last applied update, in (corrected_at, correction_id) order.

    An update sets only its non-null values. A delete removes the attempt and
    later corrections of it are ignored; actions are compared exactly, so an
    unknown action changes nothing. `max_by` skips rows whose ordering is
    null, which is how a null value leaves a field unchanged.
    """
    is_update = F.col("action") == F.lit("update")
    is_delete = F.col("action") == F.lit("delete")
    order = F.struct("corrected_at", "correction_id")
    first_delete = F.min(F.when(is_delete, order))
    per_shot = corrections.groupBy("shot_id").agg(
        first_delete.alias("_first_delete"),
        *[F.max_by(F.col(c), F.when(is_update & F.col(c).isNotNull(), order)).alias(f"_new_{c}")
          for c in SHOT_CORRECTION_FIELDS],
        F.max_by(F.col("correction_id"), F.when(is_update, order)).alias("_last_update"),
    )
    return per_shot.select(
        F.col("shot_id").alias("id"),
        F.col("_first_delete").isNotNull().alias("_deleted"),
        *[F.col(f"_new_{c}") for c in SHOT_CORRECTION_FIELDS],
        F.col("_last_update"))


def apply_corrections(attempts: DataFrame, corrections: DataFrame,
                      previous_col: str | None = "last_correction_id") -> DataFrame:
    """Attempts after all their corrections, with `last_correction_id`.

    Deleted attempts are gone; corrections for unknown ids change nothing.
    If `attempts` already carries `last_correction_id` (an earlier batch was
    applied), it is kept when this batch applies nothing newer, so applying
    corrections in batches in time order equals applying them at once.
    """
    effects = correction_effects(corrections)
    joined = attempts.join(effects, on="id", how="left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    prior = (F.col(previous_col) if previous_col and previous_col in attempts.columns
             else F.lit(None).cast("bigint"))
    cols = []
    for c in ATTEMPT_COLUMNS + [c for c in attempts.columns if c not in [*ATTEMPT_COLUMNS, "last_correction_id"]]:
        if c in SHOT_CORRECTION_FIELDS:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.coalesce(F.col("_last_update"), prior).cast("bigint").alias("last_correction_id"))
    return joined.select(*cols)


def unmatched_corrections(attempts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose shot_id matches no attempt."""
    return corrections.join(attempts.select(F.col("id").alias("shot_id")), on="shot_id", how="left_anti")


def upsert_records(attempts: DataFrame, records: DataFrame) -> DataFrame:
    """Merge feed records into attempts by id; the newer delivery wins.

    `records` carry the attempt fields and `received_at`, which counts as
    their ingestion time. A record replaces the attempt when the id is new or
    it arrived strictly later; a tie keeps the attempt. `origin` says which
    side each row came from. Both sides are shuffled once on id.
    """
    batch = attempts.select(*ATTEMPT_COLUMNS).withColumn("origin", F.lit("batch"))
    feed = (records.withColumn("ingested_at", F.col("received_at"))
            .select(*ATTEMPT_COLUMNS).withColumn("origin", F.lit("feed")))
    w = Window.partitionBy("id").orderBy(F.col("ingested_at").desc(),
                                         F.when(F.col("origin") == "batch", 0).otherwise(1))
    return (batch.unionByName(feed)
            .withColumn("_winner", F.row_number().over(w))
            .where(F.col("_winner") == 1).drop("_winner"))


def newer_records(records: DataFrame, current: DataFrame) -> DataFrame:
    """Feed records (one per id) that win against a current table holding one
    row per id: the id is new, or the record is newer than the stored row (a
    tie keeps the stored row). Feed rows are compared by their offset, since
    arrival times jitter, and rows of a batch by the time of ingestion. Returns
    complete rows of the curated table with `origin` = 'feed'.

    Only the compared columns of the current table are read, whatever else it
    holds; the same decisions as `upsert_records` when `current` has one row
    per id.
    """
    offset = F.col("feed_offset") if "feed_offset" in current.columns else F.lit(None).cast("bigint")
    stored = current.select("id", F.col("ingested_at").alias("_stored_at"), offset.alias("_stored_offset"))
    feed = records.withColumn("ingested_at", F.col("received_at"))
    return (feed.join(stored, on="id", how="left")
            .where(F.when(F.col("_stored_offset").isNotNull(), F.col("feed_offset") > F.col("_stored_offset"))
                   .otherwise(F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at"))))
            .select(*ATTEMPT_COLUMNS, F.lit("feed").alias("origin"), "feed_offset",
                    F.lit(None).cast("bigint").alias("last_correction_id")))
