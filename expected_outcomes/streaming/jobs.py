"""Streaming jobs over the live feed and the stat-crew corrections.

Each job streams the given table folder's feed (or corrections) file
through a Structured Streaming query with `availableNow`, so one call
processes everything that has arrived and stops; calling again with the
same `out` continues from the checkpoint. Results are read back from the
tables the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.operators import models
from expected_outcomes.operators.prepare import drop_incomplete, valid_clock, with_derived_features, with_shot_number
from expected_outcomes.plans.curation import MERGE_SHOT_CORRECTIONS_SQL, apply_corrections_to_table
from expected_outcomes.plans.forest import forest_on_tables
from expected_outcomes.schema import FEED_FIELDS
from expected_outcomes.sources.attempts import load_current_attempts, stream_table
from expected_outcomes.sources.curated import curated_exists, read_curated, write_curated
from expected_outcomes.sources.feed import FEED_SCHEMA, PARSED_FEED_SQL
from expected_outcomes.sources.storage import materialize, run_folder
from expected_outcomes.streaming.feed_pipeline import FeedPipeline, Scorer, run_until_caught_up

CORRECTION_SCHEMA = ("correction_id bigint, shot_id bigint, corrected_at timestamp, action string, "
                     "outcome int, fouled int, shotclock double, note string")

_FIELDS = ", ".join(n for n, _ in FEED_FIELDS)


def run_feed(spark: SparkSession, tables_dir: str, out: str, curated_path: str | None = None,
             scorer: Scorer | None = None, health: bool = True) -> FeedPipeline:
    """Stream the folder's `shot_feed` table through the feed pipeline."""
    pipeline = FeedPipeline(out=out, curated_path=curated_path, scorer=scorer, health=health)
    lines = stream_table(spark, tables_dir, "shot_feed", FEED_SCHEMA)
    run_until_caught_up(pipeline, lines, f"{out}/_checkpoint")
    return pipeline


def _curated_once(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Create the curated table from current attempts on the first call; later
    calls go on with what the stream has made of it."""
    if not curated_exists(spark, path):
        write_curated(load_current_attempts(spark, tables_dir), path)


STREAM_SHOT_FEED_SQL = PARSED_FEED_SQL + f"SELECT {_FIELDS}, feed_offset, received_at FROM accepted_feed"


def stream_shot_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse and validate the feed as a stream; quarantine invalid lines,
    keep the latest valid delivery per attempt and upsert it into the curated
    attempts table (created here from current attempts)."""
    out = out or run_folder(spark, "stream_shot_feed")
    curated = f"{out}/attempts"
    _curated_once(spark, tables_dir, curated)
    return run_feed(spark, tables_dir, out, curated_path=curated).accepted(spark)


QUARANTINE_FEED_LINES_SQL = PARSED_FEED_SQL + """
SELECT feed_offset, received_at, source, payload, reason FROM parsed_feed WHERE reason IS NOT NULL"""


def quarantine_feed_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Feed lines that fail validation, with the first failing check, as
    kept in the stream's quarantine table."""
    out = out or run_folder(spark, "quarantine_feed_lines")
    return run_feed(spark, tables_dir, out, health=False).quarantine(spark)


STREAM_FEED_HEALTH_HOURLY_SQL = PARSED_FEED_SQL + """
SELECT source, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
       count(DISTINCT id) FILTER (WHERE reason IS NULL) AS attempts
FROM parsed_feed GROUP BY ALL"""


def stream_feed_health_hourly(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per source and hour of arrival: lines, invalid lines, distinct attempts."""
    out = out or run_folder(spark, "stream_feed_health_hourly")
    return run_feed(spark, tables_dir, out).hourly_health(spark)


#: What decides an attempt's number within its player's game.
_NUMBERED_BY = ["id", "player_name", "gameid", "game_date", "period", "endgameclock", "shotclock"]


def forest_scorer(model, attempts: DataFrame | None = None) -> Scorer:
    """Score feed records with a fitted forest: derive the features, drop incomplete
    records, and add `pred`.

    Shots are numbered within each player's game among the given records and the
    stored `attempts` of their games, of which a record replaces the one with its id.
    """
    def score(records: DataFrame) -> DataFrame:
        rows = records.withColumn("_fed", F.lit(True))
        if attempts is not None:
            others = (attempts.select(*_NUMBERED_BY).join(records.select("gameid").distinct(), "gameid", "left_semi")
                      .join(records.select("id"), "id", "left_anti"))
            rows = rows.unionByName(others, allowMissingColumns=True)
        numbered = with_shot_number(valid_clock(rows)).where("_fed").drop("_fed")
        return models.forest_probability(model, drop_incomplete(with_derived_features(numbered)))
    return score


def stream_score_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Score arriving feed attempts with the forest fitted on the attempts
    table: the make probability of every accepted, complete feed record."""
    out = out or run_folder(spark, "stream_score_feed")
    fit = forest_on_tables(spark, tables_dir, report=())
    stored = materialize(load_current_attempts(spark, tables_dir).select(*_NUMBERED_BY), "numbered-attempts")
    pipeline = run_feed(spark, tables_dir, out, scorer=forest_scorer(fit.model, stored), health=False)
    return pipeline.scores(spark).select("id", "gameid", "player_name", "feed_offset", "received_at", "pred")


STREAM_APPLY_CORRECTIONS_SQL = (f"SELECT id, outcome, fouled, shotclock, last_correction_id "
                                f"FROM ({MERGE_SHOT_CORRECTIONS_SQL})")


def stream_apply_corrections(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply corrections as they arrive, upserting each micro-batch into the
    curated attempts table; the checkpoint keeps a restart from re-reading
    committed batches, and a replayed batch changes nothing."""
    out = out or run_folder(spark, "stream_apply_corrections")
    curated = f"{out}/attempts"
    _curated_once(spark, tables_dir, curated)
    corrections = stream_table(spark, tables_dir, "shot_corrections", CORRECTION_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_corrections_to_table(spark, curated, batch)

    query = (corrections.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_curated(spark, curated).select("id", "outcome", "fouled", "shotclock", "last_correction_id")

