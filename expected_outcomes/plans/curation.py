"""Curation jobs: from raw deliveries to a checked, current attempts table.

Each job takes the folder of source tables and returns a DataFrame. Jobs
that the pipeline persists (the curated table, reports, quarantine) write
under `out`, by default a fresh run folder in the shared checkpoint folder,
and return what they wrote, read back.

The `*_SQL` constants state the same results in plain SQL over the source
tables (DuckDB dialect); tests run both and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.operators import merge, quality
from expected_outcomes.operators.prepare import valid_clock
from expected_outcomes.schema import ATTEMPT_COLUMNS
from expected_outcomes.sources import attempts as src
from expected_outcomes.sources.curated import read_curated, rows_of_ids, upsert_curated, write_curated
from expected_outcomes.sources.feed import PARSED_FEED_SQL, accepted_feed_records
from expected_outcomes.sources.storage import run_folder, write_table

log = logging.getLogger(__name__)

_DOUBLES = ["qsp", "qsq", "distance", "locationx", "locationy", "shotclock", "endgameclock",
            "closestdefdist", "shooterspeed", "shootervelangle"]


def _nan_null(c: str) -> str:
    # NaN becomes null; isfinite/isinf, not isnan, which misreports after
    # filter pushdown in some DuckDB builds.
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}" if c in _DOUBLES else c


CURRENT_ATTEMPTS_SQL = (
    "SELECT " + ", ".join(_nan_null(c) for c in ATTEMPT_COLUMNS) + "\n"
    "FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS version_rank\n"
    "      FROM shot_attempts)\n"
    "WHERE version_rank = 1")

VALID_ATTEMPTS_SQL = (f"SELECT * FROM ({CURRENT_ATTEMPTS_SQL})\n"
                      "WHERE shotclock IS NOT NULL AND shotclock <= 24")


def _with_current(body: str) -> str:
    return f"WITH current_attempts AS ({CURRENT_ATTEMPTS_SQL})\n{body}"


# --------------------------------------------------------------- ingestion

INGEST_SHOT_ATTEMPTS_SQL = CURRENT_ATTEMPTS_SQL


def ingest_shot_attempts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep the current version of each attempt as the curated table.

    Writes the curated table (replacing a previous one) and a one-row table
    of rows read, copies dropped and older versions dropped beside it.
    """
    out = out or run_folder(spark, "ingest_shot_attempts")
    raw = src.read_table(spark, tables_dir, "shot_attempts")
    write_curated(src.current_attempts(raw), f"{out}/attempts")
    write_table(src.ingestion_counts(raw), f"{out}/ingest_counts")
    log.info("ingest counts: %s", spark.read.parquet(f"{out}/ingest_counts").first())
    return read_curated(spark, f"{out}/attempts", ATTEMPT_COLUMNS)


PROJECT_SHOT_COLUMNS_SQL = _with_current(
    "SELECT id, player_name, qsp, qsq, three, fouled, period, season, outcome, distance, shottype,\n"
    "       contested, locationx, locationy, shotclock, endgameclock, closestdefdist,\n"
    "       closestdefapproach, dribblesbefore, shooterspeed, shootervelangle\n"
    "FROM current_attempts")


def project_shot_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 source columns the model jobs use, from current attempts."""
    return src.project_model_columns(src.load_current_attempts(spark, tables_dir))


VALID_ROW_COUNT_SQL = _with_current(
    "SELECT count(*) AS rows FROM current_attempts\n"
    "WHERE shotclock IS NOT NULL AND shotclock <= 24")


def valid_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current attempts that pass the shot-clock filter."""
    current = src.load_current_attempts(spark, tables_dir)
    return valid_clock(current).agg(F.count(F.lit(1)).alias("rows"))


# -------------------------------------------------------------- validation

VALIDATE_SHOT_ATTEMPTS_SQL = _with_current("""
, deliveries AS (
  SELECT count(*) AS raw_rows,
         (SELECT count(*) FROM (SELECT DISTINCT id, ingested_at FROM shot_attempts)) AS pairs,
         count(DISTINCT id) AS ids
  FROM shot_attempts)
, checked AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE shotclock IS NULL) AS null_shotclock,
         count(*) FILTER (WHERE shotclock > 24) AS shotclock_over_24,
         count(*) FILTER (WHERE shotclock < 0) AS negative_shotclock,
         count(*) FILTER (WHERE player_name IS NULL) AS null_player_name,
         count(*) FILTER (WHERE outcome IS NULL) AS null_outcome,
         count(*) FILTER (WHERE outcome IS NULL OR contested IS NULL OR closestdefdist IS NULL
                                OR dribblesbefore IS NULL OR shooterspeed IS NULL) AS null_feature,
         count(*) FILTER (WHERE gameid NOT IN (SELECT gameid FROM games)) AS unknown_game
  FROM current_attempts)
SELECT rule, rows, CAST(rows AS DOUBLE) / n AS share
FROM (
  SELECT 'exact_copy' AS rule, raw_rows - pairs AS rows FROM deliveries
  UNION ALL SELECT 'older_version', pairs - ids FROM deliveries
  UNION ALL SELECT 'null_shotclock', null_shotclock FROM checked
  UNION ALL SELECT 'shotclock_over_24', shotclock_over_24 FROM checked
  UNION ALL SELECT 'negative_shotclock', negative_shotclock FROM checked
  UNION ALL SELECT 'null_player_name', null_player_name FROM checked
  UNION ALL SELECT 'null_outcome', null_outcome FROM checked
  UNION ALL SELECT 'null_feature', null_feature FROM checked
  UNION ALL SELECT 'unknown_game', unknown_game FROM checked
) rules, checked""")


def validate_shot_attempts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Count current attempts breaking each data rule; written next to the
    curated table so bad input is seen before modelling."""
    out = out or run_folder(spark, "validate_shot_attempts")
    raw = src.read_table(spark, tables_dir, "shot_attempts")
    report = quality.validation_report(raw, src.current_attempts(raw),
                                       src.read_table(spark, tables_dir, "games"))
    write_table(report.coalesce(1), f"{out}/validation_report")
    return spark.read.parquet(f"{out}/validation_report")


GAME_CONSISTENCY_CHECK_SQL = _with_current("""
, schedule AS (SELECT DISTINCT gameid, season, game_date, status FROM games)
SELECT id, gameid, 'unknown_game' AS problem FROM current_attempts
WHERE gameid NOT IN (SELECT gameid FROM schedule)
UNION ALL
SELECT a.id, a.gameid, 'postponed_game' FROM current_attempts a JOIN schedule s USING (gameid)
WHERE s.status = 'postponed'
UNION ALL
SELECT a.id, a.gameid, 'date_mismatch' FROM current_attempts a JOIN schedule s USING (gameid)
WHERE a.game_date IS DISTINCT FROM s.game_date
UNION ALL
SELECT a.id, a.gameid, 'season_mismatch' FROM current_attempts a JOIN schedule s USING (gameid)
WHERE a.season IS DISTINCT FROM s.season""")


def game_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current attempts whose game is unknown, postponed, or disagrees with
    the schedule on date or season; one row per problem."""
    return quality.game_consistency(src.load_current_attempts(spark, tables_dir),
                                    src.read_table(spark, tables_dir, "games"))


LATE_ARRIVALS_REPORT_SQL = _with_current("""
SELECT season, count(*) AS attempts,
       count(*) FILTER (WHERE epoch(ingested_at) >= epoch(CAST(game_date AS TIMESTAMP)) + 2 * 86400) AS late,
       CAST(count(*) FILTER (WHERE epoch(ingested_at) >= epoch(CAST(game_date AS TIMESTAMP)) + 2 * 86400) AS DOUBLE)
         / count(*) AS late_share,
       CAST(max(floor(epoch(ingested_at) / 86400) - (epoch(CAST(game_date AS TIMESTAMP)) / 86400)) AS INTEGER)
         AS max_lag_days
FROM current_attempts GROUP BY season""")


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, how many current attempts arrived two days or more late."""
    return quality.late_arrivals(src.load_current_attempts(spark, tables_dir))


# ------------------------------------------------------------------ roster

RESOLVE_PLAYER_IDS_SQL = _with_current("""
, roster AS (SELECT player_name, count(DISTINCT player_id) AS holders, min(player_id) AS player_id
             FROM players GROUP BY player_name)
SELECT a.id, a.player_name,
       CASE WHEN a.player_name IS NOT NULL AND r.holders = 1 THEN r.player_id END AS player_id,
       CASE WHEN a.player_name IS NULL THEN 'null_name' WHEN r.holders IS NULL THEN 'none'
            WHEN r.holders >= 2 THEN 'ambiguous' ELSE 'exact' END AS match
FROM current_attempts a LEFT JOIN roster r ON a.player_name = r.player_name""")


def resolve_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster id of each current attempt's shooter, with a match flag."""
    return quality.resolve_player_ids(src.load_current_attempts(spark, tables_dir),
                                      src.read_table(spark, tables_dir, "players"))


SHARED_PLAYER_NAMES_SQL = _with_current("""
, shared AS (SELECT player_name, list_sort(list(DISTINCT player_id)) AS player_ids FROM players
             GROUP BY player_name HAVING count(DISTINCT player_id) >= 2)
SELECT s.player_name, s.player_ids,
       (SELECT count(*) FROM current_attempts a WHERE a.player_name = s.player_name) AS attempts
FROM shared s""")


def shared_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster names held by several players, with attempts under each."""
    return quality.shared_player_names(src.read_table(spark, tables_dir, "players"),
                                       src.load_current_attempts(spark, tables_dir))


UNKNOWN_PLAYER_NAMES_SQL = _with_current(r"""
, names AS (SELECT player_name, count(*) AS attempts FROM current_attempts
            WHERE player_name IS NOT NULL GROUP BY player_name)
SELECT n.player_name, n.attempts,
       EXISTS (SELECT 1 FROM players p
               WHERE lower(regexp_replace(p.player_name, '^\s+|\s+$', '', 'g'))
                   = lower(regexp_replace(n.player_name, '^\s+|\s+$', '', 'g'))) AS near_match
FROM names n WHERE n.player_name NOT IN (SELECT player_name FROM players)""")


def unknown_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shooter names that match no roster name, with a near-match hint."""
    return quality.unknown_player_names(src.load_current_attempts(spark, tables_dir),
                                        src.read_table(spark, tables_dir, "players"))


# ------------------------------------------------------------- corrections

MERGE_SHOT_CORRECTIONS_SQL = _with_current("""
, matched AS (SELECT * FROM shot_corrections WHERE shot_id IN (SELECT id FROM current_attempts))
, deleted AS (SELECT DISTINCT shot_id FROM matched WHERE action = 'delete')
, effects AS (
  SELECT shot_id,
         first(outcome ORDER BY corrected_at DESC, correction_id DESC) FILTER (WHERE outcome IS NOT NULL) AS new_outcome,
         first(fouled ORDER BY corrected_at DESC, correction_id DESC) FILTER (WHERE fouled IS NOT NULL) AS new_fouled,
         first(shotclock ORDER BY corrected_at DESC, correction_id DESC) FILTER (WHERE shotclock IS NOT NULL) AS new_shotclock,
         first(correction_id ORDER BY corrected_at DESC, correction_id DESC) AS last_correction_id
  FROM matched WHERE action = 'update' GROUP BY shot_id)
SELECT a.id, a.player_name, a.qsp, a.qsq, a.three, coalesce(e.new_fouled, a.fouled) AS fouled, a.period,
       a.season, coalesce(e.new_outcome, a.outcome) AS outcome, a.distance, a.shottype, a.contested,
       a.locationx, a.locationy, coalesce(e.new_shotclock, a.shotclock) AS shotclock, a.endgameclock,
       a.closestdefdist, a.closestdefapproach, a.dribblesbefore, a.shooterspeed, a.shootervelangle,
       a.gameid, a.game_date, a.ingested_at, e.last_correction_id
FROM current_attempts a LEFT JOIN effects e ON a.id = e.shot_id
WHERE a.id NOT IN (SELECT shot_id FROM deleted)""")


def apply_corrections_to_table(spark: SparkSession, path: str, corrections: DataFrame) -> None:
    """Upsert one batch of corrections into the curated table at `path`.

    Only attempts named by the batch are rewritten: corrected rows replace
    their old version and deleted attempts are removed. Applying the same
    batch again leaves the table unchanged.
    """
    ids = corrections.select(F.col("shot_id").alias("id")).distinct()
    targets = rows_of_ids(spark, path, ids)
    corrected = merge.apply_corrections(targets, corrections)
    removed = targets.select("id").join(corrected.select("id"), on="id", how="left_anti")
    upsert_curated(spark, path, corrected, removed)


def merge_shot_corrections(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply stat-crew corrections to the curated table as an upsert.

    Writes the curated table with a `last_correction_id` column, upserts the
    corrections in place, and writes the corrections that match no attempt
    to `unmatched_corrections` beside it.
    """
    out = out or run_folder(spark, "merge_shot_corrections")
    path = f"{out}/attempts"
    current = src.load_current_attempts(spark, tables_dir)
    write_curated(current, path)
    corrections = src.read_table(spark, tables_dir, "shot_corrections")
    write_table(merge.unmatched_corrections(read_curated(spark, path), corrections), f"{out}/unmatched_corrections")
    apply_corrections_to_table(spark, path, corrections)
    return read_curated(spark, path, ATTEMPT_COLUMNS + ["last_correction_id"])


# -------------------------------------------------------------------- feed

_FEED_FIELDS = ", ".join(c for c in ATTEMPT_COLUMNS if c != "ingested_at")

UPSERT_FEED_INTO_ATTEMPTS_SQL = PARSED_FEED_SQL + f"""
, current_attempts AS ({CURRENT_ATTEMPTS_SQL})
, feed_rows AS (SELECT {_FEED_FIELDS}, received_at AS ingested_at, 'feed' AS origin FROM accepted_feed)
, both_sides AS (SELECT *, 'batch' AS origin FROM current_attempts UNION ALL SELECT * FROM feed_rows)
SELECT {', '.join(ATTEMPT_COLUMNS)}, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC,
                                             CASE WHEN origin = 'batch' THEN 0 ELSE 1 END) AS winner
  FROM both_sides)
WHERE winner = 1"""



def upsert_feed_into_attempts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the accepted live-feed records into the curated table by id;
    the newer delivery wins and `origin` tells which side a row came from."""
    out = out or run_folder(spark, "upsert_feed_into_attempts")
    path = f"{out}/attempts"
    write_curated(src.load_current_attempts(spark, tables_dir), path)
    records = accepted_feed_records(src.read_table(spark, tables_dir, "shot_feed"))
    upsert_feed_records(spark, path, records)
    return read_curated(spark, path, ATTEMPT_COLUMNS + ["origin"])


def upsert_feed_records(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Upsert feed records (one per id) into the curated table at `path`.

    Each record is compared with the stored ingestion time of its id (two
    columns of the table are read); records where the feed wins replace the
    stored rows. Replaying the same records changes nothing: a stored feed
    row ties with itself, and a tie keeps the stored row.
    """
    winners = merge.newer_records(records, read_curated(spark, path))
    upsert_curated(spark, path, winners)
