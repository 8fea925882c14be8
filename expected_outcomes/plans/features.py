"""Feature jobs: the model-ready attempt table and its individual steps.

`prepared_attempts` is the lazy plan every model and report job starts
from; `prepare_shot_features` also writes it as a table with the count of
rows each filter dropped. The step jobs expose one derived column each, for
checks and for users who need only that column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import elapsed_game_clock as clock
from expected_outcomes.functions.columns import interaction, list_item
from expected_outcomes.functions.columns import shot_value as shot_value_col
from expected_outcomes.operators import prepare, sampling
from expected_outcomes.plans.curation import VALID_ATTEMPTS_SQL
from expected_outcomes.schema import FEATURES, LABEL, PREPARED_COLUMNS, SCORING_COLUMNS
from expected_outcomes.sources import attempts as src
from expected_outcomes.sources.storage import materialize, run_folder, write_table

log = logging.getLogger(__name__)

_APPROACH_ITEM = ("TRY_CAST(string_split(replace(trim(closestdefapproach, '[]'), ' ', ''), ',')[4]"
                  " AS DOUBLE)")
APPROACH_VALUE_EXPR_SQL = f"CASE WHEN isfinite({_APPROACH_ITEM}) THEN {_APPROACH_ITEM} END"

NUMBERED_VALID_ATTEMPTS_SQL = f"""
SELECT *,
       CAST(720 * period - endgameclock AS DOUBLE) AS totalgameclock,
       CAST(row_number() OVER (PARTITION BY player_name, gameid
                               ORDER BY game_date, period, endgameclock DESC, id) AS INTEGER) AS shotnumber,
       distance * closestdefdist AS distance_x_closestdefdist,
       {APPROACH_VALUE_EXPR_SQL} AS approach_value
FROM ({VALID_ATTEMPTS_SQL})"""

PREPARED_ATTEMPTS_SQL = (
    f"SELECT {', '.join(PREPARED_COLUMNS)}\nFROM ({NUMBERED_VALID_ATTEMPTS_SQL})\nWHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in [LABEL] + FEATURES))

NON_FOUL_PREPARED_SQL = f"SELECT * FROM ({PREPARED_ATTEMPTS_SQL}) WHERE fouled = 0 OR outcome = 1"


def _valid(body: str) -> str:
    return f"WITH valid AS ({VALID_ATTEMPTS_SQL})\n{body}"


def _numbered(body: str) -> str:
    return f"WITH numbered AS ({NUMBERED_VALID_ATTEMPTS_SQL})\n{body}"


def _prepared(body: str) -> str:
    return f"WITH prepared AS ({PREPARED_ATTEMPTS_SQL})\n{body}"


def valid_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.valid_clock(src.load_current_attempts(spark, tables_dir))


def numbered_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.numbered_valid_attempts(src.load_current_attempts(spark, tables_dir))


def prepared_attempts(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lazy model-ready attempts from the source tables, with any `extra`
    columns of the numbered rows."""
    return prepare.prepare_features(src.load_current_attempts(spark, tables_dir), extra)


def needed(prepared: DataFrame, report: tuple[str, ...] = ()) -> DataFrame:
    """Only the columns that fitting and scoring a model use, and those of `report`.

    Taken before rows are stored, this keeps the others, the long defender-approach
    text among them, from being read, shuffled, parsed and written."""
    return prepared.select(*SCORING_COLUMNS, *(c for c in report if c not in SCORING_COLUMNS))


def prepared_from(attempts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready rows from any stored table of attempts: one that
    `prepare_shot_features` wrote is taken as it is, raw deliveries and the
    curated table are prepared first."""
    wanted = [*PREPARED_COLUMNS, *extra]
    if set(wanted) <= set(attempts.columns):
        return attempts.select(*wanted)
    return prepare.prepare_features(src.current_attempts(attempts), extra)


def non_foul_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.non_foul(prepared_attempts(spark, tables_dir))


# ------------------------------------------------------------- whole table

PREPARE_SHOT_FEATURES_SQL = PREPARED_ATTEMPTS_SQL


def prepare_shot_features(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the model-ready attempt table and the rows each filter dropped.

    The table is partitioned by season for the model jobs; the counts table
    (current, bad_clock, incomplete, prepared) is written beside it.
    """
    out = out or run_folder(spark, "prepare_shot_features")
    current = src.load_current_attempts(spark, tables_dir)
    rows = prepare.prepare_features(current)
    write_table(rows, f"{out}/prepared", ("season",))
    prepared = spark.read.schema(rows.schema).parquet(f"{out}/prepared").select(*PREPARED_COLUMNS)
    write_table(prepare.preparation_counts(current, prepared), f"{out}/preparation_counts")
    log.info("preparation counts: %s", spark.read.parquet(f"{out}/preparation_counts").first())
    return prepared


# ------------------------------------------------------------------- steps

FILTER_VALID_CLOCK_SQL = _valid("SELECT id, shotclock FROM valid")


def filter_valid_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current attempts with a known shot clock of at most 24 seconds."""
    return valid_attempts(spark, tables_dir).select("id", "shotclock")


FILTER_NON_FOUL_SQL = _valid("SELECT id, fouled, outcome FROM valid WHERE fouled = 0 OR outcome = 1")


def filter_non_foul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid attempts without fouled misses; fouled makes stay."""
    return prepare.non_foul(valid_attempts(spark, tables_dir)).select("id", "fouled", "outcome")


SHOT_NUMBER_SQL = _numbered("SELECT id, player_name, gameid, shotnumber FROM numbered")


def shot_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid attempt's number within its player's game."""
    return (prepare.with_shot_number(valid_attempts(spark, tables_dir))
            .select("id", "player_name", "gameid", "shotnumber"))


ELAPSED_GAME_CLOCK_SQL = _numbered("SELECT id, totalgameclock FROM numbered")


def elapsed_game_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds elapsed in the game at each valid attempt."""
    return valid_attempts(spark, tables_dir).select("id", clock().alias("totalgameclock"))


INTERACTION_FEATURE_SQL = _numbered("SELECT id, distance_x_closestdefdist FROM numbered")


def interaction_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot distance times nearest-defender distance for each valid attempt."""
    return valid_attempts(spark, tables_dir).select(
        "id", interaction("distance", "closestdefdist").alias("distance_x_closestdefdist"))


APPROACH_VALUE_SQL = _numbered("SELECT id, approach_value FROM numbered")


def approach_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourth item of each valid attempt's defender-approach list."""
    return valid_attempts(spark, tables_dir).select(
        "id", list_item("closestdefapproach", 3).alias("approach_value"))


FIRST_ROW_APPROACH_SQL = _numbered(
    "SELECT id, (SELECT approach_value FROM numbered ORDER BY id LIMIT 1) AS approach_first FROM numbered")


def first_row_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid attempt takes the approach value of the first valid attempt.

    This keeps, for comparison, the first-row way of filling the column: the
    list of the first attempt (lowest id) parsed once and written over every
    row. The first value is one scalar
    aggregate (min_by over id), fetched once and attached as a literal.
    """
    valid = valid_attempts(spark, tables_dir)
    first = valid.agg(F.min_by(list_item("closestdefapproach", 3), F.col("id")).alias("v")).first()
    value = first["v"] if first is not None else None
    return valid.select("id", F.lit(value).cast("double").alias("approach_first"))


DROP_INCOMPLETE_ROWS_SQL = _numbered(
    "SELECT id, " + " AND ".join(f"{c} IS NOT NULL" for c in [LABEL] + FEATURES) + " AS kept, "
    + "CAST(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in [LABEL] + FEATURES) + " AS INTEGER) AS missing"
    + " FROM numbered")


def drop_incomplete_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """For each valid attempt: kept, and how many of the label and 14
    features are null. Rows with kept = false are the ones dropped; how many
    they are is written to `dropped_rows` beside the marks."""
    out = out or run_folder(spark, "drop_incomplete_rows")
    write_table(prepare.mark_incomplete(numbered_attempts(spark, tables_dir)).select("id", "kept", "missing"),
                f"{out}/marks")
    marks = spark.read.parquet(f"{out}/marks")
    write_table(marks.agg(F.count_if(~F.col("kept")).alias("dropped_rows")), f"{out}/dropped_rows")
    return marks


FEATURE_MATRIX_SQL = _prepared(
    "SELECT id, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "] AS features, "
    "CAST(outcome AS DOUBLE) AS label FROM prepared WHERE fouled = 0 OR outcome = 1")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered 14-feature array and the label of each training row."""
    rows = non_foul_prepared(spark, tables_dir)
    return rows.select("id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
                       F.col(LABEL).cast("double").alias("label"))


SHOT_VALUE_SQL = _prepared("SELECT id, CAST(three + 2 AS INTEGER) AS value FROM prepared")


def shot_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points at stake on each prepared attempt."""
    return prepared_attempts(spark, tables_dir).select("id", shot_value_col("three").alias("value"))


def _hash_sql(seed: int) -> str:
    return f"CAST('0x' || substr(md5(CAST(id AS VARCHAR) || ':{seed}'), 1, 8) AS BIGINT)"


TRAIN_TEST_SPLIT_SQL = f"""
WITH rows AS ({NON_FOUL_PREPARED_SQL}),
ranked AS (SELECT id, row_number() OVER (ORDER BY {_hash_sql(sampling.SPLIT_SEED)}, id) AS position,
                  count(*) OVER () AS n FROM rows)
SELECT id, CASE WHEN position <= ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM ranked"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, repeatable 20% hold-out of the training rows."""
    return sampling.train_test_split(materialize(non_foul_prepared(spark, tables_dir).select("id"))).select("id", "split")


STRATIFIED_FOLDS_SQL = f"""
WITH rows AS ({NON_FOUL_PREPARED_SQL})
SELECT id, outcome,
       CAST((row_number() OVER (PARTITION BY outcome ORDER BY {_hash_sql(sampling.FOLD_SEED)}, id) - 1) % 5
            AS INTEGER) AS fold
FROM rows"""


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five class-balanced, repeatable folds of the training rows."""
    rows = non_foul_prepared(spark, tables_dir).select("id", "outcome")
    return sampling.stratified_folds(rows).select("id", "outcome", "fold")
