"""From current attempts to the model-ready attempt table.

Order matters: the shot-clock filter runs before shots are numbered (an
attempt with a bad clock takes no number and leaves no gap), fouled misses
are numbered, and rows with a missing feature are dropped only after
numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import approach_closing, elapsed_game_clock, interaction, list_item
from expected_outcomes.schema import FEATURES, LABEL, PREPARED_COLUMNS

SHOT_CLOCK_LIMIT = 24.0


def valid_clock(df: DataFrame, limit: float = SHOT_CLOCK_LIMIT, c: str = "shotclock") -> DataFrame:
    """Keep attempts with a known shot clock of at most `limit` seconds.

    There is no lower bound: negative clocks stay, as they always have.
    """
    return df.where(F.col(c).isNotNull() & (F.col(c) <= F.lit(limit)))


def non_foul_condition(fouled: str = "fouled", outcome: str = "outcome"):
    """True unless the attempt is a fouled miss; null-safe (null is not kept)."""
    return F.coalesce((F.col(fouled) == 0) | (F.col(outcome) == 1), F.lit(False))


def non_foul(df: DataFrame) -> DataFrame:
    """Drop fouled misses; fouled makes stay."""
    return df.where(non_foul_condition())


def with_shot_number(df: DataFrame, player: str = "player_name", game: str = "gameid",
                     out: str = "shotnumber") -> DataFrame:
    """Number each player's attempts within a game from 1, in game order.

    Game order is game date, then period, then clock descending, with the
    attempt id as the final tie-break. The window is partitioned by
    (player, game), so every group is one player's shots in one game; even a
    player who takes a third of all rows spreads over thousands of groups.
    Null names form one group per game, as Spark windows treat null keys as
    equal. The game comes first, as a number sorts faster than a name.
    """
    w = Window.partitionBy(game, player).orderBy(
        F.col("game_date"), F.col("period"), F.col("endgameclock").desc(), F.col("id"))
    return df.withColumn(out, F.row_number().over(w))


def with_approach(df: DataFrame) -> DataFrame:
    """The approach value (a column of the prepared table) and the defender's
    closing distance (a report column), both from the approach list."""
    return (df
            .withColumn("approach_value", list_item("closestdefapproach", 3))
            .withColumn("approach_closing", approach_closing("closestdefapproach")))


def with_clock_and_interaction(df: DataFrame) -> DataFrame:
    """Elapsed game clock and distance x defender distance, both model features."""
    return (df
            .withColumn("totalgameclock", elapsed_game_clock())
            .withColumn("distance_x_closestdefdist", interaction("distance", "closestdefdist")))


def with_derived_features(df: DataFrame) -> DataFrame:
    """All columns that are worked out from an attempt's own values."""
    return with_approach(with_clock_and_interaction(df))


def missing_count(columns=tuple([LABEL] + FEATURES)):
    """Number of the given columns that are null in a row."""
    return sum(F.col(c).isNull().cast("int") for c in columns).cast("int")


def mark_incomplete(df: DataFrame) -> DataFrame:
    """Add `missing` (nulls among the label and 14 features) and `kept`."""
    return (df.withColumn("missing", missing_count())
            .withColumn("kept", F.col("missing") == 0))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows that lack the label or any model feature."""
    return df.dropna(subset=[LABEL] + FEATURES)


def numbered_valid_attempts(current: DataFrame) -> DataFrame:
    """Valid-clock attempts with shot number and derived features, before the
    completeness filter.

    Numbering shuffles the rows. The approach lists are read before, so that
    numbers are shuffled instead of long texts.
    """
    return with_clock_and_interaction(with_shot_number(with_approach(valid_clock(current))))


def prepare_features(current: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The model-ready attempt table, one row per complete valid attempt;
    `extra` names further columns of the numbered rows to carry along."""
    return drop_incomplete(numbered_valid_attempts(current)).select(*PREPARED_COLUMNS, *extra)


def preparation_counts(current: DataFrame, prepared: DataFrame | None = None) -> DataFrame:
    """How many rows each filter drops.

    `prepared` is the table that `prepare_features` made of the current attempts,
    best a stored one: of the attempts themselves only the shot clock is read then.
    Columns: current, bad_clock (dropped by the shot-clock filter),
    incomplete (dropped for a missing label or feature) and prepared.
    """
    clock_ok = F.col("shotclock").isNotNull() & (F.col("shotclock") <= F.lit(SHOT_CLOCK_LIMIT))
    clocks = current.agg(F.count(F.lit(1)).alias("current"), F.count(F.when(~clock_ok, 1)).alias("bad_clock"))
    kept = (prepare_features(current) if prepared is None else prepared).agg(F.count(F.lit(1)).alias("prepared"))
    return clocks.crossJoin(kept).select(
        "current", "bad_clock", (F.col("current") - F.col("bad_clock") - F.col("prepared")).alias("incomplete"), "prepared")
