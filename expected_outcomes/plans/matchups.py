"""Shots judged in the context of their matchup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import shot_value
from expected_outcomes.operators import matchups, models
from expected_outcomes.plans import forest
from expected_outcomes.sources.attempts import read_table
from expected_outcomes.sources.storage import materialize, run_folder, write_table


def matchup_effects_run(spark: SparkSession, tables_dir: str, strength: float = matchups.STRENGTH,
                        trees: int = models.TUNED_TREES, depth: int = models.TUNED_DEPTH,
                        seed: int = models.FOREST_SEED, out: str | None = None) -> DataFrame:
    """Separate what shooters, nearest defenders and the two teams add to an
    attempt's points beyond the forest's expectation.

    Writes under `out`: `attempts`, each attempt's expected points without and with
    its matchup, and `hold_out`, the squared error of both on attempts that neither
    the forest nor the effects have seen.
    """
    out = out or run_folder(spark, "matchup_effects_run")
    fit = forest.forest_on_tables(spark, tables_dir, trees, depth, seed)
    scored = forest.score_rows(fit).where("split != 'excluded'").select(
        "id", "gameid", "player_name", "three", "split", "pred", "diff")
    rows = materialize(matchups.in_matchups(scored, read_table(spark, tables_dir, "shot_context"),
                                            read_table(spark, tables_dir, "games")), "matchup-attempts")
    constant, effects = matchups.fit_effects(rows, strength)
    expected = F.col("pred") * shot_value("three")
    write_table(matchups.with_matchup_diff(rows, constant, effects).select(
        "id", *matchups.ROLES, expected.alias("expected_points"),
        (expected + F.col("matchup_diff")).alias("matchup_expected_points")), f"{out}/attempts")
    write_table(hold_out_errors(rows, strength), f"{out}/hold_out")
    names = read_table(spark, tables_dir, "players").groupBy(F.col("player_id").cast("string").alias("member")).agg(
        F.min("player_name").alias("roster_name")).withColumn("role", F.lit("defender"))
    return effects.join(names, ["role", "member"], "left").select("role", "member", "roster_name", "attempts", "effect")


def hold_out_errors(rows: DataFrame, strength: float = matchups.STRENGTH) -> DataFrame:
    """Mean squared error of the expected points on the test side, without and with
    effects fitted on the train side."""
    constant, effects = matchups.fit_effects(rows.where("split = 'train'"), strength)
    test = matchups.with_matchup_diff(rows.where("split = 'test'"), constant, effects)
    return test.agg(F.count("*").alias("attempts"), F.avg(F.col("diff") ** 2).alias("squared_error"),
                    F.avg((F.col("diff") - F.col("matchup_diff")) ** 2).alias("matchup_squared_error"))
