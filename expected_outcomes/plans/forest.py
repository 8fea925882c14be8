"""Random-forest jobs and the whole expected-points run.

The run: split the non-foul prepared attempts 80/20, fit (or tune, then
refit) a forest on the training side, score every prepared attempt once
(fouled misses too, tagged 'excluded'), then evaluate, explain, rank and
map the scores. The prepared rows with their split tag are written to the
shared folder once and reused by training, scoring and every report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import hash_key
from expected_outcomes.operators import metrics, models, sampling, summaries
from expected_outcomes.operators.prepare import non_foul_condition
from expected_outcomes.plans.features import needed, prepared_attempts, prepared_from
from expected_outcomes.schema import PREPARED_COLUMNS
from expected_outcomes.sources.exports import write_csv_file, write_csv_folder
from expected_outcomes.sources.storage import materialize, run_folder, write_table

log = logging.getLogger(__name__)


def split_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows as a stored table, tagged train / test (non-foul) or excluded (fouled misses).

    The hash that decides is stored with the rows: later steps read the split many times,
    and working the hash out costs more than all else in reading a row."""
    stored = materialize(prepared.withColumn("_hash", hash_key("id", sampling.SPLIT_SEED)))
    keep = non_foul_condition()
    test = sampling.held_out(stored.where(keep), hashed="_hash")
    return stored.withColumn("split", F.when(~keep, "excluded").when(test, "test").otherwise("train")).drop("_hash")


def _grid(trees: int | None, depth: int | None) -> tuple[list[int], list[int]]:
    """The tuning grid; a given size or depth is held fixed."""
    return ([trees] if trees else models.TREE_GRID), ([depth] if depth else models.DEPTH_GRID)


@dataclass
class ForestFit:
    rows: DataFrame                 # prepared rows, a stored table, with `split`
    model: PipelineModel
    tuning: DataFrame | None        # (trees, depth, accuracy) when tuned


def fit_on_split(rows: DataFrame, trees: int | None = models.TUNED_TREES,
                 depth: int | None = models.TUNED_DEPTH, seed: int = models.FOREST_SEED,
                 parallelism: int = 4) -> ForestFit:
    """Fit on the train rows; tune over the grid when trees or depth is None."""
    train = rows.where(F.col("split") == "train")
    if trees and depth:
        return ForestFit(rows, models.fit_forest(train, trees, depth, seed), None)
    tree_grid, depth_grid = _grid(trees, depth)
    folded = materialize(sampling.stratified_folds(train))
    scores, best = models.tune_forest(folded, tree_grid, depth_grid, seed, parallelism=parallelism)
    log.info("tuning scores: %s", scores.collect())
    return ForestFit(rows, best, scores)


def forest_on_tables(spark: SparkSession, tables_dir: str, trees: int | None = models.TUNED_TREES,
                     depth: int | None = models.TUNED_DEPTH, seed: int = models.FOREST_SEED,
                     report: tuple[str, ...] = tuple(PREPARED_COLUMNS)) -> ForestFit:
    """Split the prepared attempts and fit or tune on the train side.

    The rows keep the columns of `report`, which the forest does not see, beside those
    that fitting and scoring need."""
    extra = tuple(c for c in report if c not in PREPARED_COLUMNS)
    rows = split_rows(needed(prepared_attempts(spark, tables_dir, extra), report))
    return fit_on_split(rows, trees, depth, seed)


def forest_on_attempts(attempts: DataFrame, trees: int | None = models.TUNED_TREES,
                       depth: int | None = models.TUNED_DEPTH, seed: int = models.FOREST_SEED,
                       report: tuple[str, ...] = tuple(PREPARED_COLUMNS)) -> ForestFit:
    """The same from a stored table: raw deliveries, curated or prepared attempts."""
    return fit_on_split(split_rows(needed(prepared_from(attempts), report)), trees, depth, seed)


def score_rows(fit: ForestFit) -> DataFrame:
    """Every prepared attempt with split, pred and diff, scored once."""
    scored = models.forest_probability(fit.model, fit.rows)
    return summaries.with_residual(scored.drop("label"))


# ------------------------------------------------------------ single steps

def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest of 200 trees of depth 5 fitted on the training side; the make
    probability of each hold-out attempt."""
    fit = forest_on_tables(spark, tables_dir, report=())
    test = fit.rows.where(F.col("split") == "test")
    return models.forest_probability(fit.model, test).select("id", "pred")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean impurity decrease per feature of the fitted forest."""
    return models.feature_importances(spark, forest_on_tables(spark, tables_dir, report=()).model)


def ranked_importances(importances: DataFrame) -> DataFrame:
    ranked = summaries.with_position(importances, [F.col("importance").desc(), F.col("feature").asc()])
    return ranked.select("position", "feature", "importance",
                         F.format_string("%.10f", "importance").alias("importance_text"))


def rank_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features by importance, largest first, with ten-decimal text."""
    return ranked_importances(feature_importances(spark, tables_dir))


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of every grid point on the train
    side; the best point is refitted on all train rows."""
    fit = forest_on_tables(spark, tables_dir, trees=None, depth=None, report=())
    return fit.tuning


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid point with the highest cross-validated accuracy."""
    return models.best_point(tune_forest(spark, tables_dir))


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make probability of every non-foul prepared attempt, tagged by split."""
    scored = score_rows(forest_on_tables(spark, tables_dir, report=()))
    return scored.where(F.col("split") != "excluded").select("id", "split", "pred")


def score_all_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared attempt scored, fouled misses included."""
    scored = score_rows(forest_on_tables(spark, tables_dir, report=()))
    return scored.select("id", "pred", "diff", (F.col("split") == "excluded").alias("excluded"))


def forest_metrics_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, RMSE, R2 and Brier on the train side and the hold-out side."""
    scored = score_rows(forest_on_tables(spark, tables_dir, report=()))
    return metrics.evaluate(scored.where(F.col("split") != "excluded"), by=["split"])


def calibrated_hold_out(spark: SparkSession, tables_dir: str, trees: int = models.TUNED_TREES,
                        depth: int = models.TUNED_DEPTH,
                        seed: int = models.FOREST_SEED) -> DataFrame:
    """The hold-out rows with `raw`, the forest's probability, and
    `calibrated`, its five-fold sigmoid-calibrated version."""
    rows = split_rows(needed(prepared_attempts(spark, tables_dir), ("player_name",)))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    folded = materialize(sampling.stratified_folds(train))
    scored = models.forest_probability(models.fit_forest(train, trees, depth, seed), test, "raw")
    return models.sigmoid_calibrated(folded, scored, trees, depth, seed)


def sigmoid_calibration(spark: SparkSession, tables_dir: str, trees: int = models.TUNED_TREES,
                        depth: int = models.TUNED_DEPTH, seed: int = models.FOREST_SEED) -> DataFrame:
    """Hold-out attempts with the raw forest probability and its five-fold
    sigmoid-calibrated version."""
    return calibrated_hold_out(spark, tables_dir, trees, depth, seed).select("id", "raw", "calibrated")


def calibrated_player_leaderboard(spark: SparkSession, tables_dir: str,
                                  trees: int = models.TUNED_TREES, depth: int = models.TUNED_DEPTH,
                                  seed: int = models.FOREST_SEED) -> DataFrame:
    """Hold-out player leaderboard under the raw and the Platt-calibrated
    forest probabilities: does calibration change who over- or
    under-performs? Positions count from the worst under-performer."""
    return summaries.calibrated_leaderboard(calibrated_hold_out(spark, tables_dir, trees, depth, seed))


# ---------------------------------------------------------------- the run

SCORED_COLUMNS = PREPARED_COLUMNS + ["split", "pred", "diff"]


def forest_reports(fit: ForestFit, scored: DataFrame) -> dict[str, DataFrame]:
    """Every report of the run, as lazy DataFrames over the scored rows."""
    spark = scored.sparkSession
    non_foul = scored.where(F.col("split") != "excluded")
    return {
        "metrics_by_split": metrics.metrics_with_calibration(non_foul, by=["split"]),
        "importances": ranked_importances(models.feature_importances(spark, fit.model)),
        "leaderboards": summaries.population_summaries(scored),
        "surface_distance_defender": summaries.surface(non_foul, "distance", "closestdefdist", 1.0, 1.0),
        "surface_location": summaries.surface(non_foul, "locationx", "locationy", 2.0, 2.0),
        "plot_sample": sampling.every_nth(non_foul.select("id", "distance", "closestdefdist",
                                                          "locationx", "locationy", "pred")),
    }


def export_population_files(scored: DataFrame, out: str) -> None:
    """CSV exports: scored attempts and sorted leaderboard per population."""
    populations = {"non_foul": scored.where(F.col("split") != "excluded"), "all": scored}
    for name, rows in populations.items():
        write_csv_folder(rows.select(*SCORED_COLUMNS), f"{out}/{name}_predictions")
        board = summaries.rank_players(summaries.player_leaderboard(rows))
        write_csv_file(board, f"{out}/{name}_over_under_performers", ["position"])


def forest_expected_points_run(spark: SparkSession, tables_dir: str,
                               trees: int | None = models.TUNED_TREES,
                               depth: int | None = models.TUNED_DEPTH,
                               seed: int = models.FOREST_SEED, out: str | None = None,
                               export: bool = False, attempts: DataFrame | None = None) -> DataFrame:
    """The whole default job, from source tables to points above expectation.

    Trees and depth default to the published tuned values (200, 5); pass
    None for either to tune it over the grid by five-fold accuracy first.
    Starts from `attempts`, a stored raw, curated or prepared table, if given.
    Writes the scored attempts and every report under `out` (and CSV exports
    when `export`), and returns (id, split, pred, diff) for every prepared
    attempt.
    """
    out = out or run_folder(spark, "forest_expected_points_run")
    fit = (forest_on_tables(spark, tables_dir, trees, depth, seed) if attempts is None
           else forest_on_attempts(attempts, trees, depth, seed))
    write_table(score_rows(fit).select(*SCORED_COLUMNS), f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    for name, report in forest_reports(fit, scored).items():
        write_table(report, f"{out}/{name}")
    if fit.tuning is not None:
        write_table(fit.tuning, f"{out}/tuning")
    if export:
        export_population_files(scored, f"{out}/exports")
    return scored.select("id", "split", "pred", "diff")


def forest_player_ranking(spark: SparkSession, tables_dir: str,
                          trees: int | None = models.TUNED_TREES,
                          depth: int | None = models.TUNED_DEPTH) -> DataFrame:
    """Who scores most above expectation: the non-foul leaderboard under the
    forest's make probabilities, worst under-performer first."""
    fit = forest_on_tables(spark, tables_dir, trees, depth, report=("player_name",))
    scored = score_rows(fit).where(F.col("split") != "excluded")
    return summaries.rank_players(summaries.player_leaderboard(scored))


def shot_quality_by_season(spark: SparkSession, tables_dir: str,
                           trees: int | None = models.TUNED_TREES,
                           depth: int | None = models.TUNED_DEPTH) -> DataFrame:
    """Per player and season, how hard the shots taken were (mean forest
    probability) beside how well they were made, over non-foul attempts."""
    scored = score_rows(forest_on_tables(spark, tables_dir, trees, depth, report=("player_name", "season")))
    return summaries.shot_quality_by_season(scored.where(F.col("split") != "excluded"))


def defender_approach_effect(spark: SparkSession, tables_dir: str,
                             trees: int | None = models.TUNED_TREES,
                             depth: int | None = models.TUNED_DEPTH, width: float = 1.0) -> DataFrame:
    """Make rate against the forest's expectation by how far the nearest
    defender closed in over the approach (first minus fourth item of the
    approach list), over non-foul attempts. The closing is not a model
    feature, so the gap between make_rate and mean_pred shows what it adds."""
    fit = forest_on_tables(spark, tables_dir, trees, depth, report=("approach_closing",))
    scored = score_rows(fit).where(F.col("split") != "excluded")
    return summaries.approach_effect(scored, width)
