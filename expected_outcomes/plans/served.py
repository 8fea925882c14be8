"""Jobs on stored models: explain their probabilities, and score new attempts without fitting.

A fitted forest is kept under a version in a model store. Any stored version can
score or explain attempts later, on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.operators import explain, models, summaries
from expected_outcomes.operators.prepare import prepare_features
from expected_outcomes.plans import curation, forest
from expected_outcomes.schema import FEATURES
from expected_outcomes.sources import models as store_of
from expected_outcomes.sources.storage import run_folder


def explain_attempts(prepared: DataFrame, store: str, version: str) -> DataFrame:
    """(id, base, by_<feature>..., pred) of prepared attempts under a stored forest."""
    spark = prepared.sparkSession
    base, parts = explain.feature_parts(store_of.tree_nodes(spark, store, version))
    scored = models.forest_probability(store_of.load_model(spark, store, version), prepared)
    return scored.select("id", "pred", parts.alias("parts")).select(
        "id", F.lit(base).alias("base"), *(F.col("parts")[i].alias(f"by_{f}") for i, f in enumerate(FEATURES)), "pred")


def explain_make_probability(spark: SparkSession, tables_dir: str, trees: int = models.TUNED_TREES,
                             depth: int = models.TUNED_DEPTH, seed: int = models.FOREST_SEED,
                             store: str | None = None) -> DataFrame:
    """Split the make probability of every prepared attempt into one part per
    feature, to show why the model calls it hard or easy. base and the parts add
    up to pred. The fitted forest is stored as a new version in `store`."""
    store = store or run_folder(spark, "models")
    fit = forest.forest_on_tables(spark, tables_dir, trees, depth, seed, report=())
    return explain_attempts(fit.rows, store, store_of.save_model(fit.model, store))


def score_feed_attempts(spark: SparkSession, attempts: DataFrame, store: str, version: str) -> DataFrame:
    """Score the feed's rows of a table that holds batch and feed attempts (`origin`).

    Shots are numbered among all attempts of a player's game, whichever way they
    came. Only games with feed attempts are prepared.
    """
    games = attempts.where("origin = 'feed'").select(F.col("gameid").alias("fed")).distinct()
    touched = attempts.join(games, F.col("gameid").eqNullSafe(F.col("fed")), "left_semi")
    rows = prepare_features(touched, extra=("origin",)).where("origin = 'feed'")
    scored = summaries.with_residual(models.forest_probability(store_of.load_model(spark, store, version), rows))
    return scored.select("id", "player_name", "gameid", "shotnumber", "pred", "diff", F.lit(version).alias("model_version"))


def saved_model_feed_run(spark: SparkSession, tables_dir: str, trees: int = models.TUNED_TREES,
                         depth: int = models.TUNED_DEPTH, seed: int = models.FOREST_SEED,
                         store: str | None = None, version: str | None = None) -> DataFrame:
    """Score the live feed's attempts with a stored model.

    Fits the forest on the batch attempts and stores it under a new version in
    `store`, unless `version` names one that is there; then nothing is fitted.
    """
    store = store or run_folder(spark, "models")
    if version is None:
        version = store_of.save_model(forest.forest_on_tables(spark, tables_dir, trees, depth, seed, report=()).model, store)
    return score_feed_attempts(spark, curation.upsert_feed_into_attempts(spark, tables_dir), store, version)
