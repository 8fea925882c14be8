"""Shot-chart jobs on the fitted forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from expected_outcomes.operators import charts, models, styles
from expected_outcomes.plans import forest
from expected_outcomes.plans.features import non_foul_prepared


def adaptive_shot_chart(spark: SparkSession, tables_dir: str, trees: int = models.TUNED_TREES,
                        depth: int = models.TUNED_DEPTH, seed: int = models.FOREST_SEED,
                        most: int = charts.MOST_ATTEMPTS) -> DataFrame:
    """Where points above expectation come from, in small cells where attempts
    are dense and large ones where they are rare."""
    scored = forest.score_rows(forest.forest_on_tables(spark, tables_dir, trees, depth, seed, report=()))
    return charts.adaptive_chart(scored.where("split != 'excluded'"), most)


def shot_chart_styles(spark: SparkSession, tables_dir: str, count: int = styles.STYLES, seed: int = 7) -> DataFrame:
    """Where players shoot from: a few typical charts, and each player's mix of them."""
    return styles.shot_chart_styles(non_foul_prepared(spark, tables_dir), count, seed=seed)
