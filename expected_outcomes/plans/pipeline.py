"""One entry for the whole analysis, by model type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from expected_outcomes.plans import forest, logistic

MODEL_TYPES = ("rf", "lr")


def run(spark: SparkSession, tables_dir: str, model_type: str = "rf", trees: int | None = None,
        depth: int | None = None, out: str | None = None, export: bool = False) -> DataFrame:
    """Run the forest job ("rf", the default) or the logistic job ("lr").

    For the forest, a missing size or depth is tuned over the grid while a
    given one is held fixed; with neither given both are tuned. An unknown
    model type is rejected before any data is read.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"model_type must be one of {MODEL_TYPES}, not {model_type!r}")
    if model_type == "lr":
        return logistic.logistic_odds_run(spark, tables_dir, out=out)
    return forest.forest_expected_points_run(spark, tables_dir, trees=trees, depth=depth,
                                             out=out, export=export)
