"""Logistic-regression jobs: fit, odds ratios and in-sample evaluation.

The model is fitted on every non-foul prepared attempt, with no hold-out,
and evaluated on the same rows: an in-sample description of the
attempts, not a forecast.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.operators import metrics, models
from expected_outcomes.operators.prepare import non_foul
from expected_outcomes.operators.summaries import with_position
from expected_outcomes.plans.features import non_foul_prepared, prepared_from
from expected_outcomes.sources.storage import materialize, run_folder, write_table

log = logging.getLogger(__name__)


def _fit(spark: SparkSession, tables_dir: str, attempts: DataFrame | None = None):
    rows = materialize(non_foul_prepared(spark, tables_dir) if attempts is None
                       else non_foul(prepared_from(attempts)))
    return models.fit_logistic(rows), rows


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression, one row per feature and
    one for the intercept."""
    model, _ = _fit(spark, tables_dir)
    return models.logistic_terms(spark, model)


def odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratio of a make per unit of each feature."""
    model, _ = _fit(spark, tables_dir)
    return models.odds_ratios(spark, model)


def ranked_odds(odds: DataFrame) -> DataFrame:
    """Position by signed coefficient, largest first; ties by feature name."""
    return with_position(odds, [F.col("coefficient").desc(), F.col("feature").asc()])


def rank_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features by signed coefficient with the odds ratio as ten-decimal text."""
    model, _ = _fit(spark, tables_dir)
    ranked = ranked_odds(models.odds_ratios(spark, model))
    return ranked.select("position", "feature", "coefficient",
                         F.format_string("%.10f", "odds_ratio").alias("odds_ratio_text"))


def in_sample_metrics(model, rows: DataFrame) -> DataFrame:
    """Metric row (bin null) and calibration rows of the fitted model on its
    own training rows."""
    scored = models.logistic_probability(model, rows)
    return metrics.metrics_with_calibration(scored)


def logistic_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample accuracy, RMSE, R2, Brier and calibration."""
    model, rows = _fit(spark, tables_dir)
    return in_sample_metrics(model, rows)


def logistic_odds_run(spark: SparkSession, tables_dir: str, out: str | None = None,
                      attempts: DataFrame | None = None) -> DataFrame:
    """The whole logistic job: fit, rank odds ratios, evaluate in sample.

    Writes the ranked odds ratios and the metrics table under `out` and
    returns the odds ratios. Starts from `attempts`, a stored raw, curated or
    prepared table, if given.
    """
    out = out or run_folder(spark, "logistic_odds_run")
    model, rows = _fit(spark, tables_dir, attempts)
    odds = ranked_odds(models.odds_ratios(spark, model))
    write_table(odds, f"{out}/odds_ratios")
    write_table(in_sample_metrics(model, rows), f"{out}/metrics")
    summary = spark.read.parquet(f"{out}/metrics").where(F.col("bin").isNull()).first()
    log.info("logistic in-sample metrics: %s", summary)
    return spark.read.parquet(f"{out}/odds_ratios").select("feature", "coefficient", "odds_ratio", "position")
