"""Volume dashboards over current attempts, built on sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from expected_outcomes.operators import volume
from expected_outcomes.sources.attempts import load_current_attempts


def approx_distinct_shooters_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: attempts and approximately how many distinct shooters."""
    return volume.distinct_shooters_by_season(load_current_attempts(spark, tables_dir))


def approx_distance_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: approximate 10th, 50th and 90th percentiles of distance."""
    return volume.distance_percentiles(load_current_attempts(spark, tables_dir))


def approx_quality_by_shot_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shot type: approximate median vendor quality and exact make rate."""
    return volume.quality_by_shot_type(load_current_attempts(spark, tables_dir))


def approx_high_volume_shooters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: shooters taking more than 1% of the season's attempts."""
    return volume.high_volume_shooters(load_current_attempts(spark, tables_dir))
