"""Volume dashboards over the whole attempt history, with sketches.

Distinct shooters use HyperLogLog++ (`approx_count_distinct`) and distance
and quality percentiles use Greenwald-Khanna summaries
(`percentile_approx`). Both are partial aggregations: each task keeps a
small sketch per season or shot type and only sketches are shuffled, so the
cost does not grow with a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch; 1% keeps the count
# well inside a 5% band.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def distinct_shooters_by_season(current: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per season: exact attempts and approximate distinct shooter names."""
    return (current.groupBy("season")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.approx_count_distinct("player_name", rsd).alias("shooters")))


def distance_percentiles(current: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per season: attempts and approximate 10th, 50th, 90th distance percentiles."""
    q = F.percentile_approx("distance", [0.1, 0.5, 0.9], accuracy)
    return (current.groupBy("season")
            .agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
            .select("season", "attempts", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def quality_by_shot_type(current: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per shot type: attempts, exact make rate and approximate median quality."""
    rows = current.where(F.col("shottype").isNotNull() & F.col("qsp").isNotNull())
    return (rows.groupBy("shottype")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.avg(F.col("outcome").cast("double")).alias("make_rate"),
                 F.percentile_approx("qsp", 0.5, accuracy).alias("qsp_median")))


def high_volume_shooters(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Per season, shooters with more than `share` of the season's named attempts.

    Counts per (season, name) are combined map-side, so each task ships one
    partial count per name it saw and the hot shooter never concentrates in
    one reducer. The counts are exact, which is within any frequent-items
    error bound; the season total comes from the same aggregated rows.
    """
    named = current.where(F.col("player_name").isNotNull())
    per_name = named.groupBy("season", "player_name").agg(F.count(F.lit(1)).alias("attempts"))
    # One row per (season, name) here, so the window spans names, not attempts.
    season_total = F.sum("attempts").over(Window.partitionBy("season"))
    return (per_name.withColumn("_n", season_total)
            .where(F.col("attempts") > F.lit(share) * F.col("_n"))
            .select("season", "player_name", "attempts",
                    (F.col("attempts") / F.col("_n")).alias("season_share")))

