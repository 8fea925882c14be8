"""Leaderboards, shot-type summaries, zones and prediction surfaces.

All of these are hash aggregations with map-side partial aggregation, so a
player who takes a third of all attempts costs one partial row per task,
not a hot reducer. Group keys are compared exactly; rows with a null key
are left out. Orderings for reports run over the aggregated rows (one per
player or shot type), never over attempt rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import points_residual, shot_value
from expected_outcomes.operators.prepare import non_foul_condition


def with_residual(df: DataFrame, pred: str = "pred", out: str = "diff") -> DataFrame:
    """Add actual minus expected points for each scored attempt."""
    return df.withColumn(out, points_residual("outcome", pred, "three"))


def player_leaderboard(scored: DataFrame, key: str = "player_name") -> DataFrame:
    """Per player: attempts and mean points above expectation (`diff`)."""
    return (scored.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("attempts"), F.avg("diff").alias("mean_diff")))


def shot_type_summary(scored: DataFrame, key: str = "shottype", pred: str = "pred") -> DataFrame:
    """Per shot type: attempts and mean make probability."""
    return (scored.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("attempts"), F.avg(pred).alias("mean_pred")))


def with_position(summary: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Number aggregated rows from 1 in the given order.

    The window has no partition key, so it runs in one task: use it only on
    summaries with one row per player or category, not on attempt rows.
    """
    return summary.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_players(leaderboard: DataFrame, key: str = "player_name") -> DataFrame:
    """Worst under-performer first: mean_diff ascending, ties by name."""
    ranked = with_position(leaderboard, [F.col("mean_diff").asc_nulls_last(), F.col(key).asc()])
    return ranked.select("position", key, "attempts", "mean_diff")


def rank_shot_types(summary: DataFrame, key: str = "shottype") -> DataFrame:
    """Hardest shot type first: mean_pred ascending, ties by type."""
    ranked = with_position(summary, [F.col("mean_pred").asc_nulls_last(), F.col(key).asc()])
    return ranked.select("position", key, "attempts", "mean_pred")


def population_summaries(scored: DataFrame, player: str = "player_name",
                         shottype: str = "shottype", pred: str = "pred") -> DataFrame:
    """Player leaderboards and shot-type summaries for both populations.

    `scored` holds every prepared attempt with `pred` and `diff`. One
    grouping-sets aggregation computes both populations ('all' and
    'non_foul', which leaves out fouled misses) for both kinds of group in a
    single shuffle; groups with no rows in a population are dropped.
    """
    keep = non_foul_condition()
    agg = (scored
           .groupingSets([[player], [shottype]], player, shottype)
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("attempts_all"),
                F.avg("diff").alias("mean_diff_all"),
                F.avg(pred).alias("mean_pred_all"),
                F.count(F.when(keep, 1)).alias("attempts_non_foul"),
                F.avg(F.when(keep, F.col("diff"))).alias("mean_diff_non_foul"),
                F.avg(F.when(keep, F.col(pred))).alias("mean_pred_non_foul")))
    is_player = F.col("_gid") == 1  # grouping id bit 0 is set when shottype is aggregated away
    group = F.when(is_player, F.col(player)).otherwise(F.col(shottype))
    kind = F.when(is_player, F.lit("player")).otherwise(F.lit("shottype"))
    rows = agg.where(group.isNotNull()).select(
        kind.alias("kind"), group.alias("group"),
        F.inline(F.array(
            F.struct(F.lit("all").alias("population"),
                     F.col("attempts_all").alias("attempts"),
                     F.when(is_player, F.col("mean_diff_all"))
                     .otherwise(F.col("mean_pred_all")).alias("mean")),
            F.struct(F.lit("non_foul").alias("population"),
                     F.col("attempts_non_foul").alias("attempts"),
                     F.when(is_player, F.col("mean_diff_non_foul"))
                     .otherwise(F.col("mean_pred_non_foul")).alias("mean")))))
    return (rows.where(F.col("attempts") > 0)
            .select("population", "kind", "group", F.col("attempts").cast("bigint"), "mean"))


def foul_impact(scored: DataFrame, key: str = "player_name") -> DataFrame:
    """Per player, attempts and mean diff with and without fouled misses."""
    keep = non_foul_condition()
    return (scored.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("attempts_all"),
                 F.avg("diff").alias("mean_diff_all"),
                 F.count(F.when(keep, 1)).alias("attempts_non_foul"),
                 F.avg(F.when(keep, F.col("diff"))).alias("mean_diff_non_foul"))
            .withColumn("change", F.col("mean_diff_non_foul") - F.col("mean_diff_all")))


def top_performers(leaderboard: DataFrame, min_attempts: int = 50, k: int = 10,
                   key: str = "player_name") -> DataFrame:
    """Best and worst k players by mean_diff among those with enough attempts.

    Each side is a top-k (`orderBy().limit(k)` plans as a per-partition
    top-k and a k-row merge), so no global sort of the leaderboard is needed.
    """
    eligible = leaderboard.where(F.col("attempts") >= min_attempts)
    sides = []
    for side, order in (("best", F.col("mean_diff").desc()), ("worst", F.col("mean_diff").asc())):
        top = eligible.orderBy(order, F.col(key).asc()).limit(k)
        w = Window.partitionBy(F.lit(side)).orderBy(order, F.col(key).asc())
        sides.append(top.select(F.lit(side).alias("side"),
                                F.row_number().over(w).cast("int").alias("rank"),
                                key, "attempts", "mean_diff"))
    return sides[0].unionByName(sides[1])


def season_leaderboard(scored: DataFrame, key: str = "player_name") -> DataFrame:
    """Per season and player: attempts, mean and total points above expectation."""
    return (scored.where(F.col(key).isNotNull())
            .groupBy("season", key)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.avg("diff").alias("mean_diff"),
                 F.sum("diff").alias("points_above")))


def player_expected_points(scored: DataFrame, key: str = "player_name", pred: str = "pred") -> DataFrame:
    """Per player: actual and expected makes and points."""
    value = shot_value("three")
    return (scored.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum("outcome").cast("bigint").alias("makes"),
                 F.sum(pred).alias("expected_makes"),
                 F.sum(F.col("outcome") * value).cast("bigint").alias("points"),
                 F.sum(F.col(pred) * value).alias("expected_points"))
            .withColumn("points_above", F.col("points") - F.col("expected_points")))


def shot_quality_by_season(scored: DataFrame, key: str = "player_name", pred: str = "pred") -> DataFrame:
    """Per player and season: shot selection beside shot making.

    mean_pred, the mean make probability of the attempts taken, measures how
    hard the shots were; make_rate minus mean_pred and mean_diff measure how
    much better than that they were made. One hash aggregation on (player,
    season), partial per task, so a high-volume shooter costs one row per task.
    """
    return (scored.where(F.col(key).isNotNull())
            .groupBy(key, "season")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.avg(F.col("outcome").cast("double")).alias("make_rate"),
                 F.avg(pred).alias("mean_pred"),
                 F.avg("diff").alias("mean_diff"))
            .withColumn("make_rate_above", F.col("make_rate") - F.col("mean_pred")))


def approach_effect(scored: DataFrame, width: float = 1.0, closing: str = "approach_closing",
                    pred: str = "pred") -> DataFrame:
    """Make rate and mean make probability by how far the nearest defender
    closed in over the approach, in bins of `width` feet.

    closing_bin is the lower edge of the bin (a negative closing means the
    defender moved away); attempts whose closing is unknown form the null
    bin, so every row is counted once.
    """
    closing_bin = (F.floor(F.col(closing) / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return (scored
            .groupBy(closing_bin.alias("closing_bin"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum("outcome").cast("bigint").alias("makes"),
                 F.avg(F.col("outcome").cast("double")).alias("make_rate"),
                 F.avg(pred).alias("mean_pred"),
                 F.avg("diff").alias("mean_diff")))


def calibrated_leaderboard(scored: DataFrame, raw: str = "raw", calibrated: str = "calibrated",
                           key: str = "player_name") -> DataFrame:
    """Per player: mean points above expectation under a raw and a calibrated
    make probability, the position under each (worst first, ties by name)
    and how many places calibration moves the player up (positive) or down.
    """
    value = shot_value("three")
    board = (scored.where(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.avg((F.col("outcome") - F.col(raw)) * value).alias("mean_diff_raw"),
                  F.avg((F.col("outcome") - F.col(calibrated)) * value).alias("mean_diff_calibrated")))
    ranked = with_position(board, [F.col("mean_diff_raw").asc_nulls_last(), F.col(key).asc()], "position_raw")
    ranked = with_position(ranked, [F.col("mean_diff_calibrated").asc_nulls_last(), F.col(key).asc()],
                           "position_calibrated")
    return ranked.select(key, "attempts", "mean_diff_raw", "mean_diff_calibrated", "position_raw",
                         "position_calibrated",
                         (F.col("position_calibrated") - F.col("position_raw")).alias("position_change"))


def _cell(c: str, width: float) -> Column:
    return F.floor(F.col(c) / F.lit(float(width))).cast("bigint")


def surface(scored: DataFrame, x: str, y: str, wx: float = 1.0, wy: float = 1.0,
            pred: str = "pred") -> DataFrame:
    """Mean make probability over a grid of two features; every row counts."""
    return (scored.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(_cell(x, wx).alias("x_bin"), _cell(y, wy).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(pred).alias("mean_pred")))


def player_shot_chart(scored: DataFrame, cell: float = 2.0, key: str = "player_name",
                      pred: str = "pred") -> DataFrame:
    """Per player and court cell: attempts, makes and mean make probability."""
    return (scored.where(F.col(key).isNotNull())
            .groupBy(key, _cell("locationx", cell).alias("x_bin"), _cell("locationy", cell).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum("outcome").cast("bigint").alias("makes"),
                 F.avg(pred).alias("mean_pred")))


def zone_summary(scored: DataFrame, cell: float = 3.0, pred: str = "pred") -> DataFrame:
    """Per court zone: attempts, make rate, mean probability, diff per attempt."""
    return (scored
            .groupBy(_cell("locationx", cell).alias("x_bin"), _cell("locationy", cell).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.avg(F.col("outcome").cast("double")).alias("make_rate"),
                 F.avg(pred).alias("mean_pred"),
                 F.avg("diff").alias("diff_per_attempt")))
