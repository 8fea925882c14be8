"""Shot charts whose cells adapt to the attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import materialize

#: Sides of cells in feet, from the coarsest to the finest.
SIDES = (32, 16, 8, 4, 2, 1)
#: A cell with more attempts than this is divided into its quarters.
MOST_ATTEMPTS = 500


def _corner(c: str, side: Column | int) -> Column:
    return F.floor(F.col(c) / side) * side


def adaptive_chart(scored: DataFrame, most: int = MOST_ATTEMPTS) -> DataFrame:
    """Square cells that hold at most `most` attempts or are 1 foot wide.

    Attempts are summed per finest cell once. All coarser cells are sums of those, so
    which cells are divided is decided among a few thousand rows, whatever the number of
    attempts. A cell is part of the chart if it is not divided and the one around it is.
    Attempts without a finite place are left out.
    """
    placed = scored.where((F.abs("locationx") < float("inf")) & (F.abs("locationy") < float("inf")))
    finest = placed.groupBy(_corner("locationx", 1).alias("x"), _corner("locationy", 1).alias("y")).agg(
        F.count("*").alias("attempts"), F.sum("outcome").alias("makes"), F.sum("pred").alias("pred"), F.sum("diff").alias("diff"))
    at = finest.withColumn("side", F.explode(F.array(*map(F.lit, SIDES))))
    cells = at.groupBy(_corner("x", F.col("side")).alias("x"), _corner("y", F.col("side")).alias("y"), "side").agg(
        *(F.sum(c).alias(c) for c in ("attempts", "makes", "pred", "diff")))
    cells = materialize(cells, "chart-cells")
    divided = (F.col("attempts") > most) & (F.col("side") > SIDES[-1])
    around = cells.where(divided).select(F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("side").alias("_side"))
    inner = cells.where(~divided).join(around, (F.col("_side") == 2 * F.col("side")) & (F.col("_x") == _corner("x", 2 * F.col("side")))
                                       & (F.col("_y") == _corner("y", 2 * F.col("side"))), "left_semi")
    chart = inner.unionByName(cells.where(~divided & (F.col("side") == SIDES[0])))
    return chart.select(
        F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"), "side", "attempts",
        *((F.col(c) / F.col("attempts")).alias(name) for c, name in (("makes", "make_rate"), ("pred", "mean_pred"), ("diff", "mean_diff"))))
