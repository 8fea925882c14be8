"""A few typical shot charts, and each player as a mix of them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from expected_outcomes.operators.summaries import player_shot_chart
from expected_outcomes.sources.storage import materialize

STYLES = 6
#: Rounds end when one raises the mean log-likelihood of an attempt by less than this.
LEAST_GAIN = 5e-6
#: Steps per round that fit the players' shares to the styles as they are.
SHARE_STEPS = 30
#: Sums are kept in whole units of this size, so that their order doesn't matter.
_UNIT = 2.0 ** -20


def _few_at_a_time(batches: Iterator[pa.RecordBatch], players: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: a player's counts take a number per cell and style."""
    for batch in batches:
        for start in range(0, batch.num_rows, players):
            yield batch.slice(start, players)


def _counts(batch: pa.RecordBatch, cells: int) -> np.ndarray:
    """Attempts per player (row) and cell (column)."""
    found = np.zeros((batch.num_rows, cells))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["cells"].offsets.to_numpy()))
    found[rows, batch["cells"].flatten().to_numpy()] = batch["attempts"].flatten().to_numpy()
    return found


def _fitted(counts: np.ndarray, styles: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each player's shares given the styles, and attempts over their expected frequency."""
    shares, total = np.tile(usual, (len(counts), 1)), counts.sum(axis=1, keepdims=True)
    ratio = counts / np.maximum(shares @ styles, 1e-300)
    for _ in range(SHARE_STEPS):
        shares = shares * (ratio @ styles.T) / total
        ratio = counts / np.maximum(shares @ styles, 1e-300)
    return shares, ratio


def _sums(batches: Iterator[pa.RecordBatch], cells: int, styles: np.ndarray | None, usual: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Attempts per cell and style, and the log-likelihood as cell -1, in units."""
    sums, likelihood = np.zeros((len(usual), cells), np.int64), 0
    for batch in _few_at_a_time(batches):
        counts = _counts(batch, cells)
        if styles is None:
            shares = batch["drawn"].flatten().to_numpy().reshape(len(counts), -1)
            parts = (shares / shares.sum(axis=1, keepdims=True))[:, :, None] * counts[:, None, :]
        else:
            shares, ratio = _fitted(counts, styles, usual)
            parts = shares[:, :, None] * styles * ratio[:, None, :]
            logs = counts * np.log(np.where(counts > 0, np.maximum(shares @ styles, 1e-300), 1.0))
            likelihood += int(np.rint(logs.sum(axis=1) / _UNIT).astype(np.int64).sum())
        sums += np.rint(parts / _UNIT).astype(np.int64).sum(axis=0)
    style, cell = np.nonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(style, 0), pa.int32()), pa.array(np.append(cell, -1), pa.int32()),
                                      pa.array(np.append(sums[style, cell], likelihood), pa.int64())], ["style", "cell", "units"])


def _shares(batches: Iterator[pa.RecordBatch], cells: int, styles: np.ndarray, usual: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _few_at_a_time(batches):
        shares, _ = _fitted(_counts(batch, cells), styles, usual)
        names = pa.array(np.repeat(batch["player_name"].to_numpy(zero_copy_only=False), len(usual)), pa.string())
        numbers = pa.array(np.tile(np.arange(1, len(usual) + 1), len(shares)), pa.int32())
        yield pa.RecordBatch.from_arrays([numbers, names, pa.array(shares.ravel())], ["style", "player_name", "weight"])


def shot_chart_styles(attempts: DataFrame, styles: int = STYLES, cell: float = 2.0, seed: int = 7) -> DataFrame:
    """Styles and shares that make the players' attempts most likely (a local maximum).

    A style is a probability for each square cell of side `cell`; a player's chart mixes
    the styles in the player's shares. Returns two kinds of rows: `share`, one per player
    and style, and `cell`, one per style and cell with an attempt.

    Attempts are counted per player and cell once. A round then fits every player's
    shares where the player's counts are, and only the styles, as large as the court,
    travel between tasks. Attempts without a player are left out; without any attempts
    the result is empty.
    """
    charts = materialize(player_shot_chart(attempts.withColumn("pred", F.lit(0.0)), cell).select(
        "player_name", "x_bin", "y_bin", "attempts"), "player-cells")
    spark, places = charts.sparkSession, charts.select("x_bin", "y_bin").distinct().orderBy("x_bin", "y_bin").collect()
    place = "cell int, x_bin long, y_bin long"
    numbered = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], place)
    drawn = F.transform(F.sequence(F.lit(1), F.lit(styles)), lambda k: -F.log(
        (F.pmod(F.xxhash64("player_name", k, F.lit(seed)), F.lit(1 << 30)) + 0.5) / (1 << 30)))
    players = materialize(charts.join(numbered, ["x_bin", "y_bin"]).groupBy("player_name").agg(
        F.array_sort(F.collect_list(F.struct("cell", "attempts"))).alias("c")).select(
        "player_name", F.col("c.cell").alias("cells"), F.col("c.attempts").cast("array<double>").alias("attempts"),
        drawn.alias("drawn")), "player-charts")

    found, usual, reached = None, np.full(styles, 1 / styles), -np.inf
    while places:
        step = partial(_sums, cells=len(places), styles=found, usual=usual)
        sums = players.mapInArrow(step, "style int, cell int, units long").groupBy("style", "cell").agg(F.sum("units").alias("units"))
        table = np.zeros((styles, len(places) + 1))
        for r in sums.collect():
            table[r["style"], r["cell"]] = r["units"]
        # Mixed in their usual shares the styles give the chart of all players, so
        # shares that start there are never worse than one style for everybody.
        mass = table[:, :-1].sum(axis=1)
        if found is not None:
            likelihood = table[0, -1] / mass.sum()
            if likelihood - reached < LEAST_GAIN:
                break
            reached = likelihood
        found, usual = table[:, :-1] / np.maximum(mass, 1.0)[:, None], mass / mass.sum()
    schema = "style int, player_name string, weight double"
    shares = players.mapInArrow(partial(_shares, cells=len(places), styles=found, usual=usual), schema)
    weights = [(k + 1, *p, float(found[k, i])) for k in range(styles) for i, p in enumerate(places)]
    cells = spark.createDataFrame(weights, "style int, x_bin long, y_bin long, weight double")
    both = shares.withColumn("kind", F.lit("share")).unionByName(cells.withColumn("kind", F.lit("cell")), allowMissingColumns=True)
    return both.select("kind", "style", "player_name", "x_bin", "y_bin", "weight")
