"""Shot-chart styles: planted ones are found, and the laws of shares and likelihood hold."""

from __future__ import annotations

import numpy as np

from expected_outcomes.operators.styles import shot_chart_styles
from expected_outcomes.plans import charts
from expected_outcomes.plans.features import non_foul_prepared

SCHEMA = "player_name string, locationx double, locationy double, outcome int"


def weights(rows, players, cells, count):
    """Shares per player and styles per cell, as matrices."""
    shares, styles = np.zeros((len(players), count)), np.zeros((count, len(cells)))
    for r in rows:
        if r["kind"] == "share":
            shares[players[r["player_name"]], r["style"] - 1] = r["weight"]
        else:
            styles[r["style"] - 1, cells[r["x_bin"], r["y_bin"]]] = r["weight"]
    return shares, styles


def check_laws(rows, attempts, count):
    """Weights add up, and attempts are likelier than with one chart for everybody."""
    players = {p: i for i, p in enumerate(sorted({a[0] for a in attempts}))}
    cells = {c: i for i, c in enumerate(sorted({a[1:] for a in attempts}))}
    assert len(rows) == count * (len(players) + len(cells))
    shares, styles = weights(rows, players, cells, count)
    assert np.allclose(shares.sum(axis=1), 1) and np.allclose(styles.sum(axis=1), 1)
    assert shares.min() >= 0 and styles.min() >= 0
    counts = np.zeros((len(players), len(cells)))
    for a in attempts:
        counts[players[a[0]], cells[a[1:]]] += 1
    held = counts > 0
    together = np.tile(counts.sum(axis=0) / counts.sum(), (len(players), 1))
    found, one = ((counts[held] * np.log(p[held])).sum() / counts.sum() for p in (shares @ styles, together))
    assert found >= one - 1e-9
    return shares, players, found, one


def test_planted_styles_are_found(spark):
    draw, spots, rows = np.random.default_rng(1), {"near": (1.0, 1.0), "far": (40.0, 9.0)}, []
    mix = {f"p{i}": i / 9 for i in range(10)}
    for player, near in mix.items():
        for _ in range(400):
            x, y = spots["near" if draw.random() < near else "far"]
            rows.append((player, float(x + 2 * draw.integers(0, 3)), float(y + 2 * draw.integers(0, 3)), 1))
    frame = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1)], SCHEMA)
    found = shot_chart_styles(frame, 2).collect()
    shares, players, _, _ = check_laws(found, [(p, int(x // 2), int(y // 2)) for p, x, y, _ in rows], 2)
    near = np.array([shares[players[p]] for p in mix])
    assert abs(np.corrcoef(near[:, 0], list(mix.values()))[0, 1]) > 0.95
    assert sorted(map(repr, shot_chart_styles(frame.repartition(7), 2).collect())) == sorted(map(repr, found))
    assert shot_chart_styles(frame.where("false"), 2).count() == 0


def test_styles_of_the_tables(spark, sf_small):
    rows = charts.shot_chart_styles(spark, sf_small).collect()
    attempts = [tuple(r) for r in non_foul_prepared(spark, sf_small).where("player_name is not null").selectExpr(
        "player_name", "floor(locationx / 2)", "floor(locationy / 2)").collect()]
    _, _, found, one = check_laws(rows, attempts, 6)
    assert found > one + 0.01
