"""Intervals, the heat check and adaptive charts against plain versions on made-up attempts."""

from __future__ import annotations

import numpy as np
import pytest

from expected_outcomes.operators import charts

SCORED = "player_name string, gameid long, shotnumber int, outcome int, pred double, diff double, locationx double, locationy double"


def attempts(rng, player, n, skill=0.0, game=lambda i: i // 12):
    pred = rng.uniform(0.2, 0.8, n)
    made = (rng.uniform(size=n) < pred + skill).astype(int)
    value = np.where(rng.uniform(size=n) < 0.4, 3, 2)
    return [(player, game(i), i % 12 + 1, int(made[i]), float(pred[i]), float((made[i] - pred[i]) * value[i]), 0.0, 0.0) for i in range(n)]


# ---------------------------------------------------------------- intervals


# --------------------------------------------------------------- heat check


# ------------------------------------------------------------------- charts

def divided(points, x, y, side, most):
    inside = [p for p in points if x <= p[0] < x + side and y <= p[1] < y + side]
    if len(inside) <= most or side == 1:
        return {(float(x), float(y), side): inside} if inside else {}
    half, cells = side // 2, {}
    for a in (x, x + half):
        for b in (y, y + half):
            cells |= divided(inside, a, b, half, most)
    return cells


def test_cells_equal_those_divided_one_by_one(spark):
    rng = np.random.default_rng(7)
    points = [(float(x), float(y), int(m), float(p)) for x, y, m, p in zip(
        np.concatenate([rng.normal(3.0, 0.7, 900), rng.uniform(-40, 70, 500), [32.0, -32.0, 0.0]]),
        np.concatenate([rng.normal(-2.0, 0.7, 900), rng.uniform(-40, 40, 500), [0.0, 32.0, -0.0]]),
        rng.integers(0, 2, 1403), rng.uniform(size=1403))]
    rows = [("p", 1, 1, m, p, m - p, x, y) for x, y, m, p in points] + [("p", 1, 1, 1, 0.5, 0.5, float("inf"), 0.0), ("p", 1, 1, 1, 0.5, 0.5, None, 0.0)]
    found = {(r["x"], r["y"], r["side"]): r for r in charts.adaptive_chart(spark.createDataFrame(rows, SCORED), most=25).collect()}
    want = {}
    for x in range(-64, 96, 32):
        for y in range(-64, 64, 32):
            want |= divided(points, x, y, 32, 25)
    assert set(found) == set(want) and len({k[2] for k in found}) > 3
    for cell, inside in want.items():
        r = found[cell]
        assert (r["attempts"], r["make_rate"], r["mean_pred"]) == (
            len(inside), pytest.approx(np.mean([p[2] for p in inside])), pytest.approx(np.mean([p[3] for p in inside])))
