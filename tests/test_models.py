"""Model fits: the logistic optimum against an independent NumPy solve, and
properties of the forest, its tuning and its calibration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from expected_outcomes.operators import models, sampling
from expected_outcomes.plans import forest, logistic
from expected_outcomes.plans.features import NON_FOUL_PREPARED_SQL, non_foul_prepared
from expected_outcomes.schema import FEATURES
from tests.oracle import duck


def _newton(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    xa = np.column_stack([x, np.ones(len(x))])
    penalty = np.eye(xa.shape[1])
    penalty[-1, -1] = 0.0
    w = np.zeros(xa.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        g = penalty @ w + c * xa.T @ (p - y)
        h = penalty + c * (xa * (p * (1 - p))[:, None]).T @ xa
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def test_logistic_reaches_the_unique_optimum(spark, sf_small):
    rows = non_foul_prepared(spark, sf_small)
    fit = models.fit_logistic(rows)
    data = duck(sf_small).sql(NON_FOUL_PREPARED_SQL).fetchdf()
    want = _newton(data[FEATURES].to_numpy(float), data["outcome"].to_numpy(float))
    got = np.array(fit.coefficients + [fit.intercept])
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_newton_refinement_converges_from_a_far_start(spark, sf_small):
    rows = non_foul_prepared(spark, sf_small)
    data = duck(sf_small).sql(NON_FOUL_PREPARED_SQL).fetchdf()
    want = _newton(data[FEATURES].to_numpy(float), data["outcome"].to_numpy(float))
    far = [0.0] * len(FEATURES)
    far[FEATURES.index("distance")] = 2.0
    start = models.LogisticFit(list(FEATURES), far, -3.0)
    fit = models.newton_refine(rows, start, max_steps=60)
    got = np.array(fit.coefficients + [fit.intercept])
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_logistic_outputs(spark, sf_small):
    ranked = logistic.rank_coefficients(spark, sf_small).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, 15))
    coefs = [r["coefficient"] for r in ranked]
    assert coefs == sorted(coefs, reverse=True)
    assert all(len(r["odds_ratio_text"].split(".")[1]) == 10 for r in ranked)
    rows = logistic.logistic_metrics(spark, sf_small).collect()
    summary = [r for r in rows if r["bin"] is None][0]
    assert sum(r["n"] for r in rows if r["bin"] is not None) == summary["n"]


@pytest.fixture(scope="module")
def forest_fit(spark, sf_small):
    return forest.forest_on_tables(spark, sf_small, trees=30, depth=4)


def test_forest_probabilities_and_importances(spark, forest_fit):
    scored = forest.score_rows(forest_fit)
    stats = scored.agg(F.min("pred"), F.max("pred"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == forest_fit.rows.count()
    imp = models.feature_importances(spark, forest_fit.model).collect()
    assert len(imp) == 14 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)


def test_forest_is_repeatable(spark, sf_small, forest_fit):
    again = forest.forest_on_tables(spark, sf_small, trees=30, depth=4)
    a = {r["id"]: r["pred"] for r in forest.score_rows(forest_fit).select("id", "pred").collect()}
    b = {r["id"]: r["pred"] for r in forest.score_rows(again).select("id", "pred").collect()}
    assert a == b


def test_tuning_reports_every_point_and_picks_the_best(spark, forest_fit):
    train = forest_fit.rows.where(F.col("split") == "train")
    folded = sampling.stratified_folds(train)
    scores, best = models.tune_forest(folded, trees_grid=[5, 10], depth_grid=[2, 3], parallelism=2)
    rows = scores.collect()
    assert len(rows) == 4 and all(0 <= r["accuracy"] <= 1 for r in rows)
    top = sorted(rows, key=lambda r: (-r["accuracy"], r["depth"], r["trees"]))[0]
    picked = models.best_point(scores).first()
    assert (picked["trees"], picked["depth"]) == (top["trees"], top["depth"])
    assert best.stages[-1].getNumTrees == top["trees"]


def test_platt_calibration_stays_in_the_open_interval(spark, forest_fit):
    train = forest_fit.rows.where(F.col("split") == "train")
    test = forest_fit.rows.where(F.col("split") == "test")
    folded = sampling.stratified_folds(train)
    cal = models.sigmoid_calibrated(folded, test, trees=10, depth=3)
    stats = cal.agg(F.min("calibrated"), F.max("calibrated"), F.count(F.lit(1))).first()
    assert 0 < stats[0] <= stats[1] < 1
    assert stats[2] == test.count()


def test_unknown_model_type_is_rejected_first(spark):
    from expected_outcomes.plans.pipeline import run
    with pytest.raises(ValueError):
        run(spark, "/nonexistent", model_type="gbt")


def test_partial_grid_holds_the_given_value():
    assert forest._grid(300, None) == ([300], models.DEPTH_GRID)
    assert forest._grid(None, 4) == (models.TREE_GRID, [4])
