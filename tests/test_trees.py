"""Forests grown from counts: exact splits, and smaller forests within larger ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from expected_outcomes.operators import models, trees
from expected_outcomes.schema import FEATURES

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def made(spark):
    """Made-up rows whose label depends on `a` and, less, on `b`."""
    draw = np.random.default_rng(5)
    x = draw.integers(0, 20, (3000, 3)).astype(float)
    label = draw.random(3000) < 0.2 + 0.5 * (x[:, 0] > 7) + 0.2 * (x[:, 1] > 11)
    rows = [(i, *map(float, r), int(y), i % 5) for i, (r, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, label int, fold int").cache()


def test_every_node_has_its_best_split(spark, made):
    grown = trees.grow(made, COLUMNS, 3, 2, 7, tried=3)
    rows = made.selectExpr(*COLUMNS, "label", "cast(label as tinyint) as y", "id").toPandas()
    key = made.selectExpr("xxhash64(7, a, b, c, cast(label as int), id) as k").toPandas()["k"].to_numpy().view(np.uint64)
    times = trees._times(key, 3)
    assert abs(times.mean() - 1) < 0.05 and abs(times.var() - 1) < 0.1
    for tree in range(3):
        w, y = times[tree].astype(float), rows["label"].to_numpy()
        assert grown.rows[tree, 0] == w.sum() and grown.hits[tree, 0] == (w * y).sum()

        def left_over(inside):
            n = w[inside].sum()
            return n * (p := (w * y)[inside].sum() / n) * (1 - p) if n else 0.0

        everything = np.ones(len(rows), bool)
        least = min(left_over(s) + left_over(~s) for f in COLUMNS for cut in np.arange(0.5, 19)
                    if (s := rows[f].to_numpy() <= cut) is not None)
        assert grown.gain[tree, 0] * w.sum() == pytest.approx(left_over(everything) - least)
        side = rows[COLUMNS[grown.feature[tree, 0]]].to_numpy() <= grown.bounds[grown.feature[tree, 0]][grown.cut[tree, 0]]
        assert grown.rows[tree, 1] == w[side].sum() and grown.hits[tree, 2] == (w * y)[~side].sum()


def test_a_forest_holds_the_smaller_and_flatter_ones_whatever_the_layout(made):
    large = trees.grow(made, COLUMNS, 6, 4, 7, tried=1)
    small = trees.grow(made.repartition(5), COLUMNS, 4, 2, 7, tried=1, partitions=3)
    for name in ("feature", "cut", "gain"):
        assert (getattr(large, name)[:4, :3] == getattr(small, name)).all()
    assert (large.rows[:4, :7] == small.rows).all() and (large.hits[:4, :7] == small.hits).all()


def test_grid_accuracy_is_that_of_each_fitted_forest(made):
    train, held = made.where("fold != 0"), made.where("fold = 0")
    grown = trees.grow(train, COLUMNS, 5, 3, 7, tried=1)
    found = trees.grid_accuracy(held, COLUMNS, grown, [2, 5], [1, 3])
    for (size, depth), accuracy in found.items():
        model = models.fit_forest(train, size, depth, 7, COLUMNS, "label")
        scored = models.forest_probability(model, held).selectExpr("avg(cast((pred > 0.5) = (label = 1) as double))").first()[0]
        assert accuracy == pytest.approx(scored)


def test_all_rows_of_all_trees_find_their_nodes_at_once():
    draw = np.random.default_rng(3)
    x, feature, cut = draw.integers(0, 32, (4, 500)), draw.integers(0, 4, (6, 15)), draw.integers(0, 33, (6, 15))
    for level in range(5):
        found = trees._level_nodes(x.astype(np.uint8), feature, cut, level)
        for tree in range(6):
            wanted = np.zeros(500, int)
            for _ in range(level):
                wanted = 2 * wanted + 1 + (x[feature[tree][wanted], np.arange(500)] > cut[tree][wanted])
            assert (found[tree] == wanted - (2 ** level - 1)).all()


def test_binned_rows_are_stored_in_blocks(made, monkeypatch):
    monkeypatch.setattr(trees, "STEP_ROWS", 700)
    rows, bounds = made.coalesce(1), [np.arange(0.5, 19), np.array([3.5, 9.5]), np.array([])]
    blocks = trees.binned(rows, COLUMNS, bounds, ["id"]).toArrow()
    assert blocks.num_rows <= 6
    found = [np.concatenate(x, -1) for x in zip(*trees._arrays(blocks.to_batches(), bounds, id=np.int64))]
    wanted = rows.toPandas()
    assert (found[1] == wanted["id"]).all()
    for bins, column, bound in zip(found[0], COLUMNS, bounds):
        assert (bins == np.searchsorted(bound, wanted[column])).all()


def test_many_rows_at_once_get_the_probabilities_of_the_stored_model(made):
    model = models.fit_forest(made, 9, 4, 7, COLUMNS, "label")
    stored = PipelineModel(model.stages)
    both = models.forest_probability(stored, models.forest_probability(model, made, "at_once"))
    assert both.where("at_once = pred").count() == 3000
    # Asked for twice, each row is still scored once.
    plan = models.forest_probability(model, made).where("pred > 0.1").selectExpr("pred + 1", "pred * 2")
    assert plan._jdf.queryExecution().executedPlan().toString().count("of_batch(") == 1


def test_calibration_scores_held_rows_once(made, monkeypatch):
    seen, fit_sigmoid = [], models.fit_sigmoid
    monkeypatch.setattr(models, "fit_sigmoid", lambda scored, score: seen.append(scored) or fit_sigmoid(scored, score))
    rows = made.where("fold < 2").selectExpr("id", "fold", "label as outcome", *(f"a + {i} * b as {f}" for i, f in enumerate(FEATURES)))
    found = models.sigmoid_calibrated(rows, made.selectExpr("id", *(f"a + {i} * b as {f}" for i, f in enumerate(FEATURES))), 2, 2, k=2)
    assert found.where("calibrated between 0 and 1").count() == 3000
    # Fitting reads its rows several times, so it should get stored scores.
    assert len(seen) == 2 and not any("of_batch" in s._jdf.queryExecution().toString() for s in seen)


def test_missing_values_and_missing_rows_are_refused(spark, made):
    with pytest.raises(ValueError, match="no training rows"):
        trees.grow(made.where("false"), COLUMNS, 2, 2, 7, tried=1)
    with pytest.raises(Exception, match="null or not a number"):
        trees.grow(made.selectExpr("id", "a", "b", "if(id = 3, null, c) as c", "label"), COLUMNS, 2, 2, 7, tried=1)
