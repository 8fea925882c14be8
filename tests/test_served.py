"""Stored models: parts of a probability, versions, and feed attempts scored without fitting."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from expected_outcomes.operators import models
from expected_outcomes.operators.explain import Forest
from expected_outcomes.operators.prepare import prepare_features
from expected_outcomes.plans import curation, forest, served
from expected_outcomes.schema import FEATURES
from expected_outcomes.sources import models as store_of
from expected_outcomes.streaming import jobs

SMALL = {"trees": 7, "depth": 4}


def test_parts_of_a_forest_worked_out_by_hand():
    # Tree 0 splits on feature 0 at 5, then its left side on feature 1 at 2. Tree 1 is a leaf.
    nodes = pd.DataFrame(
        [(0, 0, 0.5, 1, 4, 0, 5.0), (0, 1, 0.7, 2, 3, 1, 2.0), (0, 2, 0.9, -1, -1, -1, None), (0, 3, 0.6, -1, -1, -1, None),
         (0, 4, 0.2, -1, -1, -1, None), (1, 0, 0.4, -1, -1, -1, None)],
        columns=["tree", "node", "value", "left", "right", "feature", "threshold"])
    found = Forest(nodes.sample(frac=1, random_state=3), 3)
    assert found.base == pytest.approx(0.45)
    parts = found.parts(np.array([[5.0, 2.0, 9.0], [5.0, 2.1, 9.0], [5.1, 0.0, 9.0]]))
    assert np.allclose(parts, [[0.1, 0.1, 0], [0.1, -0.05, 0], [-0.15, 0, 0]])


@pytest.fixture(scope="module")
def explained(spark, sf_small, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    return served.explain_make_probability(spark, sf_small, **SMALL, store=store).toPandas(), store


def test_parts_add_up_to_the_probability_of_every_attempt(spark, sf_small, explained):
    found, _ = explained
    parts = [f"by_{f}" for f in FEATURES]
    assert list(found.columns) == ["id", "base", *parts, "pred"]
    assert np.abs(found["base"] + found[parts].sum(axis=1) - found["pred"]).max() < 1e-9
    assert found["base"].nunique() == 1 and (found[parts].abs().sum() > 0).any()
    again = forest.score_rows(forest.forest_on_tables(spark, sf_small, **SMALL)).select("id", "pred").toPandas()
    assert found[["id", "pred"]].sort_values("id").reset_index(drop=True).equals(again.sort_values("id").reset_index(drop=True))


def test_attempts_with_equal_features_get_equal_parts(spark, explained):
    _, store = explained
    row = {f: 1.0 for f in FEATURES} | {"player_name": "x", "split": "train"}
    twice = spark.createDataFrame([row | {"id": 1}, row | {"id": 2}])
    a, b = served.explain_attempts(twice, store, "v1").orderBy("id").collect()
    assert a[1:] == b[1:]


def test_versions_are_kept_and_never_overwritten(spark, explained):
    _, store = explained
    model = store_of.load_model(spark, store, "v1")
    assert store_of.save_model(model, store) == "v2"
    assert store_of.versions(spark, store) == ["v1", "v2"]
    with pytest.raises(Exception):
        store_of.save_model(model, store, "v1")
    # A save that broke off before its end is no version.
    model.write().save(f"{store}/v3/model")
    assert store_of.versions(spark, store) == ["v1", "v2"]
    with pytest.raises(ValueError):
        store_of.load_model(spark, store, "v3")


@pytest.fixture(scope="module")
def fed(spark, sf_small, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("fed"))
    return served.saved_model_feed_run(spark, sf_small, **SMALL, store=store).toPandas(), store


def test_feed_attempts_are_numbered_with_those_of_the_batch(spark, sf_small, fed):
    found, _ = fed
    merged = curation.upsert_feed_into_attempts(spark, sf_small)
    rows = prepare_features(merged, ("origin",)).where("origin = 'feed'").select("id", "shotnumber").toPandas()
    assert len(found) and dict(zip(found["id"], found["shotnumber"])) == dict(zip(rows["id"], rows["shotnumber"]))
    assert found["pred"].between(0, 1).all() and set(found["model_version"]) == {"v1"}


def test_a_stored_version_scores_again_without_fitting(spark, sf_small, fed, monkeypatch):
    found, store = fed
    monkeypatch.setattr(models, "fit_forest", None)
    again = served.saved_model_feed_run(spark, sf_small, store=store, version="v1").toPandas()
    assert again.sort_values("id").reset_index(drop=True).equals(found.sort_values("id").reset_index(drop=True))


def test_a_feed_copy_of_a_batch_attempt_gets_its_probability(spark, sf_small, fed):
    _, store = fed
    batch = forest.prepared_attempts(spark, sf_small)
    game = batch.groupBy("gameid").count().orderBy(F.desc("count"), "gameid").first()["gameid"]
    attempts = curation.src.load_current_attempts(spark, sf_small).where(F.col("gameid") == game)
    copied = served.score_feed_attempts(spark, attempts.withColumn("origin", F.when(F.col("id") % 3 == 0, "feed").otherwise("batch")), store, "v1")
    want = models.forest_probability(store_of.load_model(spark, store, "v1"), batch.where(F.col("gameid") == game))
    expected = {r["id"]: r["pred"] for r in want.collect()}
    got = {r["id"]: r["pred"] for r in copied.collect()}
    assert got == {i: p for i, p in expected.items() if i % 3 == 0} and got


def test_arriving_records_are_numbered_with_the_stored_attempts_of_their_games(spark, sf_small, fed):
    _, store = fed
    model = store_of.load_model(spark, store, "v1")
    attempts = curation.src.load_current_attempts(spark, sf_small)
    records = attempts.where("gameid % 2 = 0 and id % 5 = 0")
    want = {r["id"]: r["pred"] for r in models.forest_probability(
        model, forest.prepared_attempts(spark, sf_small).where("gameid % 2 = 0 and id % 5 = 0")).collect()}
    assert {r["id"]: r["pred"] for r in jobs.forest_scorer(model, attempts)(records).collect()} == want
    # Alone, later shots would count as first ones.
    assert {r["id"]: r["shotnumber"] for r in jobs.forest_scorer(model)(records).collect()} != {
        r["id"]: r["shotnumber"] for r in jobs.forest_scorer(model, attempts)(records).collect()}
