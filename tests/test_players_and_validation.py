"""Player effects, fouls drawn, model comparison and back-test: operators against
plain Python over made-up rows, whole jobs against what must hold for them."""

from __future__ import annotations

import math
import threading
from statistics import fmean

import pytest
from expected_outcomes.operators.sampling import train_test_split
from expected_outcomes.plans import features, forest, logistic
from expected_outcomes.sources.attempts import load_current_attempts

# Made-up points above expectation; names differ in case, one is missing.
DIFFS = {"Ana": [1.2, 0.8, 1.1, 0.9], "ana": [-0.9, -1.3], "Bo": [0.1], "Cy": [-0.2, 0.3, 0.0], None: [9.0]}


def plain_effects(diffs):
    """The random-effects formulas, written out."""
    n = sum(map(len, diffs.values()))
    k = len(diffs)
    mean = sum(map(sum, diffs.values())) / n
    w = sum((d - fmean(v)) ** 2 for v in diffs.values() for d in v) / (n - k)
    between = sum(len(v) * (fmean(v) - mean) ** 2 for v in diffs.values())
    b = max(0.0, (between - (k - 1) * w) / (n - sum(len(v) ** 2 for v in diffs.values()) / n))
    share = {p: len(v) * b / (len(v) * b + w) if b else 0.0 for p, v in diffs.items()}
    return {p: (len(v), fmean(v), share[p], share[p] * (fmean(v) - mean)) for p, v in diffs.items()}


def scored(spark, diffs):
    return spark.createDataFrame([(p, d) for p, v in diffs.items() for d in v], "player_name string, diff double")


def test_model_jobs_give_the_same_from_raw_and_prepared_tables(spark, sf_small, tmp_path):
    features.prepare_shot_features(spark, sf_small, out=str(tmp_path))
    prepared = spark.read.parquet(f"{tmp_path}/prepared")
    raw = spark.read.parquet(f"{sf_small}/shot_attempts.parquet")
    runs = [forest.forest_expected_points_run(spark, sf_small, 5, 3, out=str(tmp_path / name), attempts=table)
            for name, table in (("folder", None), ("raw", raw), ("stored", prepared))]
    first, *others = [sorted(map(tuple, run.collect())) for run in runs]
    assert all(other == first for other in others)
    odds = [logistic.logistic_odds_run(spark, sf_small, out=str(tmp_path / f"odds{i}"), attempts=table)
            .orderBy("feature").collect() for i, table in enumerate((None, prepared))]
    assert [r["coefficient"] for r in odds[0]] == pytest.approx([r["coefficient"] for r in odds[1]], abs=1e-9)
