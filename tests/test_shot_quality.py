"""Shot quality by season, the defender-approach report and the calibrated
leaderboard: the operators against brute-force Python over small hand-built
rows, and the whole jobs against the counts they must keep."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import approach_closing
from expected_outcomes.operators import sampling, summaries
from expected_outcomes.plans import features, forest
from tests.oracle import rows_of, same_value

# Made-up scored attempts: a player over two seasons, names that differ only
# in case or a trailing space, a null name, and a lone attempt.
SCORED = [
    ("Ana", 2020, 1, 0.6, 0.8),
    ("Ana", 2020, 0, 0.4, -0.8),
    ("Ana", 2021, 1, 0.5, 1.5),
    ("ana", 2021, 0, 0.3, -0.6),
    ("Ana ", 2021, 1, 0.9, 0.2),
    (None, 2021, 1, 0.5, 1.0),
    ("Bo", 2019, 0, 0.25, -0.5),
]

# Made-up approach lists: exact bin edges, a defender moving away, short,
# empty, unreadable and missing lists.
APPROACHES = [
    ("[5.0, 4.5, 4.0, 3.0, 2.0]", 1, 0.5),    # closed 2.0: bin 2.0
    ("[5.0, 4.0, 3.5, 3.01]", 0, 0.4),        # 1.99: bin 1.0
    ("[3.0, 3.0, 3.0, 3.0]", 1, 0.7),         # 0.0: bin 0.0
    ("[3.0, 3.2, 3.4, 3.5]", 0, 0.6),         # -0.5: bin -1.0
    ("[4.0,3.0,2.5,2.0]", 1, 0.3),            # 2.0 without spaces
    ("[1.0, 2.0]", 0, 0.5),                   # too short: null bin
    ("[]", 1, 0.5),
    ("[a, b, c, d]", 0, 0.2),
    (None, 1, 0.8),
]


def test_shot_quality_by_season_matches_brute_force(spark):
    df = spark.createDataFrame(SCORED, "player_name string, season int, outcome int, pred double, diff double")
    got = summaries.shot_quality_by_season(df).collect()
    groups = defaultdict(list)
    for name, season, outcome, pred, diff in SCORED:
        if name is not None:
            groups[(name, season)].append((outcome, pred, diff))
    expected = []
    for (name, season), rows in groups.items():
        n = len(rows)
        make_rate = sum(r[0] for r in rows) / n
        mean_pred = sum(r[1] for r in rows) / n
        expected.append((name, season, n, make_rate, mean_pred, sum(r[2] for r in rows) / n,
                         make_rate - mean_pred))
    a, b = rows_of([tuple(r) for r in got]), rows_of(expected)
    assert len(a) == len(b) == 5
    assert all(same_value(x, y) for x, y in zip(a, b))


def _closing(text):
    if text is None:
        return None
    items = text.strip("[]").replace(" ", "").split(",")
    if len(items) < 4:
        return None
    try:
        first, fourth = float(items[0]), float(items[3])
    except ValueError:
        return None
    return first - fourth


def test_approach_effect_matches_brute_force(spark):
    df = (spark.createDataFrame(APPROACHES, "closestdefapproach string, outcome int, pred double")
          .withColumn("diff", (F.col("outcome") - F.col("pred")) * 2)
          .withColumn("approach_closing", approach_closing()))
    got = summaries.approach_effect(df).collect()
    groups = defaultdict(list)
    for text, outcome, pred in APPROACHES:
        closing = _closing(text)
        edge = None if closing is None else float(math.floor(closing))
        groups[edge].append((outcome, pred, (outcome - pred) * 2))
    expected = [(edge, len(rows), sum(r[0] for r in rows), sum(r[0] for r in rows) / len(rows),
                 sum(r[1] for r in rows) / len(rows), sum(r[2] for r in rows) / len(rows))
                for edge, rows in groups.items()]
    a, b = rows_of([tuple(r) for r in got]), rows_of(expected)
    assert [r[0] for r in a] == [-1.0, 0.0, 1.0, 2.0, None]
    assert len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))


def test_added_jobs_count_every_non_foul_attempt(spark, sf_small):
    non_foul = features.non_foul_prepared(spark, sf_small)
    n = non_foul.count()
    named = non_foul.where(F.col("player_name").isNotNull()).count()

    effect = forest.defender_approach_effect(spark, sf_small).collect()
    assert sum(r["attempts"] for r in effect) == n
    assert all(0.0 <= r["mean_pred"] <= 1.0 for r in effect)

    quality = forest.shot_quality_by_season(spark, sf_small).collect()
    assert sum(r["attempts"] for r in quality) == named
    assert all(0.0 <= r["mean_pred"] <= 1.0 and 0.0 <= r["make_rate"] <= 1.0 for r in quality)


# Made-up hold-out rows: a tie in raw mean diff broken by name, a null name,
# and calibration that reverses two players.
CALIBRATED = [
    ("Ana", 1, 0, 0.5, 0.6),
    ("Ana", 0, 1, 0.5, 0.2),
    ("Bo", 1, 0, 0.5, 0.9),
    ("Bo", 0, 0, 0.5, 0.1),
    ("Cy", 0, 0, 0.75, 0.5),
    (None, 1, 1, 0.1, 0.1),
]


def test_calibrated_leaderboard_matches_brute_force(spark):
    df = spark.createDataFrame(CALIBRATED, "player_name string, outcome int, three int, raw double, calibrated double")
    got = {r["player_name"]: tuple(r)[1:] for r in summaries.calibrated_leaderboard(df).collect()}
    groups = defaultdict(list)
    for name, outcome, three, raw, cal in CALIBRATED:
        if name is not None:
            groups[name].append(((outcome - raw) * (three + 2), (outcome - cal) * (three + 2)))
    means = {n: (len(v), sum(a for a, _ in v) / len(v), sum(b for _, b in v) / len(v)) for n, v in groups.items()}
    raw_order = sorted(means, key=lambda n: (means[n][1], n))
    cal_order = sorted(means, key=lambda n: (means[n][2], n))
    for name, (n, mean_raw, mean_cal) in means.items():
        pr, pc = raw_order.index(name) + 1, cal_order.index(name) + 1
        assert same_value(got[name], (n, mean_raw, mean_cal, pr, pc, pc - pr))
    assert set(got) == {"Ana", "Bo", "Cy"}


def test_calibrated_leaderboard_job_ranks_every_hold_out_player(spark, sf_small):
    non_foul = features.non_foul_prepared(spark, sf_small)
    test = sampling.train_test_split(non_foul).where(F.col("split") == "test")
    named = test.where(F.col("player_name").isNotNull()).count()
    rows = forest.calibrated_player_leaderboard(spark, sf_small).collect()
    assert sum(r["attempts"] for r in rows) == named
    n = len(rows)
    assert sorted(r["position_raw"] for r in rows) == list(range(1, n + 1))
    assert sorted(r["position_calibrated"] for r in rows) == list(range(1, n + 1))
    assert all(r["position_change"] == r["position_calibrated"] - r["position_raw"] for r in rows)
