"""The ten-row edge fixture: clock limits, fouls, overtime, ties, null keys
and bin edges, with probabilities given by the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from expected_outcomes.operators import summaries
from expected_outcomes.operators.prepare import non_foul, valid_clock, with_derived_features, with_shot_number
from expected_outcomes.schema import ATTEMPT_SCHEMA

# id, player, gameid, period, endgameclock, shotclock, three, fouled, outcome, shottype, pred
EDGE_ROWS = [
    (1, "A", 1, 1, 700.0, 24.0, 0, 0, 1, "layup", 0.75),
    (2, "A", 1, 1, 650.0, None, 0, 0, 0, "layup", 0.5),
    (3, "A", 1, 2, 600.0, 10.0, 0, 1, 0, "layup", 0.625),
    (4, "A", 1, 4, 0.0, 5.0, 1, 0, 1, "jumper", 0.25),
    (5, "A", 1, 5, 300.0, 12.0, 1, 0, 0, "jumper", 0.2),
    (6, "B", 1, 1, 500.0, 24.5, 0, 0, 1, "layup", 0.5),
    (7, "B", 1, 1, 400.0, 0.0, 0, 1, 1, "layup", 0.5),
    (8, "B", 2, 3, 360.0, -1.0, 1, 0, 0, "jumper", 0.4),
    (9, None, 2, 1, 720.0, 20.0, 0, 0, 1, None, 1.0),
    (10, "B", 2, 3, 360.0, 8.0, 0, 0, 0, "jumper", 0.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    dates = {1: dt.date(2024, 1, 1), 2: dt.date(2024, 1, 2)}
    rows = []
    for (i, player, game, period, clock, shotclock, three, fouled, outcome, shottype, pred) in EDGE_ROWS:
        base = {f.name: None for f in ATTEMPT_SCHEMA.fields}
        base.update(id=i, player_name=player, gameid=game, period=period, endgameclock=clock,
                    shotclock=shotclock, three=three, fouled=fouled, outcome=outcome, shottype=shottype,
                    game_date=dates[game], season=2024, distance=10.0, closestdefdist=3.0,
                    locationx=5.0, locationy=5.0, contested=1, dribblesbefore=1, shooterspeed=2.0,
                    shootervelangle=0.0, closestdefapproach="[4, 3, 2, 1]",
                    ingested_at=dt.datetime(2024, 1, 3))
        rows.append(tuple(base[f.name] for f in ATTEMPT_SCHEMA.fields) + (pred,))
    schema = T.StructType(ATTEMPT_SCHEMA.fields + [T.StructField("pred", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_clock_filter(edge):
    assert _ids(valid_clock(edge)) == [1, 3, 4, 5, 7, 8, 9, 10]
    assert _ids(non_foul(valid_clock(edge))) == [1, 4, 5, 7, 8, 9, 10]


def test_elapsed_clock_and_shot_number(edge):
    rows = with_derived_features(with_shot_number(valid_clock(edge))).orderBy("id").collect()
    assert [r["totalgameclock"] for r in rows] == [20, 840, 2880, 3300, 320, 1800, 0, 1800]
    assert [r["shotnumber"] for r in rows] == [1, 2, 3, 4, 1, 1, 1, 2]


def _scored(edge):
    return summaries.with_residual(valid_clock(edge))


def test_leaderboards(edge):
    all_rows = _scored(edge)
    board = {r[0]: (r[1], round(r[2], 6)) for r in summaries.player_leaderboard(all_rows).collect()}
    assert board == {"B": (3, -0.066667), "A": (4, 0.225)}
    board = {r[0]: (r[1], round(r[2], 6)) for r in summaries.player_leaderboard(non_foul(all_rows)).collect()}
    assert board == {"B": (3, -0.066667), "A": (3, 0.716667)}
    types = {r[0]: (r[1], round(r[2], 6)) for r in summaries.shot_type_summary(non_foul(all_rows)).collect()}
    assert types == {"jumper": (4, 0.2125), "layup": (2, 0.625)}


def test_ranked_leaderboard_orders_worst_first(edge):
    ranked = summaries.rank_players(summaries.player_leaderboard(non_foul(_scored(edge)))).collect()
    assert [(r["position"], r["player_name"]) for r in ranked] == [(1, "B"), (2, "A")]


def test_population_summaries(edge):
    rows = {(r["population"], r["kind"], r["group"]): (r["attempts"], round(r["mean"], 6))
            for r in summaries.population_summaries(_scored(edge)).collect()}
    assert rows[("all", "player", "A")] == (4, 0.225)
    assert rows[("non_foul", "player", "A")] == (3, 0.716667)
    assert rows[("non_foul", "shottype", "jumper")] == (4, 0.2125)
    assert all(k[2] is not None for k in rows)


def test_foul_impact_and_top_performers(edge):
    scored = _scored(edge)
    impact = {r["player_name"]: r for r in summaries.foul_impact(scored).collect()}
    assert impact["A"]["attempts_all"] == 4 and impact["A"]["attempts_non_foul"] == 3
    assert round(impact["A"]["change"], 6) == round(0.716667 - 0.225, 6)
    board = summaries.player_leaderboard(non_foul(scored))
    top = summaries.top_performers(board, min_attempts=1, k=1).collect()
    assert {(r["side"], r["rank"], r["player_name"]) for r in top} == {("best", 1, "A"), ("worst", 1, "B")}
    assert summaries.top_performers(board, min_attempts=10, k=5).count() == 0
