"""Matchup effects against a dense solution, their laws, and planted effects."""

from __future__ import annotations

import numpy as np
import pytest

from expected_outcomes.operators import matchups
from expected_outcomes.plans.matchups import hold_out_errors, matchup_effects_run
from expected_outcomes.sources.storage import run_folder

SCHEMA = "shooter string, defender string, offence string, defence string, split string, diff double"


def planted(spark, n=6000):
    draw = np.random.default_rng(3)
    sizes = dict(zip(matchups.ROLES, (12, 15, 4, 4)))
    effect = {role: draw.normal(0, 0.5, size) for role, size in sizes.items()}
    who = {role: draw.integers(0, size, n) for role, size in sizes.items()}
    diff = 0.2 + sum(effect[r][who[r]] for r in matchups.ROLES) + draw.normal(0, 0.5, n)
    rows = [(*(f"{r[:3]}{who[r][i]}" for r in matchups.ROLES), "test" if i % 5 == 0 else "train", float(diff[i])) for i in range(n)]
    return rows, effect, spark.createDataFrame(rows, SCHEMA)


def test_effects_equal_a_dense_solution_and_find_planted_ones(spark):
    rows, effect, frame = planted(spark)
    constant, table = matchups.fit_effects(frame, 20.0)
    found = {(r["role"], r["member"]): r["effect"] for r in table.collect()}
    keys = sorted(found)
    design = np.zeros((len(rows), len(keys) + 1))
    design[:, -1] = 1
    for i, row in enumerate(rows):
        for role, member in zip(matchups.ROLES, row):
            design[i, keys.index((role, member))] = 1
    penalty = np.diag([20.0] * len(keys) + [0.0])
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([r[-1] for r in rows]))
    assert np.allclose([*(found[k] for k in keys), constant], exact, atol=1e-9)
    for role in matchups.ROLES:
        true = effect[role] - effect[role].mean()
        assert np.corrcoef(true, [found[role, f"{role[:3]}{i}"] for i in range(len(true))])[0, 1] > 0.98
    errors = hold_out_errors(frame, 20.0).first()
    assert errors["attempts"] == len(rows) // 5
    assert errors["matchup_squared_error"] < 0.3 < errors["squared_error"]


def test_only_numbers_per_member_are_gathered(spark, monkeypatch):
    _, effect, frame = planted(spark)
    gathered, plain = [], type(frame).toPandas

    def counted(self):
        found = plain(self)
        gathered.append(len(found))
        return found

    monkeypatch.setattr(type(frame), "toPandas", counted)
    matchups.fit_effects(frame)
    assert 0 < max(gathered) <= 1 + sum(map(len, effect.values()))


def test_no_attempts_and_no_strength(spark):
    constant, table = matchups.fit_effects(spark.createDataFrame([], SCHEMA))
    assert constant == 0 and table.count() == 0
    with pytest.raises(ValueError, match="strength"):
        matchups.fit_effects(table, 0)


def test_members_come_from_side_and_schedule(spark):
    scored = spark.createDataFrame([(i, 1 if i < 6 else 2, None if i == 5 else "Ana", 0.5) for i in range(1, 8)],
                                   "id long, gameid long, player_name string, diff double")
    context = spark.createDataFrame([(1, "home", 7), (1, "home", 7), (2, "away", 8), (3, None, 7), (4, "home", None),
                                     (5, "home", 7), (6, "home", 7)], "shot_id long, side string, defender_id long")
    games = spark.createDataFrame([(1, "AAA", "BBB"), (1, "AAA", "BBB")], "gameid long, home_team string, away_team string")
    found = matchups.in_matchups(scored, context, games).select("id", *matchups.ROLES).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, "Ana", "7", "AAA", "BBB"), (2, "Ana", "8", "BBB", "AAA")]


def test_the_whole_run_keeps_its_laws(spark, sf_mid):
    out = run_folder(spark, "matchups")
    rows = matchup_effects_run(spark, sf_mid, trees=10, depth=3, out=out).toPandas()
    per_role = rows.groupby("role")
    assert set(per_role.groups) == set(matchups.ROLES) and per_role["attempts"].sum().nunique() == 1
    assert np.allclose(per_role["effect"].sum(), 0, atol=1e-9)
    attempts = spark.read.parquet(f"{out}/attempts")
    assert attempts.count() == per_role["attempts"].sum().iloc[0] == attempts.select("id").distinct().count()
    assert rows[rows["role"] != "defender"]["roster_name"].isna().all()
    assert spark.read.parquet(f"{out}/hold_out").first()["squared_error"] > 0
