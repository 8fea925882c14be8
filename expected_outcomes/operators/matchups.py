"""What the shooter, the nearest defender and both teams each add to an attempt."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import discard, materialize

ROLES = ("shooter", "defender", "offence", "defence")
#: How many attempts at the mean an effect is pulled in by.
STRENGTH = 50.0


def in_matchups(scored: DataFrame, context: DataFrame, games: DataFrame) -> DataFrame:
    """The scored attempts whose four members are known, with a column for each role.

    `context` gives the shooter's side and the nearest defender, `games` the teams at
    the time. Rows that repeat an attempt's context or a game count once.
    """
    sides = context.select(F.col("shot_id").alias("id"), "side", F.col("defender_id").cast("string").alias("defender"))
    sides = sides.where("side in ('home', 'away') and defender is not null").groupBy("id").agg(
        F.min(F.struct("side", "defender")).alias("_context")).select("id", "_context.*")
    teams = games.groupBy("gameid").agg(F.min(F.struct("home_team", "away_team")).alias("_teams")).select("gameid", "_teams.*")
    home = F.col("side") == "home"
    rows = scored.join(sides, "id").join(teams, "gameid").withColumns({
        "shooter": F.col("player_name"), "offence": F.when(home, F.col("home_team")).otherwise(F.col("away_team")),
        "defence": F.when(home, F.col("away_team")).otherwise(F.col("home_team"))})
    return rows.dropna(subset=[*ROLES, "diff"]).select(*scored.columns, *ROLES)


def fit_effects(rows: DataFrame, strength: float = STRENGTH) -> tuple[float, DataFrame]:
    """A constant, and one effect per role and member, that together come nearest to
    each attempt's `diff`: least squares plus `strength` times the squared effects.

    Attempts are summed per four members that met. Those sums stay with the executors;
    only numbers per member are gathered. Returns (constant, table of role, member,
    attempts, effect); without rows the constant is 0 and the table empty.
    """
    if strength <= 0:
        raise ValueError("strength must be above 0")
    met = materialize(rows.groupBy(*ROLES).agg(F.count("*").alias("n"), F.sum("diff").alias("diff")), "matchups")
    each = F.inline(F.array(*(F.struct(F.lit(role).alias("role"), F.col(role).alias("member")) for role in ROLES)))
    members = met.select("n", "diff", each).groupBy("role", "member").agg(F.sum("n").alias("n"), F.sum("diff").alias("diff"))
    # The constant is unknown 0.
    members = materialize(members.withColumn("place", F.row_number().over(Window.orderBy("role", "member"))), "members")
    own = members.toPandas().sort_values("place")
    placed = met
    for role in ROLES:
        placed = placed.join(members.where(F.col("role") == role).select(
            F.col("member").alias(role), F.col("place").alias(f"_{role}")), role)
    placed = placed.select(*(f"_{role}" for role in ROLES), "n").persist()
    n, target, first = own["n"].to_numpy(float), own["diff"].to_numpy(float), (own["role"] == ROLES[0]).to_numpy()
    try:
        solved = _solve(placed, np.concatenate([[0.0], np.full(len(n), strength)]), np.concatenate([[n[first].sum()], n]),
                        np.concatenate([[target[first].sum()], target]))
    finally:
        placed.unpersist()
        discard(met, members)
    table = own[["role", "member"]].assign(attempts=own["n"].astype("int64"), effect=solved[1:])
    return float(solved[0]), rows.sparkSession.createDataFrame(
        list(table.itertuples(index=False, name=None)), "role string, member string, attempts long, effect double")


def _met_sums(placed: DataFrame, effects: np.ndarray) -> np.ndarray:
    """Per unknown, the sum over its attempts of what `effects` add up to in them."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(effects))
        for batch in batches:
            *places, n = (column.to_numpy() for column in batch.columns)
            value = n * (effects[0] + sum(effects[place] for place in places))
            total[0] += value.sum()
            for place in places:
                total += np.bincount(place, value, len(total))
        known = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": known, "value": total[known]})

    found = placed.mapInArrow(of_task, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(len(effects))
    sums[found["place"].to_numpy(int)] = found["value"]
    return sums


def _solve(placed: DataFrame, penalty: np.ndarray, attempts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the equations of the least squares by conjugate gradients scaled with their
    diagonal; each step is one pass over the members that met."""
    found, rest, scale = np.zeros(len(target)), target.copy(), np.maximum(penalty + attempts, 1.0)
    step = rest / scale
    energy = rest @ step
    enough = 1e-24 * energy
    for _ in range(20 * len(target)):
        if energy <= enough:
            break
        ahead = penalty * step + _met_sums(placed, step)
        length = energy / (step @ ahead)
        found, rest = found + length * step, rest - length * ahead
        scaled = rest / scale
        before, energy = energy, rest @ scaled
        step = scaled + energy / before * step
    return found


def with_matchup_diff(rows: DataFrame, constant: float, effects: DataFrame) -> DataFrame:
    """Add `matchup_diff`, the part of `diff` that the members explain. Members
    without an effect are taken as average."""
    total = F.lit(constant)
    for role in ROLES:
        own = effects.where(F.col("role") == role).select(F.col("member").alias(role), F.col("effect").alias(f"_{role}"))
        rows, total = rows.join(own, role, "left"), total + F.coalesce(F.col(f"_{role}"), F.lit(0.0))
    return rows.withColumn("matchup_diff", total).drop(*(f"_{role}" for role in ROLES))
