"""The volume sketches against exact answers, within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from expected_outcomes.plans import volume
from expected_outcomes.sources.attempts import load_current_attempts


@pytest.fixture(scope="module")
def current(spark, sf_mid):
    return load_current_attempts(spark, sf_mid).select(
        "season", "player_name", "distance", "shottype", "qsp", "outcome").collect()


def near_quantile(value, values, q, error=0.01):
    """Whether the value has a rank within `error` of quantile q."""
    n = len(values)
    return (value in values and sum(v <= value for v in values) >= (q - error) * n
            and sum(v >= value for v in values) >= (1 - q - error) * n)


def test_distinct_shooters_are_within_five_percent(spark, sf_mid, current):
    names, attempts = defaultdict(set), Counter(r["season"] for r in current)
    for r in current:
        names[r["season"]].update({r["player_name"]} - {None})
    got = volume.approx_distinct_shooters_by_season(spark, sf_mid).collect()
    assert {r["season"]: r["attempts"] for r in got} == attempts
    for r in got:
        assert r["shooters"] == pytest.approx(len(names[r["season"]]), rel=0.05)


def test_distance_percentiles_are_within_a_hundredth_in_rank(spark, sf_mid, current):
    distances = defaultdict(list)
    for r in current:
        distances[r["season"]].append(r["distance"])
    got = volume.approx_distance_percentiles(spark, sf_mid).collect()
    assert {r["season"]: r["attempts"] for r in got} == {s: len(v) for s, v in distances.items()}
    for r in got:
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert near_quantile(r[name], distances[r["season"]], q)


def test_median_quality_by_shot_type_is_within_a_hundredth_in_rank(spark, sf_mid, current):
    groups = defaultdict(list)
    for r in current:
        if r["shottype"] is not None and r["qsp"] is not None:
            groups[r["shottype"]].append(r)
    got = volume.approx_quality_by_shot_type(spark, sf_mid).collect()
    assert {r["shottype"]: r["attempts"] for r in got} == {s: len(v) for s, v in groups.items()}
    for r in got:
        rows = groups[r["shottype"]]
        known = [x["outcome"] for x in rows if x["outcome"] is not None]
        assert r["make_rate"] == pytest.approx(sum(known) / len(known))
        assert near_quantile(r["qsp_median"], [x["qsp"] for x in rows], 0.5)


def test_high_volume_shooters_are_all_found(spark, sf_mid, current):
    counts = Counter((r["season"], r["player_name"]) for r in current if r["player_name"] is not None)
    totals = Counter()
    for (season, _), n in counts.items():
        totals[season] += n
    got = {(r["season"], r["player_name"]): r for r in volume.approx_high_volume_shooters(spark, sf_mid).collect()}
    assert {k for k, n in counts.items() if n > 0.01 * totals[k[0]]} <= set(got)
    assert all(counts[k] > 0.005 * totals[k[0]] for k in got)
    for k, r in got.items():
        assert (r["attempts"], r["season_share"]) == (counts[k], pytest.approx(counts[k] / totals[k[0]]))
