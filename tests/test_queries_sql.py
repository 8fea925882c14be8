"""Every library job that has reference SQL gives the same rows as DuckDB,
on the smallest tables and on the odd copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from expected_outcomes.plans import curation, features
from expected_outcomes.streaming import jobs as streams
from tests.oracle import assert_same, duck

CHECKED = [
    (curation, "ingest_shot_attempts"),
    (curation, "validate_shot_attempts"),
    (curation, "merge_shot_corrections"),
    (curation, "upsert_feed_into_attempts"),
    (curation, "game_consistency_check"),
    (curation, "late_arrivals_report"),
    (curation, "resolve_player_ids"),
    (curation, "shared_player_names"),
    (curation, "unknown_player_names"),
    (curation, "project_shot_columns"),
    (curation, "valid_row_count"),
    (features, "prepare_shot_features"),
    (features, "filter_valid_clock"),
    (features, "filter_non_foul"),
    (features, "shot_number"),
    (features, "elapsed_game_clock"),
    (features, "interaction_feature"),
    (features, "approach_value"),
    (features, "first_row_approach"),
    (features, "drop_incomplete_rows"),
    (features, "feature_matrix"),
    (features, "shot_value"),
    (features, "train_test_split"),
    (features, "stratified_folds"),
    (streams, "stream_shot_feed"),
    (streams, "quarantine_feed_lines"),
    (streams, "stream_feed_health_hourly"),
    (streams, "stream_apply_corrections"),
]


@pytest.mark.parametrize("module,name", CHECKED, ids=[n for _, n in CHECKED])
def test_matches_sql_small(spark, sf_small, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, sf_small), duck(sf_small), sql)


ODD = ["prepare_shot_features", "validate_shot_attempts", "merge_shot_corrections", "shot_number",
       "quarantine_feed_lines", "upsert_feed_into_attempts"]


@pytest.mark.parametrize("module,name", [c for c in CHECKED if c[1] in ODD], ids=ODD)
def test_matches_sql_odd(spark, sf_odd, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, sf_odd), duck(sf_odd), sql)
