"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import duckdb
import pytest

from expected_outcomes.functions.columns import (
    elapsed_game_clock, hard_label, hash_key, list_item, nan_to_null, points_residual,
    probability_bin, shot_value)

APPROACH_CASES = [
    ("[9, 8, 7, 6.5, 5]", 6.5),
    ("[1,2,3,4]", 4.0),
    ("1, 2, 3, -4", -4.0),
    ("[1, 2]", None),
    ("[]", None),
    ("[1, 2, 3, x]", None),
    ("[1, 2, 3, nan]", None),
    ("[1, 2, 3, Infinity, 5]", None),
    ("[[1, 2, 3, 4]]", 4.0),
    ("[1,\t2, 3, 4]", 4.0),
    ("", None),
    (None, None),
]


def test_list_item_parses_fourth_item(spark):
    df = spark.createDataFrame(APPROACH_CASES, "text string, expected double")
    got = df.select("expected", list_item("text", 3).alias("value")).collect()
    for row in got:
        assert row["value"] == row["expected"]


def test_elapsed_clock_counts_every_period_as_720(spark):
    df = spark.createDataFrame([(1, 700.0), (4, 0.0), (5, 300.0), (7, 0.0)], "period int, endgameclock double")
    got = [r[0] for r in df.select(elapsed_game_clock()).collect()]
    assert got == [20.0, 2880.0, 3300.0, 5040.0]


def test_probability_bins_are_right_closed(spark):
    values = [0.0, 0.2, 0.2000001, 0.4, 0.6, 0.6000000000000001, 0.61, 0.8, 1.0, None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(probability_bin("p")).collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 4, None]


def test_hard_label_needs_strictly_more_than_half(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (0.0,), (None,)], "p double")
    assert [r[0] for r in df.select(hard_label("p")).collect()] == [0, 1, 0, None]


def test_residual_weights_threes(spark):
    df = spark.createDataFrame([(1, 0.25, 1), (0, 0.5, 0)], "outcome int, pred double, three int")
    got = [r[0] for r in df.select(points_residual()).collect()]
    assert got == [2.25, -1.0]
    assert [r[0] for r in df.select(shot_value()).collect()] == [3, 2]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5, None]


@pytest.mark.parametrize("seed", [0, 1, 17])
def test_hash_key_matches_sql_md5(spark, seed):
    ids = [1, 42, 1000000037242, -5]
    got = {r["id"]: r["h"] for r in spark.createDataFrame([(i,) for i in ids], "id bigint")
           .select("id", hash_key("id", seed).alias("h")).collect()}
    con = duckdb.connect()
    for i in ids:
        want = con.sql(f"SELECT CAST('0x' || substr(md5('{i}:{seed}'), 1, 8) AS BIGINT)").fetchall()[0][0]
        assert got[i] == want


def test_hash_key_is_deterministic_across_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = {r[0]: r[1] for r in df.select("k", hash_key("k", 3)).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("k", hash_key("k", 3)).collect()}
    assert a == b
    assert all(0 <= v < 2 ** 32 for v in a.values())


def test_elapsed_clock_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 1.0)], "period int, endgameclock double")
    assert df.select(elapsed_game_clock()).first()[0] is None


def test_a_list_is_taken_apart_once_per_row(spark):
    rows = spark.range(3).selectExpr("concat('[1, 2, 3, ', id, ']') as text")
    plan = rows.select(list_item("text", 3).alias("item"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_items_without_end_are_no_numbers(spark):
    texts = spark.createDataFrame([("[1, 2, 3, 1e999]", None), ("1,2,3,-1e999,5", None), ("[1,2,3,4 4,]", 44.0)], "text string, expected double")
    assert [r[0] for r in texts.select(list_item("text", 3)).collect()] == [r["expected"] for r in texts.collect()]
