"""Hash-rank splits, folds and samples: exact sizes, repeatable, balanced."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from expected_outcomes.operators import sampling
from expected_outcomes.plans import forest


@pytest.fixture(scope="module")
def rows(spark):
    # 2,003 ids with a 0/1 label; the odd count makes the 20% boundary fractional.
    return spark.range(1, 2004).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("outcome"))


def test_rank_is_a_permutation(rows):
    ranked = sampling.hash_rank(rows, "id", seed=5, bucket_bits=4)
    got = sorted(r["_rank"] for r in ranked.select("_rank").collect())
    assert got == list(range(1, 2004))


def test_rank_equals_a_global_sort(rows):
    from expected_outcomes.functions.columns import hash_key
    ranked = {r["id"]: r["_rank"] for r in sampling.hash_rank(rows, "id", seed=5).collect()}
    ordered = rows.select("id", hash_key("id", 5).alias("h")).orderBy("h", "id").collect()
    assert [ranked[r["id"]] for r in ordered] == list(range(1, 2004))


def test_split_is_exact_disjoint_and_stable(rows):
    a = {r["id"]: r["split"] for r in sampling.train_test_split(rows).collect()}
    b = {r["id"]: r["split"] for r in sampling.train_test_split(rows.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 2003)
    assert len(a) == 2003


def test_split_size_uses_exact_arithmetic(spark):
    # 10 * 0.3 is 3.0000000000000004 in doubles; the hold-out must be 3 rows.
    df = spark.range(10)
    got = sampling.train_test_split(df, test_fraction=0.3).where(F.col("split") == "test").count()
    assert got == 3


def test_folds_balance_each_class(rows):
    folds = sampling.stratified_folds(rows).groupBy("outcome", "fold").count().collect()
    by_class: dict[int, list[int]] = {}
    for r in folds:
        by_class.setdefault(r["outcome"], []).append(r["count"])
    for sizes in by_class.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_folds_do_not_depend_on_partitioning(rows):
    a = {r["id"]: r["fold"] for r in sampling.stratified_folds(rows).collect()}
    b = {r["id"]: r["fold"] for r in sampling.stratified_folds(rows.repartition(3)).collect()}
    assert a == b


def test_every_nth_takes_ceil_n_over_step(rows):
    assert sampling.every_nth(rows, step=100).count() == math.ceil(2003 / 100)
    assert sampling.every_nth(rows, step=100, seed=9).count() == 21


def test_forest_rows_keep_the_hash_of_their_split(spark):
    made = spark.range(1000).selectExpr("id", "int(id % 7 = 0) as fouled", "int(id % 2) as outcome")
    rows = forest.split_rows(made)
    assert rows.columns == ["id", "fouled", "outcome", "split"]
    assert "md5" not in rows._jdf.queryExecution().toString()
    plain = sampling.train_test_split(made.where("fouled = 0 or outcome = 1")).select("id", "split")
    assert {tuple(r) for r in rows.where("split != 'excluded'").select("id", "split").collect()} == {tuple(r) for r in plain.collect()}
