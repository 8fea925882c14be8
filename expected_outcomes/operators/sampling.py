"""Repeatable random order, exact splits, balanced folds and 1-in-k samples.

`randomSplit` is neither exact nor stable under repartitioning, so these
operators rank rows by a hash of (key, seed) instead. The rank is exact and
global without a single-partition sort:

1. h = 32-bit hash of the key and seed; bucket = the top `bucket_bits` bits.
2. Count rows per bucket (a partial aggregation; at most 2^bucket_bits rows
   per group of `by`), and turn the counts into start offsets with a window
   over that small table.
3. Join the offsets back and number rows within each bucket by (h, key).
   Without groups the offsets table has at most 2^bucket_bits rows whatever
   the data, so it is broadcast; with groups it grows with their number, so
   the join is left to the optimizer, which broadcasts it from its measured
   size when that is small.

rank = bucket offset + number within bucket equals a global
`row_number() OVER (ORDER BY h, key)` and does not change with partitioning
or input order. Buckets split the sort across many tasks; raise
`bucket_bits` with the data so each bucket stays a few million rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import hash_key

# 65,536 buckets: about 1.5 million rows per bucket at 1e11 rows, and an
# offsets table of at most 65,536 rows per group to broadcast.
DEFAULT_BUCKET_BITS = 16
SPLIT_SEED = 1
FOLD_SEED = 2
SAMPLE_SEED = 3


def _bucket_offsets(df: DataFrame, by: list[str]) -> DataFrame:
    counts = df.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    running = w.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (counts
            .withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0)))
            .withColumn("_group_rows", F.sum("_bucket_rows").over(w))
            .drop("_bucket_rows"))


def hash_rank(df: DataFrame, key: str = "id", seed: int = 0, by: list[str] | tuple = (),
              bucket_bits: int = DEFAULT_BUCKET_BITS, rank_col: str = "_rank",
              size_col: str = "_group_rows") -> DataFrame:
    """Add a 1-based position in a seeded random order, within groups `by`,
    and the group's row count. `key` must be unique and non-null."""
    by = list(by)
    hashed = (df.withColumn("_h", hash_key(key, seed))
              .withColumn("_bucket", F.shiftright(F.col("_h"), 32 - bucket_bits)))
    offsets = _bucket_offsets(hashed, by)
    w = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    if not by:
        offsets = F.broadcast(offsets)
    return (hashed.join(offsets, on=by + ["_bucket"], how="inner")
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(w))
            .withColumnRenamed("_group_rows", size_col)
            .drop("_h", "_bucket", "_offset"))


def _part_of(counts: list, position: int) -> tuple[int, int]:
    """The part that holds the row at a position from 1, and its position in there."""
    for part, rows in sorted(counts):
        if position <= rows:
            return part, position
        position -= rows
    raise ValueError("fewer rows than the position")


def held_out(df: DataFrame, key: str = "id", test_fraction: float = 0.2, seed: int = SPLIT_SEED,
             hashed: str | None = None) -> Column:
    """A condition on `key` that exactly ceil(test_fraction * n) of the n rows meet.

    They are the first in a seeded random order, see `hash_rank`, but nothing is
    sorted or shuffled for it: counts per hash bucket say in which bucket the last
    of them lies, counts within that bucket which hash it has. Both are at most
    65,536 numbers. `df` is read three times, so it should be a stored table. A column
    `hashed` that holds `hash_key(key, seed)` already saves working it out each time.
    """
    h = F.col(hashed) if hashed else hash_key(key, seed)
    rows = df.select(F.col(key).alias("key"), h.alias("h"))
    high, low = F.shiftright("h", 16), F.col("h").bitwiseAND(0xFFFF)
    buckets = rows.groupBy(high.alias("part")).count().collect()
    # Exact arithmetic: in doubles 10 * 0.3 is 3.0000000000000004, whose
    # ceiling would hold out one row too many.
    wanted = math.ceil(sum(n for _, n in buckets) * Fraction(str(test_fraction)))
    if not wanted:
        return F.lit(False)
    bucket, place = _part_of(buckets, wanted)
    rest, place = _part_of(rows.where(high == bucket).groupBy(low.alias("part")).count().collect(), place)
    last = (bucket << 16) + rest
    # Rows with one and the same 32-bit hash: a handful.
    last_key = rows.where(F.col("h") == last).orderBy("key").limit(place).collect()[-1]["key"]
    return (h < last) | ((h == last) & (F.col(key) <= F.lit(last_key)))


def train_test_split(df: DataFrame, key: str = "id", test_fraction: float = 0.2,
                     seed: int = SPLIT_SEED, out: str = "split", hashed: str | None = None) -> DataFrame:
    """Tag exactly ceil(test_fraction * n) rows 'test' and the rest 'train'.

    Every row is equally likely to be held out; the same seed gives the
    same split whatever the partitioning. Not stratified. `df` should be a
    stored table, best with its hash in a column `hashed`, see `held_out`.
    """
    test = held_out(df, key, test_fraction, seed, hashed)
    return df.withColumn(out, F.when(test, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, key: str = "id", label: str = "outcome", k: int = 5,
                     seed: int = FOLD_SEED, out: str = "fold",
                     bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Assign rows to k folds; within each label value fold sizes differ by
    at most one, so every fold keeps the class balance."""
    ranked = hash_rank(df, key, seed, by=[label], bucket_bits=bucket_bits)
    return (ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int"))
            .drop("_rank", "_group_rows"))


def every_nth(df: DataFrame, key: str = "id", step: int = 100, seed: int = SAMPLE_SEED,
              bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Rows 1, 1 + step, 1 + 2 step, ... of a seeded random order:
    exactly ceil(n / step) rows, each row equally likely."""
    ranked = hash_rank(df, key, seed, bucket_bits=bucket_bits)
    return (ranked.where((F.col("_rank") - 1) % step == 0)
            .drop("_rank", "_group_rows"))

