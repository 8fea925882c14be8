"""Column expressions used across jobs.

Every function returns a `Column` built from Spark's own functions, so the
work stays inside whole-stage code generation; no Python runs per row.
ANSI mode is on by default in Spark 4, so parsing uses `try_cast` and
`get`, which yield null instead of failing the task on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inner edges of the five equal probability bins, computed as i * (1 / 5) in
# doubles; the third is 0.6000000000000001, not 0.6.
BIN_EDGES_5 = [i * (1.0 / 5) for i in range(1, 5)]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN in a double column becomes null, so averages and filters skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def elapsed_game_clock(period: str | Column = "period",
                       endgameclock: str | Column = "endgameclock",
                       period_seconds: float = 720.0) -> Column:
    """Seconds since tip-off, counting every period, overtime too, as 720 s."""
    return (F.lit(period_seconds) * col(period) - col(endgameclock)).cast("double")


def interaction(a: str | Column, b: str | Column) -> Column:
    """Product of two features; null when either is null."""
    return (col(a) * col(b)).cast("double")


def number(text: str | Column) -> Column:
    """A plain decimal number as a double, else null. A cast alone would also
    take suffixes such as `6.5d` and names such as `Infinity`."""
    plain = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    # Text that is not plain becomes empty, and so null. Spark works an expression out
    # wherever it is used, so `text`, which may be costly, is used once.
    return F.regexp_extract(col(text), plain, 0).try_cast("double")


def list_item(text: str | Column, index: int = 3) -> Column:
    """Number at position `index` (from 0) of a bracketed, comma-separated list.

    Square brackets are trimmed from both ends and every space removed (other
    white space stays) before splitting on commas. Null when the text is null,
    the list is too short, or the item is not a finite number.
    """
    items = F.split(F.btrim(col(text), F.lit("[]")), ",", index + 2)
    value = number(F.replace(F.get(items, index), F.lit(" "), F.lit("")))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def approach_closing(text: str | Column = "closestdefapproach", start: int = 0, end: int = 3) -> Column:
    """Feet the nearest defender closed between two items of the approach
    list: item `start` minus item `end`, positive when the defender came
    closer. Null when either item is missing or not a number."""
    return list_item(text, start) - list_item(text, end)


def shot_value(three: str | Column = "three") -> Column:
    """Points at stake: 2, or 3 for a three-point attempt."""
    return (col(three) + F.lit(2)).cast("int")


def points_residual(outcome: str | Column = "outcome", pred: str | Column = "pred",
                    three: str | Column = "three") -> Column:
    """Actual minus expected points: (outcome - pred) * shot value."""
    return ((col(outcome) - col(pred)) * shot_value(three)).cast("double")


def hard_label(p: str | Column = "pred", threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return F.when(col(p).isNull(), None).otherwise((col(p) > threshold).cast("int"))


def probability_bin(p: str | Column = "pred", bins: int = 5) -> Column:
    """Index of the right-closed equal-width bin over [0, 1] holding `p`.

    The bin is the number of inner edges strictly below p, so a value on an
    edge falls in the lower bin, 0 is in bin 0 and 1 in the last bin.
    """
    edges = BIN_EDGES_5 if bins == 5 else [i * (1.0 / bins) for i in range(1, bins)]
    count = sum((col(p) > F.lit(e)).cast("int") for e in edges)
    return F.when(col(p).isNotNull(), count.cast("int"))


def hash_key(key: str | Column, seed: int | str) -> Column:
    """Repeatable 32-bit hash of a key and a seed, as a bigint in [0, 2^32).

    It is the first 8 hex digits of md5("<key>:<seed>"), which any SQL engine
    with md5 can reproduce, and it does not depend on partitioning or order.
    """
    text = F.concat(col(key).cast("string"), F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def clip01(c: Column) -> Column:
    """Clamp to [0, 1], keeping null as null."""
    return F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), c)))
