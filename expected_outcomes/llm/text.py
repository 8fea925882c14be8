"""Column expressions and row numbering shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character untouched; null stays null.

    Pure ASCII text takes Spark's fast `lower`, which does the same there.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def number_rows(frame: DataFrame, *order: Column, number: str = "number") -> DataFrame:
    """Materialise the frame in the given order and number its rows from 0.

    The order is a range-partitioned sort, so no task holds more than its
    share of rows; each task numbers its own rows and only the row counts of
    the tasks meet in one place. Rows equal in every sort column get numbers
    in an arbitrary order among themselves.
    """
    part, place = "_part_of_" + number, "_place_of_" + number
    ordered = materialize(frame.orderBy(*order).withColumn(
        place, F.monotonically_increasing_id()), "numbered")
    ordered_at = ordered.materialized_path
    ordered = ordered.withColumn(part, F.shiftright(place, 33))
    counts = ordered.groupBy(part).count()
    before = F.sum("count").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(part, F.coalesce(before, F.lit(0)).alias("_start"))
    # One row per sort task, whatever the number of rows.
    numbered = ordered.join(F.broadcast(starts), part).withColumn(
        number, F.col("_start") + F.col(place).bitwiseAND((1 << 33) - 1)
    ).drop(part, place, "_start")
    numbered.materialized_path = ordered_at
    return numbered
