"""Mixing sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies: the
words the source should give over the words it has. The documents stand in
order of size, their expected copies are summed up along that order from one
random offset, and a document is taken once for every whole number its own
stretch crosses. Neighbours in size stand in for each other, so a source's
taken words stay within about one document of its target. One long document can
still be much of a small source, so several random offsets are drawn and the one
that comes nearest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.llm.text import number_rows, word_count
from expected_outcomes.sources.storage import materialize

#: A document is taken at most this many times.
MOST_COPIES = 3
#: Random offsets drawn for each source.
OFFSETS = 32


def targets(totals: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add `target` to (source, source_size, weight): shares of the whole size by
    weight, none above `most` times its source; the excess goes to the others
    by weight. Each round settles the sources that would exceed their limit."""
    limit = F.col("source_size") * F.lit(float(most))
    rate, settled = 0.0, F.lit(False)
    while True:
        row = totals.agg(
            F.sum("source_size"), F.sum(F.when(settled, limit).otherwise(0.0)),
            F.sum(F.when(settled, 0.0).otherwise(F.col("weight"))), F.count_if(settled)).first()
        if not row[0] or not row[2]:
            break
        rate = (row[0] - row[1]) / row[2]
        over = settled | (F.col("weight") * F.lit(rate) > limit)
        if totals.agg(F.count_if(over)).first()[0] == row[3]:
            break
        settled = over
    return totals.withColumn("target", F.when(settled, limit).otherwise(F.col("weight") * F.lit(rate)))


def cycling_weights(totals: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to `cycle`, repeating, over the sources in code point order, null last."""
    ordered = number_rows(totals, F.col("source").asc_nulls_last(), number="place")
    return ordered.withColumn("weight", (F.col("place") % cycle + 1).cast("double")).drop("place")


def _offset(source: Column, seed: int) -> Column:
    """A number in [0, 1) per source, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) / float(1 << 20)


def plan_copies(docs: DataFrame, doc: Column, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights=cycling_weights, seed: int = 7) -> DataFrame:
    """(doc, id, size, source_size, target, copies) per input row.

    `doc` is what to carry along. `weights` adds a `weight` to the table
    (source, source_size, documents, first). Size is the number of words; null
    texts have none, and a null source is a source. Ties in size go by id.
    Empty tables give an empty result, sources without words a target of 0.
    """
    sized = docs.select(doc.alias("doc"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size"))
    ranked = number_rows(sized, F.col("source").asc_nulls_last(), F.col("size"), F.col("id"), number="place")
    totals = materialize(ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first")), "source-totals")
    shares = materialize(targets(weights(totals)), "source-targets").select(
        F.col("source").alias("of_source"), "source_size", "first", "target")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(MOST_COPIES)))

    def copies(offset: Column) -> Column:
        before = F.col("place") - F.col("first")
        return F.floor(rate * (before + 1) + offset) - F.floor(rate * before + offset)

    tried = ranked.join(shares, same_source).groupBy("of_source", "source_size", "first", "target").agg(
        *(F.sum(F.col("size") * copies(_offset(F.col("source"), seed + i))).alias(f"taken{i}") for i in range(OFFSETS)))
    nearest = F.array_min(F.array(*(F.struct(
        F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), _offset(F.col("of_source"), seed + i).alias("offset"))
        for i in range(OFFSETS))))
    drawn = materialize(tried.select("of_source", "source_size", "first", "target", nearest["offset"].alias("offset")),
                        "source-offsets")
    return ranked.join(drawn, same_source).select("doc", "id", "size", "source_size", "target",
                                                  copies(F.col("offset")).cast("int").alias("copies"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", weights=cycling_weights, seed: int = 7) -> DataFrame:
    """The mixed corpus: each input row as often as it is taken, with all its columns."""
    plan = plan_copies(docs, F.struct("*"), id_column, text_column, source_column, weights, seed)
    return (plan.where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))
