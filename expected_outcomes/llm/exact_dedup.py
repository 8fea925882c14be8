"""Exact duplicates by deterministic block naming.

Every text is cut into fixed-size blocks. Distinct blocks are sorted and
numbered; a block's number is its name. Adjacent names are then paired, the
distinct pairs are sorted and numbered in turn, and so on until one name is
left per text. Two texts get the same name at the same level exactly if they
are equal, so the result does not rest on a fingerprint being free of
collisions.

Blocks travel through one shuffle, in which copies are merged before they are
sent. Everything after that moves integers only. Hashes serve as addresses
under which a text's row finds the names of its blocks; the distinct blocks
are counted per address, and in the event of a clash the addresses are drawn
anew with another salt.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from expected_outcomes.llm.text import lower_ascii, number_rows
from expected_outcomes.sources.storage import discard, materialize

#: Bytes in a block. Most texts are one block; a long one adds a level of
#: pairing each time its length doubles.
BLOCK_BYTES = 1 << 16


def _blocks(text: Column, size: int) -> Column:
    data = text.cast("binary")
    starts = F.sequence(F.lit(0), F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / size))
    return F.transform(starts, lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)))


def _address(block: Column, salt: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * salt), block).alias("a"),
                    F.xxhash64(F.lit(2 * salt + 1), block).alias("b"))


def _name_blocks(texts: DataFrame, size: int, address=_address) -> tuple[int, DataFrame]:
    """Names of the distinct blocks by address, and the salt of the addresses."""
    for salt in count():
        blocks = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
        found = (blocks.groupBy("block").agg(F.lit(1).alias("one"))
                 .select(address(F.col("block"), salt).alias("at"))
                 .groupBy("at").agg(F.count("*").alias("blocks")))
        names = number_rows(found, F.col("at"), number="name")
        if names.where("blocks > 1").isEmpty():
            return salt, names.select("at", "name")
        discard(names)


def identities(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               block_bytes: int = BLOCK_BYTES, address=_address) -> DataFrame:
    """One row per input row: row, id, text_sha256 and its identity (level, name).

    Texts are compared after lower-casing A-Z; null counts as empty. `row`
    tells repeated rows apart and has no other meaning.
    """
    texts = docs.select(F.col(id_column).alias("id"),
                        F.coalesce(lower_ascii(F.col(text_column)), F.lit("")).alias("text"))
    salt, names = _name_blocks(texts, block_bytes, address)
    rows = materialize(texts.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_bytes), lambda b: address(b, salt)).alias("at")), "addressed")
    places = rows.select("row", F.size("at").alias("left"), F.posexplode("at").alias("place", "at"))
    named = materialize(places.join(names, "at").select("row", "left", "place", "name"), "named")
    ends = [named.where("left = 1").select("row", F.lit(0).alias("level"), "name")]
    for level in count(1):
        named = named.where("left > 1")
        if named.isEmpty():
            break
        even = F.col("place") % 2 == 0
        pairs = materialize(named.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.first("left").alias("left"),
            F.max(F.when(even, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second")), "pairs")
        pair_names = number_rows(pairs.select("first", "second").distinct(),
                                 F.col("first"), F.col("second"), number="name")
        named = materialize(pairs.join(pair_names, ["first", "second"]).select(
            "row", F.ceil(F.col("left") / 2).alias("left"), "place", "name"), "named")
        ends.append(named.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
    ended = ends[0]
    for more in ends[1:]:
        ended = ended.unionByName(more)
    return rows.drop("at").join(ended, "row")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row stays of each group of equal texts: the one with the largest id.

    Returns one row per input row: row, id, keep_id, group_size, kept and
    text_sha256. Null texts count as empty; null ids lose against any other;
    of repeated rows with the largest id exactly one stays. An empty table
    gives an empty result.
    """
    rows = materialize(identities(docs, id_column, text_column, block_bytes), "identities")
    groups = materialize(rows.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    return rows.join(groups, ["level", "name"]).select(
        "row", "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns."""
    held = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("at")), "held")
    # Ids are carried as (id, place), so the winner's place names its row.
    keyed = held.select(F.struct(F.col("doc")[id_column].alias("id"), "at").alias("key"),
                        F.col("doc")[text_column].alias("text"))
    dropped = exact_duplicates(keyed, "key", "text").where("not kept").select(F.col("id.at").alias("at"))
    return held.join(dropped, "at", "left_anti").select("doc.*")
