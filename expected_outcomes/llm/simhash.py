"""Near duplicates by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most
`distance` bits. Each of the 64 positions is given a non-zero vector of
`distance + 1` bits, and each non-zero vector v of that length defines a mask:
the positions whose vector has an odd product with v. Any `distance` positions
leave some v orthogonal to all of theirs, and the mask of that v ignores them.
So every pair within the distance agrees on at least one masked fingerprint,
and no linked pair is missed.

A masked value shared by two fingerprints is checked directly. One shared by
more would mean all pairs of a group; instead, each of its fingerprints is
sent to itself and to the 64 values one bit away. Two fingerprints differ in
at most two bits exactly if they meet at such a value, and at most 65 distinct
ones can meet there, however large the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from expected_outcomes.llm.components import connected_components
from expected_outcomes.sources.storage import materialize

BITS = 64
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per group of hashes, the bits set in over half of them, as unsigned 64-bit."""
    # Up to 255 hashes add up in one byte per bit; longer groups take several sums.
    blocks = -(-counts // 255)
    first = np.repeat(np.cumsum(blocks) - blocks, blocks)
    cuts = np.repeat(starts, blocks) + 255 * (np.arange(blocks.sum()) - first)
    bits = np.empty((len(counts), BITS), dtype=np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        lanes = sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        bits[:, bit::8] = np.add.reduceat(lanes, np.cumsum(blocks) - blocks, axis=0)
    over = (2 * bits > counts[:, None]).astype(np.uint8)
    return np.packbits(over, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints_of(texts: list[bytes | None], shingle: int, seed: int = 42) -> np.ndarray:
    """SimHash of each text over its word shingles; 0 for a text without words."""
    out = np.zeros(len(texts), dtype=np.uint64)
    digest, held, owners, size = xxhash.xxh64_intdigest, [], [], 0

    def settle() -> None:
        counts = np.array([len(h) for h in held])
        out[owners] = _majority(np.concatenate(held), np.cumsum(counts) - counts, counts)

    for i, text in enumerate(texts):
        words = (text or b"").lower().split()
        if not words:
            continue
        line, n = b" ".join(words), max(1, len(words) - shingle + 1)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        lasts = ends[-n:].tolist()
        firsts = [0, *(ends[:n - 1] + 1).tolist()]
        held.append(np.fromiter([digest(line[a:b], seed) for a, b in zip(firsts, lasts)], dtype=np.uint64, count=n))
        owners.append(i)
        size += n
        if size > 1 << 20:
            settle()
            held, owners, size = [], [], 0
    if held:
        settle()
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text as a long. A-Z are lower-cased, words are runs
    of anything but ASCII white space, repeated shingles count each time, and a
    text shorter than a shingle is one shingle. Null and blank texts give 0."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = fingerprints_of(texts.cast(pa.binary()).to_pylist(), shingle)
        return pa.array(found.view(np.int64))

    return simhash(text)


def masks(distance: int) -> list[int]:
    """Bit masks of which any `distance` positions are ignored by at least one."""
    vectors = range(1, 1 << (distance + 1))
    of_bit = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `fp` within the distance.

    Fingerprints close to each other are always connected, though not each
    pair by a link of its own.
    """
    if not 1 <= distance <= 2:
        raise ValueError("distance must be 1 or 2")
    tables = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("value"))
                       for i, m in enumerate(masks(distance))))
    slots = prints.select("fp", F.explode(tables).alias("slot"))
    shared = materialize(slots.groupBy("slot").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"), "shared")
    pairs = shared.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b")
    crowd = slots.join(shared.where("n > 2").select("slot"), "slot", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(BITS)))
    meeting = crowd.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
    here = Window.partitionBy("at")
    # Within one bit, only the fingerprint that is the meeting value itself links.
    centre = F.min("fp").over(here) if distance == 2 else F.max(F.when(F.col("fp") == F.col("at"), F.col("fp"))).over(here)
    met = meeting.select(F.col("fp").alias("a"), centre.alias("b")).where("a <> b")
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fp, component_id) per row: its fingerprint and the smallest id that
    can be reached over links, its own included.

    Rows with equal fingerprints are always together. Null ids take part but
    name no component unless it has no other. An empty table gives an empty
    result; other columns are ignored.
    """
    rows = materialize(docs.select(F.col(id_column).alias("id"),
                                   fingerprint(F.col(text_column), shingle).alias("fp")), "fingerprints")
    groups = materialize(rows.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint-groups")
    roots = connected_components(links(groups.select("fp"), distance))
    rooted = materialize(groups.join(roots, groups.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")), "rooted")
    named = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    labels = materialize(rooted.join(named, "root").select("fp", "component_id"), "labels")
    return rows.join(labels, "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each component, the one with the smallest id, with all its columns."""
    held = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("at")), "held")
    keyed = held.select(F.struct(F.col("doc")[id_column].isNull().alias("none"), F.col("doc")[id_column].alias("id"),
                                 "at").alias("key"), F.col("doc")[text_column].alias("text"))
    found = near_duplicates(keyed, "key", "text", shingle, distance)
    dropped = found.where("id <> component_id").select(F.col("id.at").alias("at"))
    return held.join(dropped, "at", "left_anti").select("doc.*")
