"""Exact and near duplicates against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from expected_outcomes.llm import exact_dedup, simhash
from expected_outcomes.llm.components import connected_components
from tests.llm.conftest import lower_ascii


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    """Smallest reachable member of each value, by comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_components(docs, rows):
    prints = [slow_fingerprint(r[1]) for r in rows]
    root = slow_components(set(prints), 2)
    least = {}
    for row, p in zip(rows, prints):
        if row[0] is not None:
            least[root[p]] = min(least.get(root[p], row[0]), row[0])
    expected = Counter((r[0], p, least.get(root[p])) for r, p in zip(rows, prints))
    found = simhash.near_duplicates(docs, shingle=3, distance=2).collect()
    assert Counter((r["id"], r["fp"] % (1 << 64), r["component_id"]) for r in found) == expected


@pytest.mark.parametrize("distance", [1, 2])
def test_no_pair_within_the_distance_is_missed(spark, distance):
    """Chains, dense balls and strangers of fingerprints."""
    rand = random.Random(5)
    prints = {rand.getrandbits(64) for _ in range(60)}
    centre = rand.getrandbits(64)
    prints |= {centre ^ (1 << i) for i in range(40)}
    chain = rand.getrandbits(64)
    for i in range(0, 30, 2):
        chain ^= 3 << i if distance == 2 else 1 << i
        prints.add(chain)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    found = {r["node"] % (1 << 64): r["root"] % (1 << 64)
             for r in connected_components(simhash.links(table, distance)).collect()}
    expected = slow_components(prints, distance)
    groups, wanted = defaultdict(set), defaultdict(set)
    for p in prints:
        groups[found.get(p, p)].add(p)
        wanted[expected[p]].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_one_near_duplicate_stays_with_its_columns(docs, no_docs):
    kept = simhash.drop_near_duplicates(docs)
    found = simhash.near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == found.select("component_id").distinct().count()
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).columns == docs.columns


@pytest.mark.parametrize("block_bytes", [7, 64, exact_dedup.BLOCK_BYTES])
def test_exact_duplicates(docs, rows, block_bytes):
    short = docs.where("text is null or length(text) < 1000") if block_bytes < 100 else docs
    used = [r for r in rows if block_bytes > 100 or len(r[1] or "") < 1000]
    groups = defaultdict(list)
    for row in used:
        groups[lower_ascii(row[1])].append(row[0])
    expected = Counter(
        (r[0], max((i for i in groups[lower_ascii(r[1])] if i is not None), default=None),
         len(groups[lower_ascii(r[1])]), hashlib.sha256(lower_ascii(r[1]).encode()).hexdigest()) for r in used)
    found = exact_dedup.exact_duplicates(short, block_bytes=block_bytes).collect()
    assert Counter((r["id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["id"] == r["keep_id"] for r in found if r["kept"])


def test_clashing_addresses_are_drawn_anew(spark):
    """The first salt sends all blocks to one address."""
    def address(block, salt):
        return F.struct(F.when(F.lit(salt == 0), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(salt), block)).alias("a"))

    docs = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "doc_id long, text string")
    found = {r["id"]: r["name"] for r in exact_dedup.identities(docs, address=address).collect()}
    assert found[1] == found[3] != found[2]


def test_dropping_exact_duplicates_keeps_whole_rows(docs, rows, no_docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({lower_ascii(r[1]) for r in rows})
    assert exact_dedup.exact_duplicates(no_docs).count() == exact_dedup.drop_exact_duplicates(no_docs).count() == 0
