"""Periodic runs, token files and the prefix trie against plain versions on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from expected_outcomes.llm import conversation_trie, periodic_runs, queries, token_files
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------ periodic runs

def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run, by trying all periods at all places."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period):
                run = words[i:i + length]
                if not any(run[d:] == run[:-d] for d in range(1, period)):
                    found.append((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_text(rng: random.Random) -> str:
    words: list[str] = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        block = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.choice([1, 2, 3, 8, 9, 11, 16, 17, 23, 32, 33, 40]))]
        words += block * rng.choice([1, 1, 2, 4, 5]) + block[:rng.randint(0, len(block))]
    return " ".join(words)


def test_runs_equal_those_found_by_trying_every_period(spark):
    rng = random.Random(5)
    texts = [repeating_text(rng) for _ in range(400)] + [None, "", " \t\n", "a", "ä " * 6, "x\x0by\x1cz " * 9]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in table.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*").collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = runs_of(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_run_digests_describe_the_longest_run(spark):
    rows = [(1, "x y " * 5 + "a b c d e " * 4 + "f"), (2, "plain"), (3, None)]
    found = {r["doc_id"]: r for r in queries.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 10, 20, 5, 4000, sha("0,10,2\n10,20,5\n"), sha("x y a b c d e f"))
    assert tuple(found[2])[1:] == (0, None, None, None, None, sha(""), sha("plain"))
    assert tuple(found[3])[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_a_long_text_of_one_word_is_one_run(spark):
    row = spark.range(1).select(periodic_runs.periodic_runs(F.repeat(F.lit("w "), 200_000)).alias("f")).first()["f"]
    assert [tuple(r) for r in row["runs"]] == [(0, 200_000, 1)] and row["collapsed"] == "w"


# -------------------------------------------------------------- token files

@pytest.fixture(scope="module")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_hold_every_document_in_order(spark, docs, word_tokenizer, tmp_path):
    from tokenizers import Tokenizer

    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, token_files.read_tokenizer(word_tokenizer), 2, path, length=64, file_ids=1000)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    bpe, at = Tokenizer.from_file(word_tokenizer), 0
    ordered = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert len(found) == len(ordered)
    for row, (doc, text, _) in zip(found, ordered):
        ids = [*bpe.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["id"], row["start"], row["n_tokens"]) == (doc, at, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        at += len(ids)


def test_an_end_id_within_a_text_ends_no_document(spark, word_tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    table = spark.createDataFrame([(1, "## ### a"), (2, "#")], "doc_id long, text string")
    token_files.write_token_files(table, token_files.read_tokenizer(word_tokenizer), 2, path)
    found = token_files.read_token_files(spark, path).orderBy("id").collect()
    assert np.frombuffer(found[0]["ids"], "<u4").tolist().count(2) > 1
    assert [r["start"] for r in found] == [0, found[0]["n_tokens"]]


def test_a_sequence_is_a_view_of_the_mapped_file(spark, docs, word_tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, token_files.read_tokenizer(word_tokenizer), 2, path, length=32)
    name = next(n for n in sorted(os.listdir(path)) if n.endswith(".txt"))
    before = pa.total_allocated_bytes()
    file = token_files.open_sequences(os.path.join(path, name))
    whole = np.concatenate([b["ids"].flatten().to_numpy() for b in map(file.get_batch, range(file.num_record_batches))])
    for number in (0, 1, len(whole) // 32 - 1):
        ids, mask = token_files.sequence(file, number)
        assert ids.tolist() == whole[32 * number:32 * number + 32].tolist() and len(mask) == 32
    assert pa.total_allocated_bytes() == before
    assert set(mask.tolist()) <= {0, 1, 2}


def test_no_documents_give_no_token_files(spark, no_docs, word_tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(no_docs, token_files.read_tokenizer(word_tokenizer), 2, path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_a_tokenizer_whose_words_hold_blanks_is_refused():
    with pytest.raises(ValueError):
        token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_places_of_a_folder(spark, sf_small):
    found = queries.token_places(spark, sf_small)
    assert dict(found.dtypes) == {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"}
    rows = found.orderBy("doc_id").collect()
    assert len(rows) == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))


# -------------------------------------------------------------- prefix trie

def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The trie by keeping the members of every beginning."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    rows = set()
    for path, convs in members.items():
        children = [q for q in below[path] if len(q) == len(path) + 1]
        leaves = [q for q in below[path] if not any(len(r) > len(q) for r in below[q])]
        saved = sum((len(members[q]) - 1) * len(WORD.findall(q[-1][1])) for q in below[path] if q)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 150])
def test_trie_equals_one_built_from_all_beginnings(spark, partitions):
    # Made-up turns; a third of the conversations are the same, and one is long.
    rng = random.Random(partitions)
    turns = [(r, t) for r in ("user", "assistant") for t in ("hello there", "yes", "", "a b  c")]
    conversations = {i: [rng.choice(turns[:2 + i % 7]) for _ in range(rng.randint(0, 6))] for i in range(200)}
    conversations |= {i: turns[:4] for i in range(200, 300)} | {300: turns * 40, 301: turns * 40 + turns[:1], 302: []}
    rows = [(c, t, "x") for c, t in conversations.items()] + [(None, turns, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>, words string")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = [tuple(r) for r in conversation_trie.prefix_trie(table).collect()]
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len(found) == len(set(found)) and set(found) == trie_of(conversations)


def test_turns_are_gathered_in_order_with_null_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, "system", None), (1, 1, "user", "b"), (2, 1, None, "z"), (2, 1, None, "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in conversation_trie.gather_turns(table).collect()}
    assert found == {1: [("system", None), ("user", "b"), ("user", "c")], 2: [(None, "a"), (None, "z")]}


def test_null_turns_count_as_empty_and_no_rows_give_no_nodes(spark):
    kind = "conv_id long, turns array<struct<role: string, text: string>>"
    found = conversation_trie.prefix_trie(spark.createDataFrame([(1, [(None, None)]), (2, [("", "")]), (3, None)], kind))
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in found.collect()} == {(1, 0, 3), (1, 1, 2)}
    assert conversation_trie.prefix_trie(spark.createDataFrame([], kind)).count() == 0
