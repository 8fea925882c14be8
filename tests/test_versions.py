"""Tables changed by key: contents against a plain dictionary, and writers that die half-way."""

from __future__ import annotations

import random

import pytest

from expected_outcomes.sources import versions
from expected_outcomes.sources.storage import run_folder

SCHEMA = "k int, part string, v int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def content(spark, path):
    return sorted(map(tuple, versions.read_rows(spark, path).collect()), key=repr)


def test_changes_agree_with_a_dictionary(spark):
    path, draw = run_folder(spark, "versions"), random.Random(5)
    assert versions.read_rows(spark, path) is None
    kept = {k: [(k, "a", k), (k, None, -k)] for k in range(200)}  # two rows a key
    versions.replace_rows(frame(spark, sum(kept.values(), [])), path, ["k"], ("part",))
    for step in range(5):
        new = {k: [(k, draw.choice("abc"), step)] for k in draw.sample(range(300), 8)}
        gone = draw.sample(range(300), 8)
        kept = {k: v for k, v in kept.items() if k not in gone} | new
        change = frame(spark, sum(new.values(), [])), frame(spark, [(k, None, None) for k in gone * 2])
        versions.change_rows(spark, path, *change)
        if step % 2:
            versions.change_rows(spark, path, *change)
        assert content(spark, path) == sorted(sum(kept.values(), []), key=repr)


def test_a_table_that_starts_and_ends_empty(spark):
    path = run_folder(spark, "versions")
    versions.replace_rows(frame(spark, []), path, ["k"], ("part",))
    assert content(spark, path) == []
    versions.change_rows(spark, path, frame(spark, [(1, "a", 1)]))
    assert content(spark, path) == [(1, "a", 1)]
    versions.change_rows(spark, path, frame(spark, []), frame(spark, [(1, None, None), (2, None, None)]))
    assert content(spark, path) == []


@pytest.mark.parametrize("write", [versions.change_rows, lambda spark, path, rows: versions.replace_rows(rows, path, ["k"])])
def test_a_writer_that_dies_before_its_version_counts_changes_nothing(spark, monkeypatch, write):
    path, first = run_folder(spark, "versions"), [(k, "a", k) for k in range(50)]
    versions.replace_rows(frame(spark, first), path, ["k"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(versions, "_add_version", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        write(spark, path, frame(spark, [(1, "b", 9)]))
    assert content(spark, path) == sorted(first, key=repr)
    write(spark, path, frame(spark, [(1, "b", 9)]))
    assert (1, "b", 9) in content(spark, path) and (1, "a", 1) not in content(spark, path)


def test_a_change_writes_its_own_rows_only_and_many_are_folded(spark):
    path = run_folder(spark, "versions")
    versions.replace_rows(frame(spark, [(k, "a", k * 7919 % 10007) for k in range(20000)]), path, ["k"])
    before, old = versions.latest_version(spark, path), versions.read_rows(spark, path)
    versions.change_rows(spark, path, frame(spark, [(1, "b", 1)]))
    after = versions.latest_version(spark, path)
    assert after["base"] == before["base"]
    assert spark.read.parquet(f"{path}/{after['changes'][0]}").count() == 1
    versions.change_rows(spark, path, frame(spark, [(k, "c", k * 31 % 10007) for k in range(15000)]))
    folded = versions.latest_version(spark, path)
    assert folded["base"] != before["base"] and folded["changes"] == []
    assert versions.read_rows(spark, path).where("part = 'c'").count() == 15000
    assert old.where("part = 'a'").count() == 20000


def test_two_writers_at_once_are_noticed(spark, monkeypatch):
    path = run_folder(spark, "versions")
    versions.replace_rows(frame(spark, [(1, "a", 1)]), path, ["k"])
    seen = versions.latest_version(spark, path)
    versions.change_rows(spark, path, frame(spark, [(2, "a", 2)]))
    monkeypatch.setattr(versions, "latest_version", lambda *_: dict(seen))
    with pytest.raises(RuntimeError, match="another writer"):
        versions.change_rows(spark, path, frame(spark, [(3, "a", 3)]))
