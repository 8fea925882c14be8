"""What the streams and the curated table keep across calls, failures and storage layouts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from expected_outcomes.functions.columns import list_item
from expected_outcomes.operators.quality import validation_report
from expected_outcomes.plans.curation import apply_corrections_to_table, ingest_shot_attempts, upsert_feed_records
from expected_outcomes.sources.attempts import conform, load_current_attempts, read_table
from expected_outcomes.sources.curated import read_curated, upsert_curated, write_curated
from expected_outcomes.sources.feed import accepted_feed_records, parse_feed
from expected_outcomes.sources.storage import run_folder
from expected_outcomes.streaming import feed_pipeline, jobs
from tests.test_feed_and_streams import GOOD, _feed


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def as_folders(spark, sf_small, tmp_path_factory):
    """The same tables, each a folder of part files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name in ("shot_attempts", "shot_feed", "shot_corrections"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_folders_and_go_on_when_called_again(spark, sf_small, as_folders):
    for job in (jobs.stream_apply_corrections, jobs.stream_shot_feed):
        out = run_folder(spark, "twice")
        once = rows(job(spark, sf_small, out))
        table = rows(read_curated(spark, f"{out}/attempts"))
        assert len(once) > 0
        assert rows(job(spark, sf_small, out)) == once
        assert rows(read_curated(spark, f"{out}/attempts")) == table
        assert rows(job(spark, as_folders)) == once


def scorer(records):
    return records.withColumn("pred", F.lit(0.5))


def moved(player: str, game: int) -> str:
    return GOOD.replace('"Ana \\u0160ola"', f'"{player}"').replace('"gameid": 3', f'"gameid": {game}')


@pytest.mark.parametrize("fails_at", ["_upsert_accepted", "_refresh_summaries", "_upsert_scores"])
def test_a_replayed_batch_leaves_no_old_totals(spark, monkeypatch, fails_at):
    """An attempt moves to another player and game; the batch fails after that write and is replayed."""
    pipeline = feed_pipeline.FeedPipeline(out=run_folder(spark, "replay"), scorer=scorer)
    pipeline.process(_feed(spark, [(1, moved("Ana", 3), None)]), 0)
    done = getattr(feed_pipeline.FeedPipeline, fails_at)

    def then_fail(self, *args):
        done(self, *args)
        raise RuntimeError("lost")

    batch = _feed(spark, [(2, moved("Bo", 4), None)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(feed_pipeline.FeedPipeline, fails_at, then_fail)
        pipeline.process(batch, 1)
    pipeline.process(batch, 1)
    assert [r["player_name"] for r in pipeline.player_leaderboard(spark).collect()] == ["Bo"]
    assert [r["gameid"] for r in pipeline.game_totals(spark).collect()] == [4]


def test_feeds_of_only_valid_or_only_invalid_lines(spark):
    for line, valid in ((GOOD, 1), ("{", 0)):
        pipeline = feed_pipeline.FeedPipeline(out=run_folder(spark, "one-sided"), scorer=scorer)
        pipeline.process(_feed(spark, [(1, line, None)]), 0)
        assert pipeline.accepted(spark).count() == pipeline.scores(spark).count() == valid
        assert pipeline.quarantine(spark).count() == 1 - valid
        assert [(r["lines"], r["attempts"]) for r in pipeline.hourly_health(spark).collect()] == [(1, valid)]
        pipeline.process(_feed(spark, [(2, GOOD, None)]), 1)
        assert pipeline.accepted(spark).count() == 1


def test_every_writer_works_on_one_curated_table(spark, sf_small):
    out = run_folder(spark, "shared-table")
    ingest_shot_attempts(spark, sf_small, out)
    path = f"{out}/attempts"
    records = accepted_feed_records(read_table(spark, sf_small, "shot_feed"))
    upsert_feed_records(spark, path, records)
    apply_corrections_to_table(spark, path, read_table(spark, sf_small, "shot_corrections"))
    table = read_curated(spark, path)
    assert table.where("origin = 'feed'").count() > 0 and table.where("last_correction_id is not null").count() > 0
    assert table.count() == table.select("id").distinct().count()
    before = rows(table)
    upsert_feed_records(spark, path, records.where("false"))
    assert rows(read_curated(spark, path)) == before


def test_jittered_arrivals_are_ordered_by_offset(spark, sf_small):
    path = run_folder(spark, "jitter")
    write_curated(load_current_attempts(spark, sf_small).where("id <> 7"), path)
    late, early = dt.datetime(2024, 1, 2, 21), dt.datetime(2024, 1, 2, 20)
    for offset, start, outcome in ((1, late, 1), (2, early, 0), (1, late, 1)):
        line = GOOD.replace('"outcome": 1', f'"outcome": {outcome}')
        upsert_feed_records(spark, path, accepted_feed_records(_feed(spark, [(offset, line, None)], start)))
    assert [r["outcome"] for r in read_curated(spark, path).where("id = 7").collect()] == [0]


def test_partitions_that_lose_their_last_row(spark, sf_small):
    path = run_folder(spark, "emptied")
    current = load_current_attempts(spark, sf_small)
    one = current.limit(1).withColumn("season", F.lit(1999)).withColumn("id", F.lit(-1).cast("bigint")).cache()
    write_curated(one.unionByName(current), path)
    table = read_curated(spark, path)
    upsert_curated(spark, path, table.where("id = -1").withColumn("season", F.lit(1998)))
    found = read_curated(spark, path)
    assert [r["season"] for r in found.where("id = -1").collect()] == [1998]
    upsert_curated(spark, path, found.where("false"), found.where("id = -1").select("id"))
    assert rows(read_curated(spark, path).select("id")) == rows(current.select("id"))


def test_sources_with_other_letter_case_load_and_others_are_refused(spark, sf_small):
    raw = read_table(spark, sf_small, "shot_attempts")
    assert rows(conform(raw.toDF(*map(str.upper, raw.columns)))) == rows(conform(raw))
    with pytest.raises(ValueError, match="id"):
        conform(raw.drop("id"))


def test_only_plain_numbers_and_single_objects_are_read(spark):
    texts = spark.createDataFrame([("[1,2,3,6.5]", 6.5), ("[1,2,3,6.5d]", None), ("[1,2,3,Infinity]", None), ("[1,2,3,-.5e1]", -5.0)],
                                  "text string, expected double")
    assert [r[0] for r in texts.select(list_item("text")).collect()] == [r["expected"] for r in texts.collect()]
    # Made-up broken lines for the test.
    broken = [GOOD + GOOD, GOOD + ", " + GOOD, GOOD + " junk }", GOOD.replace('"', "'")]
    found = parse_feed(_feed(spark, [(i, line, None) for i, line in enumerate(broken)])).collect()
    assert [r["reason"] for r in found] == ["not_json"] * len(broken)


def test_all_nine_rules_without_attempts(spark, sf_small):
    raw = read_table(spark, sf_small, "shot_attempts").where("false")
    report = validation_report(raw, conform(raw), read_table(spark, sf_small, "games")).collect()
    assert len(report) == 9 and {r["rows"] for r in report} == {0} and {r["share"] for r in report} == {None}


def test_forest_does_not_depend_on_the_shuffle_setting(spark, sf_small):
    from expected_outcomes.operators.models import fit_forest, forest_probability
    from expected_outcomes.operators.prepare import prepare_features
    data = prepare_features(load_current_attempts(spark, sf_small)).cache()
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for n in (4, 9):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            found.append(rows(forest_probability(fit_forest(data, trees=5, depth=3), data).select("id", "pred")))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
