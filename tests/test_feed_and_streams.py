"""Feed validation on hand-made lines, and the streams' restart guarantees."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from expected_outcomes.operators import merge
from expected_outcomes.plans.curation import apply_corrections_to_table
from expected_outcomes.sources.attempts import read_table
from expected_outcomes.sources.curated import read_curated, write_curated
from expected_outcomes.sources.feed import FEED_SCHEMA, accepted_feed_records, parse_feed
from expected_outcomes.sources.storage import run_folder
from expected_outcomes.operators.prepare import valid_clock
from expected_outcomes.streaming.feed_pipeline import FeedPipeline, feed_stream, run_until_caught_up

GOOD = ('{"id": 7, "gameid": 3, "game_date": "2024-01-02", "period": 2, "outcome": 1, "fouled": 0, '
        '"three": 0, "player_name": "Ana \\u0160ola", "distance": 4.5, "closestdefdist": 2.0, '
        '"shotclock": 10.0, "season": 2023}')

# Made-up feed lines for the test: one per failure reason, plus odd but valid ones.
LINES = [
    (1, None, "null_payload"),
    (2, '{"id": 7, "gameid": 3', "not_json"),
    (3, '[1, 2]', "not_json"),
    (4, '{"a": 1} trailing', "not_json"),
    (5, '{"gameid": 3, "game_date": "2024-01-02", "period": 1}', "missing_id"),
    (6, GOOD.replace('"id": 7', '"id": "7x"'), "bad_id"),
    (7, GOOD.replace('"gameid": 3', '"gameid": 3.5'), "bad_id"),
    (8, GOOD.replace('"2024-01-02"', '"2024-02-30"'), "bad_date"),
    (9, GOOD.replace('"period": 2', '"period": 0'), "bad_period"),
    (10, GOOD.replace('"outcome": 1', '"outcome": "made"'), "bad_flag"),
    (11, GOOD.replace('"three": 0', '"three": 2'), "bad_flag"),
    (12, GOOD, None),
    (13, GOOD.replace('"id": 7', '"ID": "7"').replace('"period": 2', '"Period": "3"'), None),
    (14, GOOD.replace('}', ', "camera_quality": "hd"}'), None),
    (15, "  " + GOOD + "\n", None),
]


def _feed(spark, lines, start=dt.datetime(2024, 1, 2, 20, 0)):
    rows = [(off, start + dt.timedelta(minutes=off), "east", payload) for off, payload, _ in lines]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_reasons_follow_the_check_order(spark):
    got = {r["feed_offset"]: r["reason"] for r in parse_feed(_feed(spark, LINES)).collect()}
    assert got == {off: reason for off, _, reason in LINES}


def test_keys_match_ignoring_case_and_the_first_one_wins(spark):
    # Made-up lines: the same field written twice, differing only in case.
    lines = [(1, GOOD.replace('"period": 2', '"Period": 4, "PERIOD": 0'), None),
             (2, GOOD.replace('"period": 2', '"PERIOD": 0, "period": 4'), "bad_period")]
    got = {r["feed_offset"]: (r["reason"], r["period"]) for r in parse_feed(_feed(spark, lines)).collect()}
    assert got == {1: (None, 4), 2: ("bad_period", 0)}


def test_flags_may_be_missing_null_or_text(spark):
    # Made-up lines: flags as vendors have sent them, right and wrong.
    flags = {'"fouled": "1"': None, '"fouled": null': "bad_flag", '"fouled": ""': "bad_flag", '"was_fouled": 0': "bad_flag",
             '"fouled": 0.0': "bad_flag", '"fouled": 99999999999': "bad_flag"}
    lines = [(i, GOOD.replace('"fouled": 0', flag), None) for i, flag in enumerate(flags)]
    got = {r["feed_offset"]: r["reason"] for r in parse_feed(_feed(spark, lines)).collect()}
    assert got == dict(enumerate(flags.values()))


def test_the_jvm_compiles_all_code_that_parses_the_feed(spark, sf_small):
    plan = parse_feed(read_table(spark, sf_small, "shot_feed"))._jdf.queryExecution().executedPlan()
    found = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan).iterator()
    longest = 0
    while found.hasNext():
        longest = max(longest, found.next()._3().maxMethodCodeSize())
    # The JVM interprets longer methods, however often they run.
    assert 0 < longest <= 8000


def test_a_first_batch_reads_no_records_to_find_replaced_ones(spark, sf_small, tmp_path):
    ids = read_table(spark, sf_small, "shot_attempts").select("id")
    stored = FeedPipeline(out=str(tmp_path)).accepted(spark)
    replaced = stored.select("id", "feed_offset", "gameid").join(ids, on="id", how="left_semi")
    assert "Relation" not in replaced._jdf.queryExecution().optimizedPlan().toString().replace("LocalRelation", "")
    assert replaced.columns == ["id", "feed_offset", "gameid"] and replaced.count() == 0


def test_valid_lines_are_typed_and_latest_wins(spark):
    accepted = accepted_feed_records(_feed(spark, LINES)).collect()
    assert len(accepted) == 1
    row = accepted[0]
    assert row["id"] == 7 and row["feed_offset"] == 15
    assert row["player_name"] == "Ana Šola"
    assert row["game_date"] == dt.date(2024, 1, 2) and row["distance"] == 4.5


def test_upsert_prefers_newer_delivery_and_is_idempotent(spark):
    attempts = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 2, 20, 5)), (8, dt.datetime(2024, 1, 2, 20, 5))],
        "id bigint, ingested_at timestamp")
    from expected_outcomes.schema import ATTEMPT_COLUMNS
    for c in ATTEMPT_COLUMNS:
        if c not in attempts.columns:
            attempts = attempts.withColumn(c, F.lit(None))
    attempts = attempts.select(*ATTEMPT_COLUMNS)
    records = accepted_feed_records(_feed(spark, LINES))  # id 7 received 20:15, later
    merged = {r["id"]: r["origin"] for r in merge.upsert_records(attempts, records).collect()}
    assert merged == {7: "feed", 8: "batch"}
    assert [r["id"] for r in merge.newer_records(records, attempts).collect()] == [7]
    # A record arriving exactly when the stored row was ingested keeps the stored row.
    tie = attempts.withColumn("ingested_at", F.lit(records.first()["received_at"]))
    assert merge.newer_records(records, tie).count() == 0
    assert merge.upsert_records(tie, records).where(F.col("origin") == "feed").count() == 0
    # A new id always wins.
    assert merge.newer_records(records, attempts.where(F.col("id") == 8)).count() == 1


def _write_feed_file(spark, folder, name, lines, start):
    _feed(spark, lines, start).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_feed_stream_restarts_without_double_counting(spark):
    arrivals = tempfile.mkdtemp(prefix="feed-arrivals-")
    out = run_folder(spark, "test_feed_stream")
    pipeline = FeedPipeline(out=out, scorer=lambda df: df.withColumn("pred", F.lit(0.5)))
    first = [(off, payload, r) for off, payload, r in LINES if off <= 12]
    second = [(20, GOOD.replace('"id": 7', '"id": 9'), None), (21, GOOD, None), (21, GOOD, None)]
    _write_feed_file(spark, arrivals, "part1", first, dt.datetime(2024, 1, 2, 20, 0))
    lines = feed_stream(spark, arrivals, glob="*.parquet")
    run_until_caught_up(pipeline, lines, f"{out}/_checkpoint")
    run_until_caught_up(pipeline, feed_stream(spark, arrivals), f"{out}/_checkpoint")  # nothing new
    _write_feed_file(spark, arrivals, "part2", second, dt.datetime(2024, 1, 2, 19, 0))  # late lines
    run_until_caught_up(pipeline, feed_stream(spark, arrivals), f"{out}/_checkpoint")

    accepted = {r["id"]: r["feed_offset"] for r in pipeline.accepted(spark).collect()}
    assert accepted == {7: 21, 9: 20}
    health = pipeline.hourly_health(spark).collect()
    assert sum(r["lines"] for r in health) == len(first) + len(second)
    assert sum(r["invalid_lines"] for r in health) == 11
    assert pipeline.quarantine(spark).count() == 11
    totals = pipeline.game_totals(spark).collect()
    assert [(r["gameid"], r["attempts"], r["makes"], r["points"]) for r in totals] == [(3, 2, 2, 4)]


def test_running_player_rows_equal_a_fresh_count(spark):
    # Made-up deliveries over three batches: a record moves to another
    # player, a new game starts, and a record is corrected by a later line.
    arrivals = tempfile.mkdtemp(prefix="feed-players-")
    out = run_folder(spark, "test_feed_players")

    def scorer(df):
        return df.withColumn("pred", F.lit(0.25) + F.col("distance") / 100)

    pipeline = FeedPipeline(out=out, scorer=scorer)
    second_player = GOOD.replace('"id": 7', '"id": 8').replace("Ana \\u0160ola", "Bo")
    batches = [
        [(1, GOOD, None), (2, second_player, None)],
        [(3, GOOD.replace("Ana \\u0160ola", "Bo").replace('"distance": 4.5', '"distance": 9.0'), None),
         (4, GOOD.replace('"id": 7', '"id": 10').replace('"gameid": 3', '"gameid": 4')
          .replace("Ana \\u0160ola", "Cy"), None)],
        [(5, second_player.replace('"outcome": 1', '"outcome": 0'), None)],
    ]
    for i, lines in enumerate(batches):
        _write_feed_file(spark, arrivals, f"part{i}", lines, dt.datetime(2024, 1, 2, 20, 0))
        run_until_caught_up(pipeline, feed_stream(spark, arrivals), f"{out}/_checkpoint")

    diff = (F.col("outcome") - F.col("pred")) * (F.col("three") + 2)
    fresh = (scorer(valid_clock(pipeline.accepted(spark))).where("player_name is not null")
             .groupBy("player_name").agg(F.count("*").alias("attempts"), F.avg(diff).alias("mean_diff")))
    want = sorted((r["player_name"], r["attempts"], round(r["mean_diff"], 12)) for r in fresh.collect())
    got = sorted((r["player_name"], r["attempts"], round(r["mean_diff"], 12))
                 for r in pipeline.player_leaderboard(spark).collect())
    assert got == want
    assert [name for name, _, _ in got] == ["Bo", "Cy"]


def test_corrections_in_batches_equal_corrections_at_once(spark, sf_mid):
    from expected_outcomes.sources.attempts import load_current_attempts, read_table
    current = load_current_attempts(spark, sf_mid).withColumn("last_correction_id", F.lit(None).cast("bigint"))
    corrections = read_table(spark, sf_mid, "shot_corrections")
    cut = corrections.approxQuantile("correction_id", [0.5], 0.0)[0]
    once, twice = run_folder(spark, "test_once"), run_folder(spark, "test_twice")
    write_curated(current, once)
    write_curated(current, twice)
    apply_corrections_to_table(spark, once, corrections)
    apply_corrections_to_table(spark, twice, corrections.where(F.col("correction_id") <= cut))
    apply_corrections_to_table(spark, twice, corrections.where(F.col("correction_id") > cut))
    apply_corrections_to_table(spark, twice, corrections)  # re-running changes nothing
    cols = ["id", "outcome", "fouled", "shotclock", "last_correction_id"]
    a = sorted(tuple(r) for r in read_curated(spark, once).select(*cols).collect())
    b = sorted(tuple(r) for r in read_curated(spark, twice).select(*cols).collect())
    assert a == b
