"""CSV round trips, and the shape of the physical plans at scale."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from expected_outcomes.plans import curation, features, volume
from expected_outcomes.sources.storage import run_folder

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType()),
                       T.StructField("n", T.LongType())])

# Made-up names for the test, with the characters CSV must carry intact.
ROWS = [("A, B", 0.1 + 0.2, 1), ('say "hi"', -1e-300, 2), ("Šarsen ", 1 / 3, 3),
        (" lead", None, None), ("two\nlines", 2.5, 5), (None, 0.0, 6)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_relational_plans(spark, sf_small):
    for df in (features.prepared_attempts(spark, sf_small),
               curation.validate_shot_attempts(spark, sf_small),
               volume.approx_distance_percentiles(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_windows_are_partitioned(spark, sf_small):
    df = features.shot_number(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" in text
    # Every window over attempts is partitioned: no single-partition exchange.
    assert "SinglePartition" not in text
    scan = curation.valid_row_count(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan and "closestdefapproach" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_numbering_shots_shuffles_no_approach_lists(spark, sf_small):
    plan = features.prepared_attempts(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    above, numbering, below = plan.partition("windowspecdefinition(gameid")
    assert numbering and "closestdefapproach" in below and "closestdefapproach" not in above


def test_counts_of_dropped_rows_read_only_shot_clocks(spark, tmp_path, sf_small):
    from expected_outcomes.operators.prepare import preparation_counts
    from expected_outcomes.sources.attempts import load_current_attempts, read_table

    raw = read_table(spark, sf_small, "shot_attempts")
    ids = [r[0] for r in features.prepared_attempts(spark, sf_small).select("id").orderBy("id").limit(6).collect()]
    # Made up for the test: a delivery that comes twice, no clock, too long a clock, no outcome, no player and list.
    some = raw.where(F.col("id").isin(ids))
    made = some.unionByName(some.where(F.col("id") == ids[0])).withColumns({
        "shotclock": F.when(F.col("id") == ids[2], F.lit(24.5)).when(F.col("id") != ids[1], F.col("shotclock")),
        "outcome": F.when(F.col("id") != ids[3], F.col("outcome")),
        "player_name": F.when(F.col("id") != ids[4], F.col("player_name")),
        "closestdefapproach": F.when(F.col("id") != ids[4], F.col("closestdefapproach"))})
    for name, attempts, expected in (("some", made, (6, 2, 1, 3)), ("none", made.where("false"), (0, 0, 0, 0))):
        tables, out = str(tmp_path / name), str(tmp_path / f"{name}_out")
        attempts.write.parquet(f"{tables}/shot_attempts.parquet")
        prepared = features.prepare_shot_features(spark, tables, out)
        assert prepared.count() == expected[-1]
        assert tuple(spark.read.parquet(f"{out}/preparation_counts").first()) == expected
        current = load_current_attempts(spark, tables)
        assert tuple(preparation_counts(current).first()) == expected
        plan = preparation_counts(current, prepared)._jdf.queryExecution().executedPlan().toString()
        assert "shotclock" in plan and "shooterspeed" not in plan


def test_feed_lines_are_parsed_once_whatever_filters_follow(spark, sf_small):
    from expected_outcomes.sources.attempts import read_table
    from expected_outcomes.sources.feed import accepted_feed_records, parse_feed, quarantined_lines

    feed = read_table(spark, sf_small, "shot_feed")
    for df in (accepted_feed_records(feed), quarantined_lines(parse_feed(feed))):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("from_json") == 1


def test_any_source_conforms_to_the_attempt_schema(spark, sf_small):
    from expected_outcomes.schema import ATTEMPT_SCHEMA
    from expected_outcomes.sources.attempts import conform, read_source, read_table
    raw = read_table(spark, sf_small, "shot_attempts")
    path = run_folder(spark, "test_sources") + "/attempts_json"
    raw.write.mode("overwrite").json(path)
    again = conform(read_source(spark, path, "json"))
    assert again.schema == conform(raw).schema
    assert [f.name for f in again.schema.fields] == [f.name for f in ATTEMPT_SCHEMA.fields]
    assert again.count() == raw.count()
    narrow = conform(raw.select("id", "player_name"))
    assert narrow.where("distance IS NOT NULL").count() == 0
