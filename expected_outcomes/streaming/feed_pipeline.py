"""Structured Streaming over the live attempt feed.

One streaming query reads feed lines and hands each micro-batch to
`FeedPipeline.process`, which keeps these tables current under `out`:

* `quarantine/`: invalid lines with the first failing check.
* `health_lines/`, `health_ids/`: per-batch partial counts per source and
  hour, from which the hourly health report is aggregated.
* `accepted/`: the latest valid delivery of each attempt (greatest offset).
* optionally the curated attempts table, upserted with accepted records.
* optionally `scored/` and `game_players/`: the make probability of each record,
  and sums per game and player, renewed for the games a batch touches. Game
  totals and the player leaderboard add up those sums.

Exactly once: everything a batch appends is written to a folder keyed by
its batch id and overwritten if the batch is replayed after a failure; the
upserts compare feed offsets, so replaying a batch changes nothing. The
stream's progress lives in `checkpoint`, a folder on shared storage, so a
restart continues where the last committed batch ended. Late lines need no
watermark: they update the hour and game they belong to whenever they come.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from expected_outcomes.functions.columns import shot_value
from expected_outcomes.operators.prepare import valid_clock
from expected_outcomes.plans.curation import upsert_feed_records
from expected_outcomes.schema import FEED_FIELDS
from expected_outcomes.sources.feed import (FEED_SCHEMA, latest_per_id, parse_feed,
                                            quarantined_lines, valid_records)
from expected_outcomes.sources.storage import discard, materialize, read_table_if_exists
from expected_outcomes.sources.versions import change_rows, latest_version, read_rows, replace_rows

log = logging.getLogger(__name__)

RECORD_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in FEED_FIELDS]
                             + [T.StructField("feed_offset", T.LongType()), T.StructField("received_at", T.TimestampType())])
RECORD_COLUMNS = RECORD_SCHEMA.names

# A scorer adds a `pred` column (make probability) to feed records.
Scorer = Callable[[DataFrame], DataFrame]


def feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines as a stream from parquet files arriving in `folder` or its
    sub-folders (for example one per delivery date)."""
    reader = (spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write this batch's rows to `path/batch_id=<id>`, replacing a previous
    attempt of the same batch; other batches' folders stay."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _put(spark: SparkSession, path: str, key: str, rows: DataFrame, touched: DataFrame | None = None) -> None:
    """Replace the rows of the touched keys by `rows`; a touched key without any loses its own."""
    if latest_version(spark, path) is None:
        replace_rows(rows, path, [key])
    else:
        change_rows(spark, path, rows, touched)


def game_player_sums(scored: DataFrame) -> DataFrame:
    """Per game and player, the sums that both running summaries add up."""
    value = shot_value("three")
    return (scored.groupBy("gameid", "player_name")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum("outcome").cast("bigint").alias("makes"),
                 F.sum(F.col("outcome") * value).cast("bigint").alias("points"),
                 F.sum(F.col("pred") * value).alias("expected_points"),
                 F.sum((F.col("outcome") - F.col("pred")) * value).alias("diff"),
                 F.count(F.col("outcome") * value).alias("valued"),
                 F.max("received_at").alias("last_received_at")))


@dataclass
class FeedPipeline:
    """Per-batch logic of the feed stream; see the module docstring."""
    out: str
    curated_path: str | None = None
    scorer: Scorer | None = None
    health: bool = True

    @property
    def accepted_path(self) -> str:
        return f"{self.out}/accepted"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_feed(batch).persist()
        try:
            _write_batch_partition(quarantined_lines(parsed), f"{self.out}/quarantine", batch_id)
            if self.health:
                self._write_health(parsed, batch_id)
            records = materialize(latest_per_id(valid_records(parsed)))
        finally:
            parsed.unpersist()
        previous = self._replaced(spark, records, batch_id)
        self._upsert_accepted(spark, records, previous)
        if self.curated_path:
            upsert_feed_records(spark, self.curated_path, records)
        if self.scorer is not None:
            self._refresh_summaries(spark, records, previous)
        discard(records)

    def _replaced(self, spark: SparkSession, records: DataFrame, batch_id: int) -> DataFrame:
        """The versions of this batch's ids from before the batch: only the
        columns the upserts compare or touch. They are kept under the batch's
        id, because a replay after a failure finds some tables updated already
        and could no longer tell whose totals have to change."""
        path = f"{self.out}/replaced/{batch_id}"
        if latest_version(spark, path) is None:
            replace_rows(self.accepted(spark).select("id", "feed_offset", "gameid")
                         .join(records.select("id"), on="id", how="left_semi"), path, ["id"])
        return read_rows(spark, path)

    def _write_health(self, parsed: DataFrame, batch_id: int) -> None:
        hour = F.window("received_at", "1 hour").start.alias("window_start")
        lines = (parsed.groupBy("source", hour)
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_lines")))
        ids = (parsed.where(F.col("reason").isNull())
               .select("source", hour, "id").distinct())
        _write_batch_partition(lines, f"{self.out}/health_lines", batch_id)
        _write_batch_partition(ids, f"{self.out}/health_ids", batch_id)

    def _upsert_accepted(self, spark: SparkSession, records: DataFrame, previous: DataFrame) -> None:
        """Keep the greatest feed offset per id; a replayed batch ties and
        changes nothing."""
        newer = (records.join(previous.select("id", F.col("feed_offset").alias("_stored_offset")),
                              on="id", how="left")
                 .where(F.col("_stored_offset").isNull() | (F.col("feed_offset") > F.col("_stored_offset")))
                 .select(*RECORD_COLUMNS))
        _put(spark, self.accepted_path, "id", newer)

    def _refresh_summaries(self, spark: SparkSession, records: DataFrame, previous: DataFrame) -> None:
        """Rescore the games this batch touched, including the game of any
        record it replaced (a new record can shift the shot numbers of others
        in its game), and replace their scores and sums. No player's history is
        read: the sums of other games still hold."""
        games = records.select("gameid").unionByName(previous.select("gameid")).where("gameid is not null").distinct()
        kept = valid_clock(self.accepted(spark))
        scored = materialize(self._scored(kept.join(games, on="gameid", how="left_semi")))
        self._upsert_scores(spark, scored, games)
        _put(spark, f"{self.out}/game_players", "gameid", game_player_sums(scored), games)
        discard(scored)

    def _upsert_scores(self, spark: SparkSession, scored: DataFrame, games: DataFrame) -> None:
        """Keep `scored/`: the make probability of every accepted record that
        is complete enough to score."""
        _put(spark, f"{self.out}/scored", "gameid", scored.select(*RECORD_COLUMNS, "pred"), games)

    def _scored(self, records: DataFrame) -> DataFrame:
        scored = self.scorer(records)
        return scored.where(F.col("pred").isNotNull() & F.col("outcome").isNotNull())

    # ------------------------------------------------------------ results

    def _table(self, spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
        """A table the stream keeps; empty as long as no batch had rows for it."""
        found = read_table_if_exists(spark, f"{self.out}/{name}")
        return spark.createDataFrame([], schema) if found is None else found

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (self._table(spark, "quarantine", "feed_offset long, received_at timestamp, source string, "
                                                 "payload string, reason string")
                .select("feed_offset", "received_at", "source", "payload", "reason"))

    def accepted(self, spark: SparkSession) -> DataFrame:
        """The latest valid delivery of each attempt. Before the first batch Spark
        knows that there is none, so it reads nothing to join with them."""
        found = read_rows(spark, self.accepted_path)
        return spark.createDataFrame([], RECORD_SCHEMA).where(F.lit(False)) if found is None else found

    def hourly_health(self, spark: SparkSession) -> DataFrame:
        """Per source and hour: lines, invalid lines and distinct valid ids,
        summed over every batch so far."""
        hour = "source string, window_start timestamp"
        lines = (self._table(spark, "health_lines", f"{hour}, lines long, invalid_lines long")
                 .groupBy("source", "window_start")
                 .agg(F.sum("lines").alias("lines"), F.sum("invalid_lines").alias("invalid_lines")))
        ids = (self._table(spark, "health_ids", f"{hour}, id long")
               .groupBy("source", "window_start")
               .agg(F.countDistinct("id").alias("attempts")))
        return (lines.join(ids, on=["source", "window_start"], how="left")
                .select("source", "window_start", "lines", "invalid_lines",
                        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))

    def _sums(self, spark: SparkSession) -> DataFrame:
        found = read_rows(spark, f"{self.out}/game_players")
        scored = T.StructType([*RECORD_SCHEMA, T.StructField("pred", T.DoubleType())])
        return game_player_sums(spark.createDataFrame([], scored)) if found is None else found

    def game_totals(self, spark: SparkSession) -> DataFrame:
        """Per game: attempts, makes, points, expected points, last arrival."""
        sums = [F.sum(c).alias(c) for c in ("attempts", "makes", "points", "expected_points")]
        return self._sums(spark).groupBy("gameid").agg(*sums, F.max("last_received_at").alias("last_received_at"))

    def player_leaderboard(self, spark: SparkSession) -> DataFrame:
        """Per player: attempts and mean points above expectation."""
        return (self._sums(spark).where(F.col("player_name").isNotNull()).groupBy("player_name")
                .agg(F.sum("attempts").alias("attempts"), F.try_divide(F.sum("diff"), F.sum("valued")).alias("mean_diff")))

    def scores(self, spark: SparkSession) -> DataFrame:
        found = read_rows(spark, f"{self.out}/scored")
        scored = T.StructType([*RECORD_SCHEMA, T.StructField("pred", T.DoubleType())])
        return spark.createDataFrame([], scored) if found is None else found


def run_until_caught_up(pipeline: FeedPipeline, lines: DataFrame, checkpoint: str,
                        name: str | None = None) -> None:
    """Process every line available now, then stop; a later call with the
    same checkpoint continues from the last committed batch."""
    writer = (lines.writeStream.foreachBatch(pipeline.process)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
