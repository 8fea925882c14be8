"""Data-quality reports on attempts: rule counts, schedule and roster checks.

The schedule and the roster are joined without hints: Spark broadcasts them
where their measured size allows it and otherwise splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def distinct_games(games: DataFrame) -> DataFrame:
    """The schedule with each listed-twice game once."""
    return games.dropDuplicates(["gameid"])


def validation_report(raw: DataFrame, current: DataFrame, games: DataFrame) -> DataFrame:
    """How many attempts break each data rule; all nine rules, zero included.

    exact_copy and older_version count raw deliveries; the other rules count
    current attempts, and a row can break several. share is rows divided by
    the number of current attempts.
    """
    versions = raw.groupBy("id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
    delivery = (versions.groupBy("id").agg(F.sum("copies").alias("rows"),
                                           F.count(F.lit(1)).alias("versions"))
                .agg(F.sum(F.col("rows") - F.col("versions")).alias("exact_copy"),
                     F.sum(F.col("versions") - 1).alias("older_version")))
    known = distinct_games(games).select("gameid", F.lit(True).alias("_known"))
    checked = current.join(known, on="gameid", how="left")
    null_feature = (F.col("outcome").isNull() | F.col("contested").isNull()
                    | F.col("closestdefdist").isNull() | F.col("dribblesbefore").isNull()
                    | F.col("shooterspeed").isNull())
    rules: list[tuple[str, Column]] = [
        ("null_shotclock", F.col("shotclock").isNull()),
        ("shotclock_over_24", F.col("shotclock") > 24),
        ("negative_shotclock", F.col("shotclock") < 0),
        ("null_player_name", F.col("player_name").isNull()),
        ("null_outcome", F.col("outcome").isNull()),
        ("null_feature", null_feature),
        ("unknown_game", F.col("_known").isNull()),
    ]
    per_current = checked.agg(F.count(F.lit(1)).alias("current"),
                              *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    current_rules = per_current.select(
        "current", F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("rows"))
                                      for n, _ in rules])))
    delivery_rules = delivery.select(
        F.lit(None).cast("bigint").alias("current"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"),
                                    F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows"))
                           for n in ("exact_copy", "older_version")])))
    # Nine rows in all: the window below spans the report, not attempts.
    report = Window.partitionBy(F.lit(0))
    return (delivery_rules.unionByName(current_rules)
            .select("rule", "rows", F.try_divide("rows", F.max("current").over(report)).alias("share")))


def game_consistency(current: DataFrame, games: DataFrame) -> DataFrame:
    """One row per (attempt, problem) against the schedule: unknown_game,
    postponed_game, date_mismatch, season_mismatch."""
    sched = distinct_games(games).select(
        "gameid", F.col("game_date").alias("_sched_date"), F.col("season").alias("_sched_season"),
        F.col("status").alias("_status"), F.lit(True).alias("_known"))
    joined = current.select("id", "gameid", "game_date", "season").join(sched,
                            on="gameid", how="left")
    problems = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_game")),
        F.when(F.col("_status") == "postponed", F.lit("postponed_game")),
        F.when(F.col("_known") & ~F.col("game_date").eqNullSafe(F.col("_sched_date")), F.lit("date_mismatch")),
        F.when(F.col("_known") & ~F.col("season").eqNullSafe(F.col("_sched_season")), F.lit("season_mismatch")),
    )
    return (joined.select("id", "gameid", F.explode(F.array_compact(problems)).alias("problem")))


def late_arrivals(current: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per season: attempts, late ones (ingested `lag_days` or more after the
    game date at 00:00 UTC), their share and the largest lag in whole days."""
    # Epoch arithmetic keeps both sides in UTC whatever the session time zone.
    day = 86400
    game_start = F.unix_date("game_date").cast("bigint") * day
    arrived = F.unix_seconds("ingested_at")
    late = arrived >= game_start + lag_days * day
    lag = F.floor(arrived / day) - F.unix_date("game_date")
    return (current.groupBy("season")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(late, 1)).alias("late"),
                 F.max(lag).cast("int").alias("max_lag_days"))
            .select("season", "attempts", "late", (F.col("late") / F.col("attempts")).alias("late_share"),
                    "max_lag_days"))


def roster_names(players: DataFrame) -> DataFrame:
    """Per roster name: distinct player ids (ascending) and how many."""
    return (players.groupBy("player_name")
            .agg(F.array_sort(F.collect_set("player_id")).alias("player_ids"))
            .withColumn("holders", F.size("player_ids")))


def resolve_player_ids(current: DataFrame, players: DataFrame) -> DataFrame:
    """Attach the roster id by exact name; flag null, unknown and shared names."""
    names = roster_names(players)
    # Null names match nothing; kept out of the join, they cannot pile up in
    # one task of a shuffle join.
    attempts = current.select("id", "player_name")
    named = attempts.where(F.col("player_name").isNotNull()).join(names,
                           on="player_name", how="left")
    joined = named.unionByName(attempts.where(F.col("player_name").isNull()), allowMissingColumns=True)
    match = (F.when(F.col("player_name").isNull(), F.lit("null_name"))
             .when(F.col("holders").isNull(), F.lit("none"))
             .when(F.col("holders") >= 2, F.lit("ambiguous"))
             .otherwise(F.lit("exact")))
    return joined.select("id", "player_name",
                         F.when(match == "exact", F.col("player_ids")[0]).cast("bigint").alias("player_id"),
                         match.alias("match"))


def shared_player_names(players: DataFrame, current: DataFrame) -> DataFrame:
    """Names held by two or more roster ids, with attempts carrying each."""
    shared = roster_names(players).where(F.col("holders") >= 2).drop("holders")
    counts = (current.where(F.col("player_name").isNotNull())
              .groupBy("player_name").agg(F.count(F.lit(1)).alias("attempts")))
    return (shared.join(counts, on="player_name", how="left")
            .select("player_name", "player_ids", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))


def _fold(c: Column) -> Column:
    """Trim white space of any kind at both ends, then lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_player_names(current: DataFrame, players: DataFrame) -> DataFrame:
    """Attempt names that match no roster name exactly, with a hint when the
    trimmed, lower-cased name matches a trimmed, lower-cased roster name."""
    counts = (current.where(F.col("player_name").isNotNull())
              .groupBy("player_name").agg(F.count(F.lit(1)).alias("attempts")))
    exact = players.select("player_name").distinct()
    folded = players.select(_fold(F.col("player_name")).alias("_folded")).distinct() \
                    .withColumn("near_match", F.lit(True))
    unknown = counts.join(exact, on="player_name", how="left_anti")
    hinted = unknown.withColumn("_folded", _fold(F.col("player_name"))).join(folded,
                            on="_folded", how="left")
    return hinted.select("player_name", "attempts",
                         F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))
