"""Column names, types and orders shared by every job.

The attempt table is the fact table: one row per delivered version of a shot
attempt. The model reads 14 numeric features in a fixed order; the order
matters because coefficients and importances are reported per position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source columns of a delivered attempt, with the type each is read as.
ATTEMPT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("player_name", T.StringType()),
    ("qsp", T.DoubleType()),
    ("qsq", T.DoubleType()),
    ("three", T.IntegerType()),
    ("fouled", T.IntegerType()),
    ("period", T.IntegerType()),
    ("season", T.IntegerType()),
    ("outcome", T.IntegerType()),
    ("distance", T.DoubleType()),
    ("shottype", T.StringType()),
    ("contested", T.IntegerType()),
    ("locationx", T.DoubleType()),
    ("locationy", T.DoubleType()),
    ("shotclock", T.DoubleType()),
    ("endgameclock", T.DoubleType()),
    ("closestdefdist", T.DoubleType()),
    ("closestdefapproach", T.StringType()),
    ("dribblesbefore", T.IntegerType()),
    ("shooterspeed", T.DoubleType()),
    ("shootervelangle", T.DoubleType()),
    ("gameid", T.LongType()),
    ("game_date", T.DateType()),
    ("ingested_at", T.TimestampType()),
]
ATTEMPT_COLUMNS = [name for name, _ in ATTEMPT_FIELDS]
ATTEMPT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ATTEMPT_FIELDS])

# The 21 source columns the model jobs project from the attempt table.
MODEL_SOURCE_COLUMNS = [
    "id", "player_name", "qsp", "qsq", "three", "fouled", "period", "season",
    "outcome", "distance", "shottype", "contested", "locationx", "locationy",
    "shotclock", "endgameclock", "closestdefdist", "closestdefapproach",
    "dribblesbefore", "shooterspeed", "shootervelangle",
]

# Model features, in the order the model sees them.
FEATURES = [
    "endgameclock",
    "period",
    "totalgameclock",
    "locationx",
    "locationy",
    "distance",
    "shotclock",
    "contested",
    "closestdefdist",
    "shotnumber",
    "dribblesbefore",
    "shooterspeed",
    "shootervelangle",
    "distance_x_closestdefdist",
]
LABEL = "outcome"

# Columns of the model-ready attempt table, in output order.
PREPARED_COLUMNS = [
    "id", "player_name", "gameid", "game_date", "season", "period",
    "endgameclock", "totalgameclock", "shotnumber", "locationx", "locationy",
    "distance", "shotclock", "contested", "closestdefdist",
    "distance_x_closestdefdist", "dribblesbefore", "shooterspeed",
    "shootervelangle", "approach_value", "fouled", "three", "outcome",
    "shottype", "qsp", "qsq",
]

# What fitting a model and scoring attempts with it read: the key, the features, the
# label, and what the points of an attempt and its population follow from.
SCORING_COLUMNS = ["id", *FEATURES, LABEL, "fouled", "three"]

# Feed payload fields: every attempt column except the ingestion time.
FEED_FIELDS = [(n, t) for n, t in ATTEMPT_FIELDS if n != "ingested_at"]

SHOT_CORRECTION_FIELDS = ["outcome", "fouled", "shotclock"]
