"""Parsing and validating lines of the live attempt feed.

Each feed line carries one JSON object with the attempt fields. Deliveries
vary: keys in any case, numbers written as strings, missing ids, text in
flag fields, extra fields, cut-off lines and nulls. Parsing is one
`from_json` into a string map per line, then typed lookups that ignore key
case; it runs on executors as Spark expressions, no Python per line.

A line is valid when its payload is one complete JSON object with integer
`id` and `gameid`, a YYYY-MM-DD `game_date`, an integer `period` of at least
1, and `outcome`, `fouled` and `three` each 0 or 1. Invalid lines carry the
first failing check as `reason`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from expected_outcomes.functions.columns import number
from expected_outcomes.schema import FEED_FIELDS

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Reasons, in the order the checks run.
REASONS = ["null_payload", "not_json", "missing_id", "bad_id", "bad_date", "bad_period", "bad_flag"]

_INTEGER = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _integer(text: Column, dtype: str = "bigint") -> Column:
    """Integer value of a text, or null if it is not an integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return _integer(text, "bigint")
    if isinstance(dtype, T.IntegerType):
        return _integer(text, "int")
    if isinstance(dtype, T.DoubleType):
        return number(text)
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with its typed payload fields and `reason`.

    `reason` is null for valid lines. Output columns: feed_offset,
    received_at, source, payload, reason, then the attempt fields. The work
    is staged (parse, normalise keys, look up fields, type them) so each
    step is computed once per line and referenced, not recomputed, and
    filters on the result stay above the parse.

    Looking up and typing all fields in whole-stage code would make a method
    too long for the JVM to compile, which then interprets it for every line.
    Spark evaluates a projection with `exists` or `forall` in it by itself, in
    many short methods.
    """
    # Read as the only item of a list: anything after the object breaks the list or adds to it.
    items = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")),
                        T.ArrayType(T.MapType(T.StringType(), T.StringType())), {"allowSingleQuotes": "false"})
    parsed = F.transform(F.array(items), lambda one: F.when(F.size(one) == 1, one[0]))[0]
    complete = F.col("payload").rlike(r"(?s)^\s*\{.*\}\s*$")
    base = ["feed_offset", "received_at", "source", "payload"]
    lines = (feed.select(*base, parsed.alias("_map"), complete.alias("_complete"))
             .select(*base, "_complete", F.col("_map").isNull().alias("_unparsed"),
                     F.transform(F.map_keys("_map"), lambda k: F.lower(k)).alias("_keys"),
                     F.map_values("_map").alias("_values")))

    def field(name: str) -> Column:
        # Keys are matched ignoring case; the first matching key in the line wins.
        return F.get(F.col("_values"), F.array_position(F.col("_keys"), name).cast("int") - 1)

    raw = lines.select(*base, "_complete", "_unparsed",
                       F.coalesce(F.exists("_keys", lambda k: k == "id"), F.lit(False)).alias("_has_id"),
                       *[field(name).alias(f"_raw_{name}") for name, _ in FEED_FIELDS])
    flags = F.array("_raw_outcome", "_raw_fouled", "_raw_three")
    flags_ok = F.forall(flags, lambda flag: F.coalesce(_integer(flag, "int").isin(0, 1), F.lit(False)))
    typed = raw.select(*base, "_complete", "_unparsed", "_has_id", flags_ok.alias("_flags_ok"),
                       *[_typed(F.col(f"_raw_{name}"), dtype).alias(name) for name, dtype in FEED_FIELDS])

    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(F.col("_unparsed") | ~F.col("_complete"), F.lit("not_json"))
              .when(~F.col("_has_id"), F.lit("missing_id"))
              .when(F.col("id").isNull() | F.col("gameid").isNull(), F.lit("bad_id"))
              .when(F.col("game_date").isNull(), F.lit("bad_date"))
              .when(F.coalesce(F.col("period") < 1, F.lit(True)), F.lit("bad_period"))
              .when(~F.col("_flags_ok"), F.lit("bad_flag")))
    line = F.struct(reason.alias("reason"), *[F.col(name) for name, _ in FEED_FIELDS])
    # The optimizer moves a filter below a projection by substituting the
    # projected expressions, so a later filter on `reason` would parse the
    # payload again for every field it touches. A generator is a boundary
    # filters on its output do not cross: each line is parsed once.
    return typed.select(*base, F.inline(F.array(line)))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with the first failing check, payload unchanged."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("feed_offset", "received_at", "source", "payload", "reason"))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid lines as attempt records with feed_offset and received_at."""
    return (parsed.where(F.col("reason").isNull())
            .select(*[name for name, _ in FEED_FIELDS], "feed_offset", "received_at"))


def latest_per_id(records: DataFrame, order: str = "feed_offset") -> DataFrame:
    """One record per id: the one with the greatest feed offset. A line
    delivered twice is the same record, so it counts once."""
    w = Window.partitionBy("id").orderBy(F.col(order).desc())
    return (records.withColumn("_latest", F.row_number().over(w))
            .where(F.col("_latest") == 1).drop("_latest"))


def accepted_feed_records(feed: DataFrame) -> DataFrame:
    """Latest valid delivery of each attempt in a batch of feed lines."""
    return latest_per_id(valid_records(parse_feed(feed)))


def _sql_field(name: str) -> str:
    return (f"json_extract_string(payload, '$.\"' || "
            f"list_filter(keys, lambda k: lower(k) = '{name}')[1] || '\"')")


def _sql_typed(name: str, dtype: T.DataType) -> str:
    raw = f"raw_{name}"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        cast = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {cast}) END"
    if isinstance(dtype, T.DoubleType):
        v = f"TRY_CAST({raw} AS DOUBLE)"
        return f"CASE WHEN isfinite({v}) OR isinf({v}) THEN {v} END"
    if isinstance(dtype, T.DateType):
        return f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END"
    return raw


def _sql_flag(name: str) -> str:
    return (f"coalesce(regexp_full_match(raw_{name}, '-?[0-9]+') "
            f"AND TRY_CAST(raw_{name} AS INTEGER) IN (0, 1), false)")


# Every feed line parsed and validated, stated in DuckDB SQL over `shot_feed`.
PARSED_FEED_SQL = f"""
WITH feed_keys AS (
  SELECT feed_offset, received_at, source, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS keys
  FROM shot_feed),
feed_raw AS (
  SELECT *, {', '.join(f'{_sql_field(n)} AS raw_{n}' for n, _ in FEED_FIELDS)}
  FROM feed_keys),
feed_typed AS (
  SELECT feed_offset, received_at, source, payload, keys,
         {', '.join(f'raw_{n}' for n in ('outcome', 'fouled', 'three'))},
         {', '.join(f'{_sql_typed(n, t)} AS {n}' for n, t in FEED_FIELDS)}
  FROM feed_raw),
parsed_feed AS (
  SELECT feed_offset, received_at, source, payload,
         CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN keys IS NULL THEN 'not_json'
              WHEN NOT list_contains(list_transform(keys, lambda k: lower(k)), 'id') THEN 'missing_id'
              WHEN id IS NULL OR gameid IS NULL THEN 'bad_id'
              WHEN game_date IS NULL THEN 'bad_date'
              WHEN period IS NULL OR period < 1 THEN 'bad_period'
              WHEN NOT ({' AND '.join(_sql_flag(n) for n in ('outcome', 'fouled', 'three'))}) THEN 'bad_flag'
         END AS reason,
         {', '.join(n for n, _ in FEED_FIELDS)}
  FROM feed_typed),
accepted_feed AS (
  SELECT * EXCLUDE (payload, reason, source, latest) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_offset DESC) AS latest
    FROM parsed_feed WHERE reason IS NULL)
  WHERE latest = 1)
"""
