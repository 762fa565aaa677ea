"""Validate and decode topic records into typed messages and profile changes.

Decoding runs as one JVM-side expression per record: the value is parsed
to a VARIANT, which keeps the JSON type of every field, so a quoted number,
a JSON null and an absent field are told apart without a Python UDF.

A record is valid only when every required field is present with the
right JSON type. Invalid records are not dropped silently: they go to a
quarantine with the first failing check as the reason, in this order:
``null_value``, ``bad_json``, ``missing_field``, ``bad_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.sources.topics import text

NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

MESSAGE_COLUMNS = ["partition", "offset", "ts", "key", "time", "user_id", "subject", "rate"]
PROFILE_COLUMNS = ["partition", "offset", "ts", "key", "user_id", "rank", "age", "deleted"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "reason"]


def _field(doc: str, name: str) -> Column:
    return F.expr(f"variant_get({doc}, '$.{name}')")


def _kind(v: Column) -> Column:
    """The JSON type of a variant as Spark names it: BIGINT, STRING, DECIMAL(p,s), ..."""
    return F.call_function("schema_of_variant", v)


def _absent(v: Column) -> Column:
    """Field missing from the object or a JSON null."""
    return v.isNull() | F.call_function("is_variant_null", v)


def _is_int(v: Column, bits32: bool, quoted: bool = False) -> Column:
    """A JSON integer or, with ``quoted``, also a string of digits that may begin with a minus sign."""
    ok = _kind(v) == F.lit("BIGINT")
    n = _get(v, "bigint")
    if quoted:
        digits = F.coalesce(_get(v, "string").rlike(r"\A-?[0-9]+\z"), F.lit(False))
        ok = ok | ((_kind(v) == F.lit("STRING")) & digits & n.isNotNull())
    if bits32:
        ok = ok & n.between(INT32_MIN, INT32_MAX)
    return ok


def _is_text(v: Column, non_empty: bool) -> Column:
    ok = _kind(v) == F.lit("STRING")
    if non_empty:
        ok = ok & (F.call_function("variant_get", v, F.lit("$"), F.lit("string")) != F.lit(""))
    return ok


def _get(v: Column, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_name))


def _staged(log: DataFrame) -> DataFrame:
    """Envelope columns plus the value parsed once as ``_doc`` (null unless a JSON object).

    The parser ignores what follows the first JSON value, so the value is
    parsed as the first element of an array whose second is the value's own
    hash: only if that one is found in its place, the object was all there is.
    Of a field name that an object repeats, the last value counts, as JSON readers
    have it; Spark does so only by a session setting, which is made here.
    """
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = log.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        text("key").alias("key"),
        text("value").alias("value"),
        F.col("value").isNull().alias("_null"),
        # An object is a parsed document whose first non-blank character is
        # a brace; checking the text avoids walking the whole document.
        F.expr(
            "CASE WHEN is_valid_utf8(cast(value AS string)) "
            "AND (startswith(cast(value AS string), '{') OR cast(value AS string) RLIKE '^[ \\t\\r\\n]*[{]') "
            "THEN try_parse_json(concat('[', cast(value AS string), ',', xxhash64(value), ']')) END"
        ).alias("_pair"),
        F.xxhash64("value").alias("_hash"),
    )
    whole = F.expr("try_variant_get(_pair, '$[1]', 'bigint') = _hash")
    return rows.withColumn("_doc", F.when(whole, F.expr("variant_get(_pair, '$[0]')"))).drop("_pair", "_hash")


def parse_objects(log: DataFrame) -> DataFrame:
    """Topic, position, timestamp and payload of every stored row whose value is a JSON object, as VARIANT ``doc``."""
    parsed = _barrier(_staged(log).select("topic", "partition", "offset", "ts", F.col("_doc").alias("doc")))
    return parsed.filter("doc is not null")


def _with_fields(log: DataFrame, *names: str) -> DataFrame:
    """The envelope and whether the value is a JSON object, with each named field taken out of it once, as VARIANT.

    Checks and conversions use a field several times; behind the barrier they share one lookup.
    """
    staged = _staged(log)
    envelope = [c for c in staged.columns if c != "_doc"]
    fields = [_field("_doc", name).alias(f"_{name}") for name in names]
    return _barrier(staged.select(*envelope, F.col("_doc").isNull().alias("_bad"), *fields))


def _barrier(df: DataFrame) -> DataFrame:
    """Stop Catalyst from inlining the parse into later filters.

    A filter on ``reason`` would otherwise be pushed below the projection
    with the parse substituted into every field check -- a dozen parses per
    record. Filters are not pushed through a generator's output, so the
    row passes through a one-element ``inline`` and is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_messages(log: DataFrame, quoted_numbers: bool = False) -> DataFrame:
    """Every stored row of the messages log with its decoded fields and ``reason``.

    ``quoted_numbers`` also accepts integers written as JSON strings.

    ``reason`` is null for a valid record. Rows stored twice are not merged
    here; see :func:`decode_messages`. ``value`` keeps the raw text for the
    quarantine and is pruned away when not selected.
    """
    parsed = _with_fields(log, "time", "userId", "topic", "rate")
    f_time, f_user, f_topic, f_rate = (F.col(c) for c in ("_time", "_userId", "_topic", "_rate"))
    missing = _absent(f_time) | _absent(f_user) | _absent(f_topic) | _absent(f_rate)
    numbers = _is_int(f_time, False, quoted_numbers) & _is_int(f_rate, True, quoted_numbers)
    typed = numbers & _is_text(f_user, True) & _is_text(f_topic, False)
    reason = (
        F.when(F.col("_null"), F.lit(NULL_VALUE))
        .when(F.col("_bad"), F.lit(BAD_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~typed, F.lit(BAD_TYPE))
    )
    return _barrier(
        parsed.select(
            "topic",
            "partition",
            "offset",
            "ts",
            "key",
            "value",
            _get(f_time, "bigint").alias("time"),
            _get(f_user, "string").alias("user_id"),
            _get(f_topic, "string").alias("subject"),
            _get(f_rate, "int").alias("rate"),
            reason.alias("reason"),
        )
    )


def parse_profiles(log: DataFrame, quoted_numbers: bool = False) -> DataFrame:
    """Every stored row of the users changelog with decoded fields and ``reason``.

    A null value with a key is a delete (valid). A null value without a key
    cannot delete anything and is quarantined as ``null_value``.
    """
    parsed = _with_fields(log, "userId", "rank", "age")
    f_user, f_rank, f_age = (F.col(c) for c in ("_userId", "_rank", "_age"))
    missing = _absent(f_user) | _absent(f_rank)
    age_ok = _absent(f_age) | _is_int(f_age, True, quoted_numbers)
    typed = _is_text(f_user, True) & _is_int(f_rank, True, quoted_numbers) & age_ok
    deleted = F.col("_null") & F.col("key").isNotNull()
    reason = (
        F.when(deleted, F.lit(None).cast("string"))
        .when(F.col("_null"), F.lit(NULL_VALUE))
        .when(F.col("_bad"), F.lit(BAD_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~typed, F.lit(BAD_TYPE))
    )
    return _barrier(
        parsed.select(
            "topic",
            "partition",
            "offset",
            "ts",
            "key",
            "value",
            F.when(~deleted, _get(f_user, "string")).alias("user_id"),
            F.when(~deleted, _get(f_rank, "int")).alias("rank"),
            F.when(~deleted, _get(f_age, "int")).alias("age"),
            deleted.alias("deleted"),
            reason.alias("reason"),
        )
    )


def decode_messages(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed messages: one row per valid distinct position of the messages log.

    Copies of a position are equal whole rows, so they are merged with a
    key-only ``distinct`` over the narrow typed columns (a hash aggregate
    that reduces map-side) rather than by keeping the first of each column.

    With ``dedupe=False`` a position stored twice gives two equal rows; a
    caller that shuffles the rows anyway (a keyed scan or aggregate) drops
    the copies inside its own exchange instead of paying for a second one.
    """
    rows = parse_messages(log).filter(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    return rows.distinct() if dedupe else rows


def decode_profiles(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed profile changes: one row per upsert or delete of the users changelog."""
    rows = parse_profiles(log).filter(F.col("reason").isNull()).select(*PROFILE_COLUMNS)
    return rows.distinct() if dedupe else rows


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid distinct positions with the raw key and value text and the reason.

    The filter runs before the de-duplication shuffle, so only the (rare)
    bad records and their raw text are shuffled.
    """
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).distinct()


def message_quarantine(log: DataFrame) -> DataFrame:
    return quarantine(parse_messages(log))


def profile_quarantine(log: DataFrame) -> DataFrame:
    return quarantine(parse_profiles(log))


# Expected-result SQL (DuckDB dialect) for the decoders, written independently
# of the VARIANT-based Spark code: DuckDB's JSON functions classify each
# field. The views ``message_log`` and ``profile_log`` hold the landed logs.
# ``decoded_messages`` / ``decoded_profiles`` carry every distinct record
# with its reason; the typed tables are the rows whose reason is null.
_JSON_INT = "json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(doc, '$.{f}') AS BIGINT) IS NOT NULL"
_JSON_INT32 = (
    "json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT') "
    "AND try_cast(json_extract(doc, '$.{f}') AS BIGINT) BETWEEN -2147483648 AND 2147483647"
)
_ABSENT = "coalesce(json_type(doc, '$.{f}'), 'NULL') = 'NULL'"

DECODED_MESSAGES_SQL = f"""
decoded_messages AS (
  SELECT 'messages' AS topic, "partition", "offset", ts, key,
    CASE WHEN reason IS NULL THEN CAST(json_extract(doc, '$.time') AS BIGINT) END AS time,
    CASE WHEN reason IS NULL THEN json_extract_string(doc, '$.userId') END AS user_id,
    CASE WHEN reason IS NULL THEN json_extract_string(doc, '$.topic') END AS subject,
    CASE WHEN reason IS NULL THEN CAST(json_extract(doc, '$.rate') AS INTEGER) END AS rate,
    value, reason
  FROM (
    SELECT *,
      CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN {_ABSENT.format(f='time')} OR {_ABSENT.format(f='userId')}
          OR {_ABSENT.format(f='topic')} OR {_ABSENT.format(f='rate')} THEN 'missing_field'
        WHEN NOT ({_JSON_INT.format(f='time')})
          OR json_type(doc, '$.userId') <> 'VARCHAR' OR json_extract_string(doc, '$.userId') = ''
          OR json_type(doc, '$.topic') <> 'VARCHAR'
          OR NOT ({_JSON_INT32.format(f='rate')}) THEN 'bad_type'
      END AS reason
    FROM (
      SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                     THEN value END AS doc
      FROM (
        SELECT DISTINCT "partition", "offset", "timestamp" AS ts,
          decode(key) AS key, decode(value) AS value
        FROM message_log
      )
    )
  )
)"""

DECODED_PROFILES_SQL = f"""
decoded_profiles AS (
  SELECT 'users' AS topic, "partition", "offset", ts, key,
    CASE WHEN reason IS NULL AND NOT deleted THEN json_extract_string(doc, '$.userId') END AS user_id,
    CASE WHEN reason IS NULL AND NOT deleted THEN CAST(json_extract(doc, '$.rank') AS INTEGER) END AS rank,
    CASE WHEN reason IS NULL AND NOT deleted THEN TRY_CAST(json_extract(doc, '$.age') AS INTEGER) END AS age,
    deleted, value, reason
  FROM (
    SELECT *,
      CASE
        WHEN deleted THEN NULL
        WHEN value IS NULL THEN 'null_value'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN {_ABSENT.format(f='userId')} OR {_ABSENT.format(f='rank')} THEN 'missing_field'
        WHEN json_type(doc, '$.userId') <> 'VARCHAR' OR json_extract_string(doc, '$.userId') = ''
          OR NOT ({_JSON_INT32.format(f='rank')})
          OR NOT ({_ABSENT.format(f='age')} OR ({_JSON_INT32.format(f='age')})) THEN 'bad_type'
      END AS reason
    FROM (
      SELECT *, value IS NULL AND key IS NOT NULL AS deleted,
        CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
             THEN value END AS doc
      FROM (
        SELECT DISTINCT "partition", "offset", "timestamp" AS ts,
          decode(key) AS key, decode(value) AS value
        FROM profile_log
      )
    )
  )
)"""

# Typed views over the two CTEs above.
TYPED_SQL = f"""
{DECODED_MESSAGES_SQL},
{DECODED_PROFILES_SQL},
messages AS (
  SELECT "partition", "offset", ts, key, time, user_id, subject, rate
  FROM decoded_messages WHERE reason IS NULL
),
profile_changes AS (
  SELECT "partition", "offset", ts, key, user_id, rank, age, deleted
  FROM decoded_profiles WHERE reason IS NULL
)"""

DECODE_MESSAGES_SQL = f"WITH {TYPED_SQL}\nSELECT * FROM messages"
DECODE_PROFILES_SQL = f"WITH {TYPED_SQL}\nSELECT * FROM profile_changes"
QUARANTINE_RECORDS_SQL = f"""WITH {TYPED_SQL}
SELECT topic, "partition", "offset", key, value, reason FROM decoded_messages WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", key, value, reason FROM decoded_profiles WHERE reason IS NOT NULL"""
