"""Column expressions for the stream outputs: means, labels and encodings.

All are built-in Spark expressions, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_div(s: Column, n: Column) -> Column:
    """``s div n`` truncated toward zero (-7 div 2 = -3), null when ``n`` is 0."""
    return F.when(n != 0, F.call_function("div", s, n))


def truncated_mean(s: Column, n: Column) -> Column:
    """The rate mean as the services compute it: integer division, then widened to double."""
    return truncated_div(s, n).cast("double")


def utc_hour(ms: Column) -> Column:
    """Start of the UTC hour of an epoch-millisecond time, whatever the session's zone."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def utc_day(ms: Column) -> Column:
    """UTC date of an epoch-millisecond time, whatever the session's zone."""
    day = F.lit(86_400_000)
    return F.date_from_unix_date(F.call_function("div", ms - F.pmod(ms, day), day).cast("int"))


def exact_mean(s: Column, n: Column) -> Column:
    return F.when(n != 0, s.cast("double") / n)


def time_of_day(ts: Column) -> Column:
    """Local time of day in the session zone, as ``LocalTime`` prints it.

    Zero seconds and a zero fraction are left out: ``00:01`` for one
    minute, ``00:00:10`` for ten seconds; a fraction keeps three digits,
    ``12:00:00.500``.
    """
    full = F.date_format(ts, "HH:mm:ss.SSS")
    no_ms = F.regexp_replace(full, r"\.000$", "")
    return F.regexp_replace(no_ms, r"^(\d\d:\d\d):00$", "$1")


def window_label(start: Column, end: Column, key: Column) -> Column:
    """Text key of a windowed aggregate: ``[HH:mm:ss-HH:mm:ss]: key``."""
    return F.format_string("[%s-%s]: %s", time_of_day(start), time_of_day(end), key)


def number_text(c: Column) -> Column:
    """Numbers as text: ``3`` for integers, ``4.0`` for doubles."""
    return c.cast("string")


def list_text(items: Column) -> Column:
    """A list rendered as ``List(a, b, c)``."""
    return F.concat(F.lit("List("), F.array_join(items, ", "), F.lit(")"))


def json_string(s: Column) -> Column:
    """A bare string as a JSON string value, quotes and escapes included."""
    return F.to_json(F.array(s)).substr(F.lit(2), F.length(F.to_json(F.array(s))) - 2)


def record_line(topic: Column, key: Column, value: Column) -> Column:
    """Audit line ``Topic: t, key: k, value: v``; the key part is left out when the key is null."""
    key_part = F.when(key.isNull(), F.lit("")).otherwise(F.concat(F.lit(", key: "), key))
    return F.concat(F.lit("Topic: "), topic, key_part, F.lit(", value: "), F.coalesce(value, F.lit("null")))


def message_json(time: Column, user_id: Column, subject: Column, rate: Column, user: Column | None = None) -> Column:
    """A message as JSON with the field names of the messages topic; nulls are written."""
    fields = [time.alias("time"), user_id.alias("userId"), subject.alias("topic"), rate.alias("rate")]
    if user is not None:
        fields.append(user.alias("user"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def user_struct(user_id: Column, rank: Column, age: Column) -> Column:
    return F.struct(user_id.alias("userId"), rank.alias("rank"), age.alias("age"))
