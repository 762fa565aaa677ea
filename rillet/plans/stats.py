"""Aggregate statistics over decoded messages: per subject, user, hour and day."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from rillet.functions import formats
from rillet.plans.common import messages
from rillet.plans.profiles import merge_profiles
from rillet.plans.profiles import merged_sql as profile_sql_merged
from rillet.plans.sqlparts import WITH_TYPED, floor_to, trunc_mean, ts_of_ms


def _means(s, n):
    return [formats.truncated_mean(s, n).alias("truncated_mean"), formats.exact_mean(s, n).alias("exact_mean")]


def subject_truncated_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rate per subject over the whole log, truncated (integer division) and exact."""
    agg = messages(spark, tables_dir, columns=["subject", "rate"]).groupBy("subject").agg(
        F.sum(F.col("rate").cast("long")).alias("rate_sum"), F.count(F.lit(1)).alias("message_count")
    )
    return agg.select(
        "subject",
        "rate_sum",
        "message_count",
        formats.truncated_mean(F.col("rate_sum"), F.col("message_count")).alias("truncated_mean"),
        formats.exact_mean(F.col("rate_sum"), F.col("message_count")).alias("exact_mean"),
    )


# Subjects of one user that are paired with each other at once.
PAIRED_SUBJECTS = 200


def related_subjects(spark: SparkSession, tables_dir: str, most: int = 10, least_shared: int = 3) -> DataFrame:
    """The subjects whose authors overlap most with each subject's own, by Jaccard similarity.

    Two subjects share a user who wrote on both, so a user on n subjects gives n * n / 2
    pairs. The subjects of very active users are cut into blocks, and two blocks at a
    time are paired, which spreads such a user's pairs over many tasks. Pairs are counted
    where they are made, so what is shuffled is bounded by the pairs of subjects.
    """
    authors = messages(spark, tables_dir, columns=["subject", "user_id"]).distinct()
    sizes = authors.groupBy("subject").agg(F.count("user_id").alias("users"))
    blocks = F.ceil(F.col("subjects") / PAIRED_SUBJECTS).cast("int")
    own = F.pmod(F.xxhash64("subject"), F.col("blocks")).cast("int")
    active = authors.groupBy("user_id").agg(F.count("subject").alias("subjects")).filter("subjects > 1")
    spread = authors.join(active.withColumn("blocks", blocks).drop("subjects"), "user_id").withColumn("own", own)
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = spread.groupBy("user_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("subject"))).alias("a"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("subject"))).alias("b"),
    )
    # Within one block each pair comes in both orders, of which one counts.
    pairs = met.select("low", "high", F.explode("a").alias("x"), "b").select("low", "high", "x", F.explode("b").alias("y"))
    pairs = pairs.filter((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
    shared = pairs.groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(F.count("x").alias("shared_users"))
    shared = shared.filter(F.col("shared_users") >= least_shared)
    both = shared.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"), "shared_users")
    both = both.select(F.col("p.x").alias("subject"), F.col("p.y").alias("related_subject"), "shared_users")
    sized = both.join(sizes, "subject").join(sizes.toDF("related_subject", "related_users"), "related_subject")
    union = F.col("users") + F.col("related_users") - F.col("shared_users")
    ranked = sized.withColumn("similarity", F.col("shared_users") / union)
    order = Window.partitionBy("subject").orderBy(F.desc("similarity"), "related_subject")
    return ranked.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= most).select(
        "subject", "position", "related_subject", "shared_users", "similarity"
    )


def subject_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and UTC day of event time: volume, distinct authors, rate range and means."""
    m = messages(spark, tables_dir, columns=["subject", "user_id", "rate", "time"]).withColumn(
        "day", formats.utc_day(F.col("time"))
    )
    agg = m.groupBy("subject", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.sum(F.col("rate").cast("long")).alias("_s"),
    )
    return agg.select(
        "subject", "day", "messages", "distinct_users", "min_rate", "max_rate", *_means(F.col("_s"), F.col("messages"))
    )


def _event_hour(m: DataFrame) -> DataFrame:
    return m.withColumn("hour", formats.utc_hour(F.col("time")))


def top_subjects_per_hour(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most discussed subjects per hour of event time (ties by subject)."""
    counts = _event_hour(messages(spark, tables_dir, columns=["subject", "time"])).groupBy("hour", "subject").agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("hour").orderBy(F.desc("messages"), F.asc("subject"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("hour", F.col("rank").cast("int"), "subject", "messages")
    )


def top_users_by_messages(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` users by message count over the whole log, with their share of all messages."""
    m = messages(spark, tables_dir)
    counts = m.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = m.agg(F.count(F.lit(1))).scalar()
    # A global order runs in one task, but after ``orderBy().limit()`` (a
    # per-task top-k merged once) only ``top`` rows remain to number.
    leaders = counts.orderBy(F.desc("messages"), F.asc("user_id")).limit(top)
    w = Window.orderBy(F.desc("messages"), F.asc("user_id"))
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users, messages and subjects per hour of event time."""
    return _event_hour(messages(spark, tables_dir, columns=["user_id", "subject", "time"])).groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("subject").alias("subjects"),
    )


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per posting user: volume, means, activity span, subjects and current profile."""
    per_user = messages(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("rate").cast("long")).alias("rate_sum"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_distinct("subject").alias("distinct_subjects"),
    )
    current = merge_profiles(spark, tables_dir).select(
        "user_id", F.col("rank").alias("current_rank"), F.col("age").alias("current_age")
    )
    return per_user.join(current, "user_id", "left").select(
        "user_id",
        "messages",
        "rate_sum",
        *_means(F.col("rate_sum"), F.col("messages")),
        "first_time",
        "last_time",
        "distinct_subjects",
        "current_rank",
        "current_age",
    )


@F.pandas_udf(T.StringType())
def _normal_form(s: pd.Series) -> pd.Series:
    """NFC, trimmed of white space, lower-cased by the Unicode default mapping."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def subject_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects written in several forms differing only by case, outer space or composition.

    Messages are first reduced to one row per exact subject (map-side), so
    the Python normalisation runs once per distinct subject, not per message.
    """
    per_subject = messages(spark, tables_dir, columns=["subject"]).groupBy("subject").agg(F.count(F.lit(1)).alias("n"))
    normal = per_subject.withColumn("normal_form", _normal_form(F.col("subject")))
    grouped = normal.groupBy("normal_form").agg(
        F.collect_list("subject").alias("_v"),
        F.count(F.lit(1)).cast("int").alias("variant_count"),
        F.sum("n").alias("message_count"),
    )
    return grouped.filter(F.col("variant_count") >= 2).select(
        "normal_form", F.array_sort("_v").alias("variants"), "variant_count", "message_count"
    )


# Expected-result SQL (DuckDB) for the queries above; see rillet.plans.sqlparts.
_HOUR = ts_of_ms(floor_to("time", 3_600_000))
_DAY = "(DATE '1970-01-01' + CAST(floor(time / 86400000) AS INTEGER))"

SUBJECT_TRUNCATED_MEAN_SQL = f"""{WITH_TYPED}
SELECT subject, CAST(sum(rate) AS BIGINT) AS rate_sum, count(*) AS message_count,
  {trunc_mean("sum(rate)", "count(*)")} AS truncated_mean, avg(rate) AS exact_mean
FROM messages GROUP BY subject"""

SUBJECT_DAILY_STATS_SQL = f"""{WITH_TYPED}
SELECT subject, {_DAY} AS day, count(*) AS messages, count(DISTINCT user_id) AS distinct_users,
  min(rate) AS min_rate, max(rate) AS max_rate,
  {trunc_mean("sum(rate)", "count(*)")} AS truncated_mean, avg(rate) AS exact_mean
FROM messages GROUP BY subject, {_DAY}"""

TOP_SUBJECTS_PER_HOUR_SQL = f"""{WITH_TYPED},
c AS (SELECT {_HOUR} AS hour, subject, count(*) AS messages FROM messages GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY messages DESC, subject) AS INTEGER) AS rank FROM c)
SELECT hour, rank, subject, messages FROM r WHERE rank <= 5"""

TOP_USERS_BY_MESSAGES_SQL = f"""{WITH_TYPED},
c AS (SELECT user_id, count(*) AS messages FROM messages GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY messages DESC, user_id) AS INTEGER) AS rank FROM c)
SELECT rank, user_id, messages, CAST(messages AS DOUBLE) / (SELECT count(*) FROM messages) AS share
FROM r WHERE rank <= 100"""

HOURLY_ACTIVE_USERS_SQL = f"""{WITH_TYPED}
SELECT {_HOUR} AS hour, count(*) AS messages, count(DISTINCT user_id) AS active_users,
  count(DISTINCT subject) AS subjects
FROM messages GROUP BY 1"""

USER_ACTIVITY_SUMMARY_SQL_TEMPLATE = """{with_merged},
per_user AS (
  SELECT user_id, count(*) AS messages, CAST(sum(rate) AS BIGINT) AS rate_sum,
    {trunc} AS truncated_mean, avg(rate) AS exact_mean, min(time) AS first_time, max(time) AS last_time,
    count(DISTINCT subject) AS distinct_subjects
  FROM messages GROUP BY user_id
)
SELECT p.*, c.rank AS current_rank, c.age AS current_age FROM per_user p LEFT JOIN current c USING (user_id)"""

SUBJECT_VARIANTS_SQL = f"""{WITH_TYPED},
s AS (SELECT subject, count(*) AS n FROM messages GROUP BY subject),
f AS (SELECT *, lower(trim(nfc_normalize(subject))) AS normal_form FROM s)
SELECT normal_form, list_sort(list(subject)) AS variants, CAST(count(*) AS INTEGER) AS variant_count,
  CAST(sum(n) AS BIGINT) AS message_count
FROM f GROUP BY normal_form HAVING count(*) >= 2"""

USER_ACTIVITY_SUMMARY_SQL = USER_ACTIVITY_SUMMARY_SQL_TEMPLATE.format(
    with_merged=f"{WITH_TYPED}, {profile_sql_merged()}", trunc=trunc_mean("sum(rate)", "count(*)")
)


HOT_SHARE = 0.01


def hot_keys(spark: SparkSession, tables_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of a log's records, per kind of key.

    Kinds: the record key, the payload user id and the subject of
    messages, and the record key of profile changes. These are the keys
    that would serialise a plain per-key window; knowing them sizes the
    scan buckets. Counts are exact, map-side reduced aggregates.
    """
    from rillet.plans.common import profile_changes

    m = messages(spark, tables_dir)
    p = profile_changes(spark, tables_dir)
    keyed = (
        m.select(F.lit("messages").alias("topic"), F.lit("record_key").alias("kind"), F.col("key").alias("value"))
        .unionByName(m.select(F.lit("messages").alias("topic"), F.lit("payload_user").alias("kind"), F.col("user_id").alias("value")))
        .unionByName(m.select(F.lit("messages").alias("topic"), F.lit("subject").alias("kind"), F.col("subject").alias("value")))
        .unionByName(p.select(F.lit("users").alias("topic"), F.lit("record_key").alias("kind"), F.col("key").alias("value")))
    )
    counts = keyed.groupBy("topic", "kind", "value").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic", "kind").agg(F.sum("records").alias("_all"))
    # ``totals`` has one row per (topic, kind): four rows, so the join is cheap
    # whichever strategy the planner picks.
    return (
        counts.join(totals, ["topic", "kind"])
        .withColumn("share", F.col("records") / F.col("_all"))
        .filter(F.col("share") >= share)
        .select("topic", "kind", F.col("value").alias("key"), "records", "share")
    )


def subject_rate_trend(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per subject and UTC day of event time: the exact mean rate and its change against the previous ``days`` days.

    Days are first reduced to (subject, day) sums and counts; the trailing
    mean is a range frame over those daily rows, at most one per day.
    """
    m = messages(spark, tables_dir).withColumn("day", formats.utc_day(F.col("time")))
    daily = m.groupBy("subject", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("rate").cast("long")).alias("_s")
    ).withColumn("_d", F.datediff("day", F.lit("1970-01-01")))
    w = Window.partitionBy("subject").orderBy("_d").rangeBetween(-days, -1)
    prior_n, prior_s = F.sum("messages").over(w), F.sum("_s").over(w)
    out = daily.select(
        "subject",
        "day",
        "messages",
        formats.exact_mean(F.col("_s"), F.col("messages")).alias("exact_mean"),
        formats.exact_mean(prior_s, prior_n).alias("prior_mean"),
    )
    return out.withColumn("change", F.col("exact_mean") - F.col("prior_mean"))


HOT_KEYS_SQL = f"""{WITH_TYPED},
keyed AS (
  SELECT 'messages' AS topic, 'record_key' AS kind, key AS value FROM messages
  UNION ALL SELECT 'messages', 'payload_user', user_id FROM messages
  UNION ALL SELECT 'messages', 'subject', subject FROM messages
  UNION ALL SELECT 'users', 'record_key', key FROM profile_changes
),
c AS (SELECT topic, kind, value, count(*) AS records FROM keyed GROUP BY ALL)
SELECT topic, kind, value AS key, records,
  CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY topic, kind) AS share
FROM c QUALIFY share >= 0.01"""

SUBJECT_RATE_TREND_SQL = f"""{WITH_TYPED},
d AS (
  SELECT subject, (DATE '1970-01-01' + CAST(floor(time / 86400000) AS INTEGER)) AS day,
    count(*) AS messages, sum(rate) AS s
  FROM messages GROUP BY 1, 2
)
SELECT a.subject, a.day, a.messages, CAST(a.s AS DOUBLE) / a.messages AS exact_mean,
  CAST(sum(b.s) AS DOUBLE) / sum(b.messages) AS prior_mean,
  CAST(a.s AS DOUBLE) / a.messages - CAST(sum(b.s) AS DOUBLE) / sum(b.messages) AS change
FROM d a LEFT JOIN d b ON a.subject = b.subject AND b.day >= a.day - 7 AND b.day < a.day
GROUP BY a.subject, a.day, a.messages, a.s"""

RELATED_SUBJECTS_SQL = f"""{WITH_TYPED},
a AS (SELECT DISTINCT subject, user_id FROM messages),
n AS (SELECT subject, count(*) AS users FROM a GROUP BY 1),
p AS (SELECT x.subject, y.subject AS related_subject, count(*) AS shared_users
  FROM a x JOIN a y ON x.user_id = y.user_id AND x.subject <> y.subject GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (SELECT p.*, CAST(shared_users AS DOUBLE) / (n.users + m.users - shared_users) AS similarity
  FROM p JOIN n ON n.subject = p.subject JOIN n m ON m.subject = p.related_subject),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY similarity DESC, related_subject) AS INTEGER) AS position FROM s)
SELECT subject, position, related_subject, shared_users, similarity FROM r WHERE position <= 10"""
