"""The seven output topics of the stream services, and a one-job backfill of all of them.

Each output is a query result rendered in the record form its consumers
read: JSON values with or without a key, or a window label key with the
mean as text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import formats
from rillet.plans import enrichment, running, windows
from rillet.plans.common import DecodedTables
from rillet.session import publish, published, work_path
from rillet.sources import decode, sinks, topics

HIGH_RANK_USERS = "highRankUsers"
MESSAGE_COUNT = "messageCount"
LOW_RANK_MESSAGES = "lowRankMessages"
AVERAGE_RATE_BY_TEXT = "averageRateByText"
LOW_RATING_USERS = "lowRatingUsers"
USERS_POSTING_MESSAGE = "usersPostingMessage"
TIMED_MESSAGE_COUNT = "timedMessageCount"


def high_rank_users_records(rows: DataFrame) -> DataFrame:
    """Message JSON with the nested profile, keyed by the record key."""
    user = formats.user_struct(F.col("profile_user_id"), F.col("user_rank"), F.col("user_age"))
    value = formats.message_json(F.col("time"), F.col("user_id"), F.col("subject"), F.col("rate"), user)
    return sinks.records(rows, value, HIGH_RANK_USERS, F.col("key"))


def messages_with_user_records(rows: DataFrame) -> DataFrame:
    """JSON {user, topic, rate, time} with the profile nested and no key; absent fields are left out."""
    user = formats.user_struct(F.col("user_id"), F.col("user_rank"), F.col("user_age")).alias("user")
    value = F.to_json(F.struct(user, F.col("subject").alias("topic"), "rate", "time"))
    return sinks.records(rows, value, HIGH_RANK_USERS)


def user_count_records(rows: DataFrame) -> DataFrame:
    """JSON {userId, count} with no key."""
    value = F.to_json(F.struct(F.col("user_id").alias("userId"), F.col("message_count").alias("count")))
    return sinks.records(rows, value, MESSAGE_COUNT)


def message_count_records(rows: DataFrame) -> DataFrame:
    """Key text and count text."""
    return sinks.records(rows, formats.number_text(F.col("message_count")), MESSAGE_COUNT, F.col("key"))


def low_rank_messages_records(rows: DataFrame) -> DataFrame:
    """JSON {userId, topic, rate, time} with no key."""
    value = F.to_json(
        F.struct(F.col("user_id").alias("userId"), F.col("subject").alias("topic"), "rate", "time")
    )
    return sinks.records(rows, value, LOW_RANK_MESSAGES)


def windowed_mean_records(rows: DataFrame, key_col: str, topic: str) -> DataFrame:
    """Window label ``[HH:mm:ss-HH:mm:ss]: key`` and the mean as text."""
    label = formats.window_label(F.col("window_start"), F.col("window_end"), F.col(key_col))
    return sinks.records(rows, formats.number_text(F.col("mean_rate")), topic, label)


def users_posting_message_records(rows: DataFrame) -> DataFrame:
    """The list text as a JSON string value, no key."""
    return sinks.records(rows, formats.json_string(F.col("users_text")), USERS_POSTING_MESSAGE)


def timed_message_count_records(rows: DataFrame) -> DataFrame:
    """JSON {userId, count, startTime} with no key."""
    value = F.to_json(
        F.struct(
            F.col("user_id").alias("userId"), F.col("message_count").alias("count"), F.col("start_time").alias("startTime")
        )
    )
    return sinks.records(rows, value, TIMED_MESSAGE_COUNT)


def output_records(spark: SparkSession, tables_dir: str | DecodedTables) -> dict[str, DataFrame]:
    """All seven outputs as topic records, computed from one tables folder or from decoded tables."""
    return {
        HIGH_RANK_USERS: high_rank_users_records(enrichment.high_rank_users(spark, tables_dir)),
        MESSAGE_COUNT: message_count_records(running.message_count(spark, tables_dir)),
        LOW_RANK_MESSAGES: low_rank_messages_records(running.low_rank_messages(spark, tables_dir)),
        AVERAGE_RATE_BY_TEXT: windowed_mean_records(
            windows.average_rate_by_text(spark, tables_dir), "subject", AVERAGE_RATE_BY_TEXT
        ),
        LOW_RATING_USERS: windowed_mean_records(windows.low_rating_users(spark, tables_dir), "key", LOW_RATING_USERS),
        USERS_POSTING_MESSAGE: users_posting_message_records(windows.users_posting_message(spark, tables_dir)),
        TIMED_MESSAGE_COUNT: timed_message_count_records(windows.timed_message_count(spark, tables_dir)),
    }


def run_backfill(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Rebuild all seven outputs from the full history and publish them as one version.

    Each input log is decoded once into a typed table of the run; the seven
    queries then read those tables. The run's folders become visible only
    when the run is published, so readers see the previous backfill or the
    new one, never a mix. Returns the run folder.
    """
    run = f"{root}/runs/{uuid.uuid4().hex}"
    typed = DecodedTables(f"{run}/typed/messages", f"{run}/typed/profile_changes")
    decode.decode_messages(topics.read_messages_log(spark, tables_dir)).write.parquet(typed.messages)
    decode.decode_profiles(topics.read_profiles_log(spark, tables_dir)).write.parquet(typed.profile_changes)
    for name, recs in output_records(spark, typed).items():
        sinks.write_topic_folder(recs, f"{run}/outputs/{name}")
    publish(spark, root, run)
    return run


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per output topic in the currently published backfill."""
    run = published(spark, root)
    if run is None:
        raise FileNotFoundError(f"no backfill published under {root}")
    parts = [
        spark.read.parquet(f"{run}/outputs/{name}").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("output"), "records"
        )
        for name in (
            HIGH_RANK_USERS, MESSAGE_COUNT, LOW_RANK_MESSAGES, AVERAGE_RATE_BY_TEXT,
            LOW_RATING_USERS, USERS_POSTING_MESSAGE, TIMED_MESSAGE_COUNT,
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the seven outputs into the shared work folder and report what each received."""
    root = work_path(spark, "backfill")
    run_backfill(spark, tables_dir, root)
    return backfill_report(spark, root)
