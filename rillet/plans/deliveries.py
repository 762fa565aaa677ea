"""Queries as jobs that also leave their result where its consumers read it.

Each job stores its rows as a table of the run, writes from that table what
consumers expect (typed tables, topic records or text), and returns the rows. All folders
are new ones below ``spark.checkpoint.dir``, so a job that runs again never
changes what an earlier run delivered. To choose the places yourself, call the query and
the writer that a job combines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans import enrichment, features, ingest, outputs, profiles, running, windows
from rillet.session import work_path
from rillet.sources import decode, sinks, topics


def _stored(rows: DataFrame, name: str, *partitions: str) -> DataFrame:
    spark = rows.sparkSession
    path = work_path(spark, "tables", name, unique=True)
    rows.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _delivered(rows: DataFrame, name: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    stored = _stored(rows, name)
    write(stored, work_path(rows.sparkSession, "deliveries", name, unique=True))
    return stored


def _sent(rows: DataFrame, topic: str, records: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return _delivered(rows, topic, lambda stored, path: sinks.write_topic_folder(records(stored), path))


def decoded_records(records: DataFrame, columns: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """Store typed and quarantined records as one table, in a folder each; returns both."""
    valid = F.col("reason").isNull()
    kept = [*dict.fromkeys([*columns, *decode.QUARANTINE_COLUMNS])]
    rows = records.withColumns({"value": F.when(~valid, F.col("value")), "valid": valid}).select(*kept, "valid")
    stored = _stored(rows, name, "valid")
    return stored.filter("valid").select(*columns), stored.filter("not valid").select(*decode.QUARANTINE_COLUMNS)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed messages table and the messages' quarantine."""
    log = topics.distinct_positions(topics.read_messages_log(spark, tables_dir))
    return decoded_records(decode.parse_messages(log), decode.MESSAGE_COLUMNS, "messages")[0]


def decode_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile changes table and the profiles' quarantine."""
    log = topics.distinct_positions(topics.read_profiles_log(spark, tables_dir))
    return decoded_records(decode.parse_profiles(log), decode.PROFILE_COLUMNS, "profile_changes")[0]


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all records that can't be decoded."""
    return _stored(ingest.quarantine_records(spark, tables_dir), "quarantine")


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed tables with the records that pass now, and what stays in quarantine."""
    ingest.replay_quarantine(spark, tables_dir, work_path(spark, "tables", "replayed", unique=True))
    return ingest.quarantine_replay(spark, tables_dir)


def audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audit lines as text."""
    return _delivered(ingest.audit_lines(spark, tables_dir), "audit_lines", ingest.write_audit_lines)


def merge_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current profile table."""
    return _stored(profiles.merge_profiles(spark, tables_dir), "profiles")


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all profile versions."""
    return _stored(profiles.profile_history(spark, tables_dir), "profile_history")


def message_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of features to learn rates from."""
    return _stored(features.message_features(spark, tables_dir), "message_features")


def rekey_messages_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the re-keyed messages as a topic folder."""
    return _delivered(running.rekey_messages_by_subject(spark, tables_dir), "rekeyed", running.write_rekeyed_topic)


def high_rank_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send messages by high-rank users, keyed, with the profile nested."""
    return _sent(enrichment.high_rank_users(spark, tables_dir), outputs.HIGH_RANK_USERS, outputs.high_rank_users_records)


def high_rank_users_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send messages by high-rank users with the profile nested and no key."""
    rows = enrichment.high_rank_users_payload(spark, tables_dir)
    return _sent(rows, outputs.HIGH_RANK_USERS, outputs.messages_with_user_records)


def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send running counts as text under the record key."""
    return _sent(running.message_count(spark, tables_dir), outputs.MESSAGE_COUNT, outputs.message_count_records)


def message_count_by_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send running counts as JSON with no key."""
    return _sent(running.message_count_by_payload(spark, tables_dir), outputs.MESSAGE_COUNT, outputs.user_count_records)


def low_rank_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send messages rated far below their subject's mean."""
    return _sent(running.low_rank_messages(spark, tables_dir), outputs.LOW_RANK_MESSAGES, outputs.low_rank_messages_records)


def average_rate_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send each subject's mean rates under their window's label."""
    topic = outputs.AVERAGE_RATE_BY_TEXT
    rows = windows.average_rate_by_text(spark, tables_dir)
    return _sent(rows, topic, lambda r: outputs.windowed_mean_records(r, "subject", topic))


def low_rating_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send users with low mean rates under their window's label."""
    topic = outputs.LOW_RATING_USERS
    return _sent(windows.low_rating_users(spark, tables_dir), topic, lambda r: outputs.windowed_mean_records(r, "key", topic))


def low_rating_users_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every alert about a low mean rate under its window's label."""
    topic = outputs.LOW_RATING_USERS
    rows = windows.low_rating_users_updates(spark, tables_dir)
    return _sent(rows, topic, lambda r: outputs.windowed_mean_records(r, "key", topic))


def users_posting_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send each window's list of authors."""
    rows = windows.users_posting_message(spark, tables_dir)
    return _sent(rows, outputs.USERS_POSTING_MESSAGE, outputs.users_posting_message_records)


def timed_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send each user's counts per sliding window."""
    rows = windows.timed_message_count(spark, tables_dir)
    return _sent(rows, outputs.TIMED_MESSAGE_COUNT, outputs.timed_message_count_records)
