"""Inputs shared by the query plans: decoded topics read from a tables folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import shuffle_tasks
from rillet.sources import decode, topics

# The order in which records arrived, used by every order-sensitive query.
ARRIVAL = ["ts", "partition", "offset"]


def arrival() -> list[Column]:
    return [F.col(c) for c in ARRIVAL]


@dataclass(frozen=True)
class DecodedTables:
    """Typed tables that a job has already decoded, or their paths; queries take it in place of a tables folder."""

    messages: str | DataFrame
    profile_changes: str | DataFrame


def _decoded(spark: SparkSession, table: str | DataFrame, schema: str) -> DataFrame:
    return table if isinstance(table, DataFrame) else spark.read.schema(schema).parquet(table)


def messages(
    spark: SparkSession,
    tables_dir: str | DecodedTables,
    dedupe: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Decoded messages of a tables folder, or of the tables that a job has decoded.

    Decoded tables are already validated and free of copies. ``columns``
    narrows the result; copies are then merged over those columns and the
    position only, so the de-duplication shuffle carries just what the query
    reads.
    """
    if isinstance(tables_dir, DecodedTables):
        rows = _decoded(spark, tables_dir.messages, MESSAGES_SCHEMA)
        return rows.select(*columns) if columns else rows
    if not columns:
        return decode.decode_messages(topics.read_messages_log(spark, tables_dir), dedupe=dedupe)
    keep = list(dict.fromkeys([*columns, "partition", "offset"]))
    rows = decode.decode_messages(topics.read_messages_log(spark, tables_dir), dedupe=False).select(*keep)
    if dedupe:
        # Positions hardly repeat, so merging copies before the shuffle would only fill memory.
        rows = rows.repartition(shuffle_tasks(rows), "partition", "offset").distinct()
    return rows.select(*columns)


def profile_changes(spark: SparkSession, tables_dir: str | DecodedTables, dedupe: bool = True) -> DataFrame:
    """Decoded profile changes of a tables folder, or of the tables that a job has decoded."""
    if isinstance(tables_dir, DecodedTables):
        return _decoded(spark, tables_dir.profile_changes, PROFILE_CHANGES_SCHEMA)
    return decode.decode_profiles(topics.read_profiles_log(spark, tables_dir), dedupe=dedupe)


MESSAGES_SCHEMA = (
    "partition int, offset bigint, ts timestamp, key string, time bigint, user_id string, subject string, rate int"
)
PROFILE_CHANGES_SCHEMA = (
    "partition int, offset bigint, ts timestamp, key string, user_id string, rank int, age int, deleted boolean"
)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.read_snapshot(spark, tables_dir)
