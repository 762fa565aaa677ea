"""Erase users who deleted their profile from all typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.common import DecodedTables, messages, profile_changes, snapshot
from rillet.plans.deliveries import decoded_records
from rillet.plans.ingest import quarantine_records
from rillet.plans.sqlparts import WITH_TYPED
from rillet.session import work_path
from rillet.sources import decode, topics


def deleted_users(changes: DataFrame) -> DataFrame:
    """Record keys whose last profile change is a delete; who came back after one isn't among them."""
    last = changes.filter("key is not null").groupBy(F.col("key").alias("user"))
    return last.agg(F.max_by("deleted", F.struct("ts", "partition", "offset")).alias("gone")).filter("gone").select("user")


def _tables(spark: SparkSession, tables_dir: str, decoded: DecodedTables | None) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each table with the columns that name users; each log is decoded once, into a table, unless that was done."""
    if decoded is None:
        logs = (topics.distinct_positions(read(spark, tables_dir)) for read in (topics.read_messages_log, topics.read_profiles_log))
        typed, bad = decoded_records(decode.parse_messages(next(logs)), decode.MESSAGE_COLUMNS, "messages")
        changes, bad_changes = decoded_records(decode.parse_profiles(next(logs)), decode.PROFILE_COLUMNS, "profile_changes")
        decoded, quarantined = DecodedTables(typed, changes), bad.unionByName(bad_changes)
    else:
        quarantined = quarantine_records(spark, tables_dir)
    return {
        "messages": (messages(spark, decoded), ["key", "user_id"]),
        "profile_changes": (profile_changes(spark, decoded), ["key", "user_id"]),
        "snapshot_rows": (snapshot(spark, tables_dir), ["user_id"]),
        "quarantined": (quarantined, ["key"]),
    }


def erase_users(tables: dict[str, tuple[DataFrame, list[str]]], users: DataFrame, out_dir: str) -> DataFrame:
    """Write each table without the rows that name one of ``users`` to a new folder below ``out_dir``.

    Returns how many rows of each table named each user. A row that names two of them counts for both.
    """
    named = []
    for name, (rows, columns) in tables.items():
        kept = rows
        for column in columns:
            kept = kept.join(users.withColumnRenamed("user", column), column, "left_anti")
        kept.select(*rows.columns).write.parquet(f"{out_dir}/{name}")
        # Counted per name before the join, so an active user is one row there.
        each = rows.select(F.explode(F.array_distinct(F.array(*columns))).alias("user"))
        named.append(each.groupBy("user").agg(F.count(F.lit(1)).alias("n")).withColumn("table", F.lit(name)))
    counts = named[0]
    for more in named[1:]:
        counts = counts.unionByName(more)
    sums = [F.coalesce(F.sum(F.when(F.col("table") == t, F.col("n"))), F.lit(0)).alias(t) for t in tables]
    return users.join(counts, "user", "left").groupBy(F.col("user").alias("user_id")).agg(*sums)


def erase_deleted_users(spark: SparkSession, tables_dir: str, decoded: DecodedTables | None = None) -> DataFrame:
    """Write all typed tables without the users whose profile was deleted; one row of counts per such user.

    The logs are decoded here unless ``decoded`` names their typed tables.
    """
    tables = _tables(spark, tables_dir, decoded)
    changes, _ = tables["profile_changes"]
    path = work_path(spark, "tables", "erased", unique=True)
    deleted_users(changes).write.parquet(f"{path}/users")
    users = spark.read.schema("user string").parquet(f"{path}/users")
    return erase_users(tables, users, path)


ERASE_DELETED_USERS_SQL = f"""
{WITH_TYPED},
gone AS (
  SELECT key AS user_id FROM profile_changes WHERE key IS NOT NULL
  GROUP BY key HAVING arg_max(deleted, (ts, partition, "offset"))
),
bad AS (
  SELECT key FROM decoded_messages WHERE reason IS NOT NULL
  UNION ALL SELECT key FROM decoded_profiles WHERE reason IS NOT NULL
)
SELECT user_id,
  (SELECT count(*) FROM messages m WHERE m.key = g.user_id OR m.user_id = g.user_id) AS messages,
  (SELECT count(*) FROM profile_changes p WHERE p.key = g.user_id OR p.user_id = g.user_id) AS profile_changes,
  (SELECT count(*) FROM profile_snapshot s WHERE s.user_id = g.user_id) AS snapshot_rows,
  (SELECT count(*) FROM bad WHERE bad.key = g.user_id) AS quarantined
FROM gone g
"""
