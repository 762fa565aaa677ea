"""Topic logs: reading landed logs (batch or stream) and the raw-record views.

A topic log has the record shape of Spark's Kafka source: ``key`` and
``value`` as bytes, the log name ``topic``, and the position ``partition``
/ ``offset`` with the broker ``timestamp``. A landing may store a record
twice at the same position; every view here counts a position once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

MESSAGES_LOG = "message_log"
PROFILES_LOG = "profile_log"
PROFILE_SNAPSHOT = "profile_snapshot"

# Names of the two input topics as they appear in the ``topic`` column.
MESSAGES_TOPIC = "messages"
USERS_TOPIC = "users"

# Session setting: tasks over which the raw records of a log are spread before decoding.
SPREAD_CONF = "rillet.read.partitions"
# Most bytes of new files that a stream reads in one micro-batch.
STREAM_BATCH_BYTES = 1 << 30

POSITION = ["partition", "offset"]
TOPIC_POSITION = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic log with its explicit schema (no inference).

    Records are decoded where they are read. A log that lies in a few large
    row groups keeps few cores busy; set ``rillet.read.partitions`` to spread
    its raw records over so many tasks first.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    spread = spark.conf.get(SPREAD_CONF, None)
    return df.repartition(int(spread)) if spread else df


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed topic log folder as a stream of new files.

    A micro-batch takes at most ``max_files_per_trigger`` files or, without
    that, ``STREAM_BATCH_BYTES``, so a backlog is worked off in bounded steps.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
    return reader.load(path)


def read_kafka(spark: SparkSession, servers: str, topics: list[str], stream: bool = True) -> DataFrame:
    """Read live topics from Kafka; the result has the same record shape as a landed log."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select(*LOG_SCHEMA.fieldNames())
    )


def read_messages_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, MESSAGES_LOG))


def read_profiles_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, table_path(tables_dir, PROFILES_LOG))


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path(tables_dir, PROFILE_SNAPSHOT))


def text(c: Column | str) -> Column:
    """Bytes as UTF-8 text; null stays null."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows equal in topic, partition and offset are copies of one record,
    whole rows alike, so a key-only ``distinct`` merges them: a hash
    aggregate reduced map-side, with no per-column ``first`` buffers.
    """
    return log.distinct()


def raw_records(log: DataFrame) -> DataFrame:
    """Distinct records with key and value decoded as text, nothing parsed."""
    return distinct_positions(
        log.select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            text("key").alias("key"),
            text("value").alias("value"),
        )
    )


def union_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topic logs as one stream of raw records tagged with their topic.

    A consumer subscribed to several topics sees exactly this: every
    distinct record of each log, with its origin in ``topic``.
    """
    both = read_messages_log(spark, tables_dir).unionByName(read_profiles_log(spark, tables_dir))
    return raw_records(both)
