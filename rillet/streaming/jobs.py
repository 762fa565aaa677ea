"""Continuous forms of the queries, as Structured Streaming jobs.

Every job reads landed topic logs as file streams (or Kafka topics, which
have the same record shape), keeps its progress and state in a
checkpoint, and writes through an exactly-once sink: Spark's file sink, or
``foreachBatch`` writes into a new attempt folder per batch, of which
readers take the latest committed one, so a batch replayed after a
failure counts once and nothing is deleted.

The ``*_stream(spark, tables_dir)`` functions run a job over everything
landed so far (``availableNow``), close the remaining windows, and return
the job's output table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions import formats
from rillet.operators import custom, steps
from rillet.plans import outputs, windows
from rillet.plans import profiles as profile_plans
from rillet.plans.common import DecodedTables
from rillet.sources import decode, topics
from rillet.streaming import closing, ledger, runner
from rillet.streaming.positions import drop_seen
from rillet.streaming.runner import fresh_dir, log_stream, run_available, stream_path

AVAILABLE_NOW = {"availableNow": True}


def _messages(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return decode.parse_messages(log_stream(spark, path, max_files))


def _profiles(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return decode.parse_profiles(log_stream(spark, path, max_files))


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


# -- ingest -----------------------------------------------------------------


def start_decode_messages(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Decode the messages log into typed messages and quarantined records continuously.

    Each position counts once, however late its partition or a copy comes; a bit per
    position is kept for that. :func:`read_decoded` reads either part.
    """

    def decode_batch(rows: DataFrame, batch_id: int) -> None:
        batch = ledger.Batch(spark, out, batch_id)
        if not batch.committed:
            decoded = decode.parse_messages(drop_seen(batch, rows)).withColumn("valid", F.col("reason").isNull())
            decoded = decoded.withColumn("value", F.when(~F.col("valid"), F.col("value")))
            batch.write("decoded", decoded.select(*(c.split()[0] for c in DECODED_SCHEMA.split(", "))))
            batch.commit()

    return _start(log_stream(spark, source, max_files).writeStream.foreachBatch(decode_batch), checkpoint, trigger)


DECODED_SCHEMA = (
    "topic string, partition int, offset bigint, ts timestamp, key string, time bigint, user_id string, "
    "subject string, rate int, value string, reason string, valid boolean"
)


def read_decoded(spark: SparkSession, out: str, table: str = "messages") -> DataFrame:
    """The typed messages (or ``quarantine``) written by :func:`start_decode_messages`."""
    rows = ledger.read_rows(spark, out, "decoded", DECODED_SCHEMA)
    if table == "messages":
        return rows.filter("valid").select(*decode.MESSAGE_COLUMNS)
    return rows.filter("not valid").select(*decode.QUARANTINE_COLUMNS)


def decode_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the messages log as a stream and return the typed messages table."""
    root = fresh_dir(spark, "decode_messages")
    q = start_decode_messages(spark, stream_path(tables_dir, topics.MESSAGES_LOG), f"{root}/out", f"{root}/ck")
    run_available(q)
    return read_decoded(spark, f"{root}/out")


# -- current profile table ---------------------------------------------------


# The last change of every key, deletes included.
LAST_CHANGE_SCHEMA = (
    "key string, src int, ts timestamp, partition int, offset bigint, rank int, age int, deleted boolean, source string"
)
PROFILES = "profiles"
PROFILE_BUCKETS = 64


def read_profile_table(spark: SparkSession, out: str) -> DataFrame | None:
    """The profiles as of the latest committed batch; none before the first."""
    if not ledger.commits(spark, out):
        return None
    return profile_plans.current_profiles(ledger.read_table(spark, out, PROFILES, LAST_CHANGE_SCHEMA))


def start_latest_profiles(
    spark: SparkSession,
    source: str,
    snapshot: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    buckets: int = PROFILE_BUCKETS,
) -> StreamingQuery:
    """Maintain the current profile table, merging each micro-batch's changes by key.

    The first batch loads the snapshot. The table lies in ``buckets`` by key, which a job
    keeps for its life; a batch rewrites only those that its keys fall into. It
    holds each key's last change with its position, deletes included, so changes may
    arrive in any order, and copies do no harm.
    """
    rows = _profiles(spark, source, max_files).filter(F.col("reason").isNull() & F.col("key").isNotNull())
    base = snapshot.withColumn("source", F.lit(profile_plans.SNAPSHOT))

    def merge(changed: DataFrame, batch_id: int) -> None:
        batch = ledger.Batch(spark, out, batch_id)
        if batch.committed:
            return
        first = PROFILES not in batch.tables
        changes = profile_plans.changes_with_base(base if first else base.limit(0), changed.select(*decode.PROFILE_COLUMNS))
        bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
        batch.merge(PROFILES, LAST_CHANGE_SCHEMA, bucket, changes, profile_plans.last_changes)
        batch.commit()

    return _start(rows.writeStream.foreachBatch(merge), checkpoint, trigger)


def latest_profiles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the profile-table job over the whole changelog and return the current table."""
    root = fresh_dir(spark, "latest_profiles")
    q = start_latest_profiles(
        spark, stream_path(tables_dir, topics.PROFILES_LOG), topics.read_snapshot(spark, tables_dir), f"{root}/out", f"{root}/ck"
    )
    run_available(q)
    table = read_profile_table(spark, f"{root}/out")
    if table is None:
        return profile_plans.snapshot_table(spark, tables_dir).select("user_id", "rank", "age", "changed_at", "source")
    return table.select("user_id", "rank", "age", "changed_at", "source")


# -- keyed state ------------------------------------------------------------

MESSAGE_COUNT_SCHEMA = "partition int, offset long, key string, message_count long"
LOW_RANK_SCHEMA = "partition int, offset long, user_id string, subject string, rate int, time long"
HIGH_RANK_SCHEMA = (
    "partition int, offset long, key string, time long, user_id string, subject string, rate int, "
    "profile_user_id string, user_rank int, user_age int"
)
ARRIVAL = ["ts", "partition", "offset"]


# Folder of what a job keeps for later batches, below its output; its name hides it from readers of the output.
KEPT = "_kept"


def _file_sink(df: DataFrame, path: str):
    return df.writeStream.format("parquet").option("path", path).outputMode("append")


def _start_batches(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None, work: Callable[[ledger.Batch, DataFrame], DataFrame]
) -> StreamingQuery:
    """Add what ``work(batch, records)`` returns for each micro-batch to the Parquet folder ``out``, each batch once.

    ``work`` may keep tables for later batches.
    """
    spark = stream.sparkSession
    runner.make_folder(spark, f"{out}/{KEPT}")

    def step(records: DataFrame, batch_id: int) -> None:
        batch = ledger.Batch(spark, f"{out}/{KEPT}", batch_id)
        if not batch.committed:
            batch.write("output", work(batch, records))
            batch.commit()
        batch.deliver("output", out)

    return _start(stream.writeStream.foreachBatch(step), checkpoint, trigger)


def _valid(parsed: DataFrame, *columns: str) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("topic", *columns)


def start_message_count(spark, source, out, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """Running message count per record key, one output row per message; counts lie in a table of the job."""

    def count(batch: ledger.Batch, records: DataFrame) -> DataFrame:
        rows = _valid(decode.parse_messages(records), *ARRIVAL, "key").filter(F.col("key").isNotNull())
        new = drop_seen(batch, rows, records)
        return custom.keyed_state_stream(batch, new, "key", ARRIVAL, steps.running_count_step, lambda: (0,), MESSAGE_COUNT_SCHEMA)

    return _start_batches(log_stream(spark, source, max_files), out, checkpoint, trigger, count)


def start_low_rank_messages(spark, source, out, checkpoint, trigger=None, max_files=None) -> StreamingQuery:
    """The per-subject running-mean filter with (sum, count) state per subject."""

    def keep(batch: ledger.Batch, records: DataFrame) -> DataFrame:
        rows = _valid(decode.parse_messages(records), *ARRIVAL, "user_id", "subject", "rate", "time")
        new = drop_seen(batch, rows, records)
        return custom.keyed_state_stream(batch, new, "subject", ARRIVAL, steps.mean_filter_step, lambda: (0, 0), LOW_RANK_SCHEMA)

    return _start_batches(log_stream(spark, source, max_files), out, checkpoint, trigger, keep)


def _both_logs(spark: SparkSession, messages, profiles, max_files: int | None) -> DataFrame:
    """Raw records of both inputs as one stream; ``is_profile`` tells them apart."""
    logs = (log_stream(spark, source, max_files).withColumn("is_profile", F.lit(side)) for source, side in ((messages, False), (profiles, True)))
    return next(logs).unionByName(next(logs))


def _new_of_both(batch: ledger.Batch, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's new messages and profile changes, typed, with their topic."""
    messages, profiles = records.filter("not is_profile"), records.filter("is_profile")
    return (
        drop_seen(batch, _valid(decode.parse_messages(messages), *decode.MESSAGE_COLUMNS), messages),
        drop_seen(batch, _valid(decode.parse_profiles(profiles), *decode.PROFILE_COLUMNS), profiles, "seen_profiles"),
    )


def start_high_rank_users(
    spark, message_source, profile_source, out, checkpoint, trigger=None, max_files=None
) -> StreamingQuery:
    """High-rank enrichment over both topics with the latest profile per record key as state."""

    def enrich(batch: ledger.Batch, records: DataFrame) -> DataFrame:
        messages, profiles = (rows.filter(F.col("key").isNotNull()) for rows in _new_of_both(batch, records))
        both = messages.withColumns({"is_profile": F.lit(False), "tie_rank": F.lit(1)}).unionByName(
            profiles.withColumnRenamed("user_id", "profile_user_id").withColumns({"is_profile": F.lit(True), "tie_rank": F.lit(0)}),
            allowMissingColumns=True,
        )
        order = ["ts", "tie_rank", "partition", "offset"]
        return custom.keyed_state_stream(
            batch, both.drop("topic"), "key", order, steps.profile_enrich_step, lambda: None, HIGH_RANK_SCHEMA
        )

    return _start_batches(_both_logs(spark, message_source, profile_source, max_files), out, checkpoint, trigger, enrich)


def start_records(spark, rows, schema, records, out, checkpoint, trigger=None) -> StreamingQuery:
    """Turn the rows that another job writes to the folder ``rows`` into topic records, each once.

    ``records`` is one of the renderings in :mod:`rillet.plans.outputs`.
    """
    return _start(_file_sink(records(spark.readStream.schema(schema).parquet(rows)), out), checkpoint, trigger)


def _run_file_job(spark, name, start, *sources, schema: str, records=None) -> DataFrame:
    root = fresh_dir(spark, name)
    run_available(start(spark, *sources, f"{root}/out", f"{root}/ck"))
    if records:
        run_available(start_records(spark, f"{root}/out", schema, records, f"{root}/records", f"{root}/records-ck"))
    return spark.read.schema(schema).parquet(f"{root}/out")


def message_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_file_job(
        spark, "message_count", start_message_count, stream_path(tables_dir, topics.MESSAGES_LOG),
        schema=MESSAGE_COUNT_SCHEMA, records=outputs.message_count_records,
    )


def low_rank_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_file_job(
        spark, "low_rank_messages", start_low_rank_messages, stream_path(tables_dir, topics.MESSAGES_LOG),
        schema=LOW_RANK_SCHEMA, records=outputs.low_rank_messages_records,
    )


def high_rank_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_file_job(
        spark,
        "high_rank_users",
        start_high_rank_users,
        stream_path(tables_dir, topics.MESSAGES_LOG),
        stream_path(tables_dir, topics.PROFILES_LOG),
        schema=HIGH_RANK_SCHEMA,
        records=outputs.high_rank_users_records,
    )


# -- windows ----------------------------------------------------------------

AVERAGE_RATE_SCHEMA = "subject string, window_start timestamp, window_end timestamp, message_count long, mean_rate double"
TIMED_COUNT_SCHEMA = "user_id string, start_time long, message_count long"
SESSION_SCHEMA = "user_id string, session_start long, session_end long, messages long, exact_mean double"
SESSION_GAP_MS = 30 * 60_000
USERS_POSTING_SCHEMA = "subject string, window_start long, window_end long, users array<string>, users_text string"


def _with_marker(spark: SparkSession, rows: DataFrame, control: str, event_col: str, as_timestamp: bool) -> DataFrame:
    marker = runner.end_marker_stream(spark, control)
    ev = F.timestamp_millis("end_ms") if as_timestamp else F.col("end_ms")
    m = marker.select(ev.alias(event_col), F.lit(True).alias("_end"))
    return rows.withColumn("_end", F.lit(False)).unionByName(m, allowMissingColumns=True)


# Length of the windows of the jobs that count messages and average rates.
WINDOW_MS = 10_000
LATE_ROWS = "late_rows"


def _start_closing(
    spark, source, control, out, checkpoint, delay: str, trigger, max_files, windowed: Callable[..., DataFrame], end: Column, time: str
) -> StreamingQuery:
    """Emit the windows of the batch query ``windowed`` once each, when the watermark closes them.

    ``end`` is a window's end and ``time`` a message's time, in epoch milliseconds.
    """
    logs = log_stream(spark, source, max_files).withColumn("_end", F.lit(False))
    marker = runner.end_marker_stream(spark, control).select(F.lit(True).alias("_end"))
    delay_ms = spark.range(1).select(F.unix_millis(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {delay}"))).first()[0]

    def close(batch: ledger.Batch, records: DataFrame) -> DataFrame:
        ended = not records.filter("_end").isEmpty()
        arrived = records.filter("not _end")
        new = drop_seen(batch, _valid(decode.parse_messages(arrived), *decode.MESSAGE_COLUMNS), arrived)
        messages = batch.write("messages", new.select(*decode.MESSAGE_COLUMNS))
        rows, closes, late = closing.closing_rows(batch, messages, time, ended, delay_ms, WINDOW_MS)
        batch.values = batch.values | {LATE_ROWS: batch.values.get(LATE_ROWS, 0) + late}
        if rows is None:
            return windowed(spark, DecodedTables(messages.limit(0), messages.limit(0)))
        return windowed(spark, DecodedTables(rows, rows.limit(0))).filter(closes(end))

    return _start_batches(logs.unionByName(marker, allowMissingColumns=True), out, checkpoint, trigger, close)


def start_average_rate_by_text(
    spark, source, control, out, checkpoint, delay="1 hour", trigger=None, max_files=None
) -> StreamingQuery:
    """Per-subject 10-second truncated mean on the record timestamp, each window emitted once.

    A window is written when the watermark (newest ``ts`` minus ``delay``)
    passes its end. Rows older than the watermark are dropped and counted. An
    end-of-input marker in ``control`` closes the remaining windows.
    """
    return _start_closing(
        spark, source, control, out, checkpoint, delay, trigger, max_files,
        windows.average_rate_by_text, F.unix_millis("window_end"), "unix_millis(ts)",
    )


def _event_rows(spark, source, max_files):
    return _messages(spark, source, max_files).filter(F.col("reason").isNull()).withColumn(
        "event_ts", F.timestamp_millis("time")
    )


def start_timed_message_count(
    spark, source, control, out, checkpoint, delay="48 hours", trigger=None, max_files=None
) -> StreamingQuery:
    """Messages per user in 10-second windows sliding by 2 seconds on payload time, each window emitted once."""
    return _start_closing(
        spark, source, control, out, checkpoint, delay, trigger, max_files,
        windows.timed_message_count, F.col("start_time") + WINDOW_MS, "time",
    )


def start_users_posting_message(
    spark, source, control, out, checkpoint, delay="48 hours", trigger=None, max_files=None
) -> StreamingQuery:
    """Authors per subject and 10-second event-time window, newest first, append mode."""
    rows = _event_rows(spark, source, max_files).select(
        "topic", "partition", "offset", "ts", "event_ts", "user_id", "subject"
    )
    marked = _with_marker(spark, rows, control, "event_ts", True)
    deduped = marked.withWatermark("event_ts", delay).dropDuplicates(["topic", "partition", "offset", "event_ts"])
    grouped = (
        deduped.filter(~F.col("_end"))
        .groupBy("subject", F.window("event_ts", "10 seconds"))
        .agg(F.sort_array(F.collect_list(F.struct("ts", "partition", "offset", "user_id")), asc=False).alias("_l"))
    )
    users = F.transform(F.col("_l"), lambda s: s["user_id"])
    out_df = grouped.select(
        "subject",
        F.unix_millis("window.start").alias("window_start"),
        F.unix_millis("window.end").alias("window_end"),
        users.alias("users"),
        formats.list_text(users).alias("users_text"),
    )
    return _start(_file_sink(out_df, out), checkpoint, trigger)


def start_sessions(
    spark, source, control, out, checkpoint, delay="48 hours", gap_ms=SESSION_GAP_MS, trigger=None, max_files=None
) -> StreamingQuery:
    """Messages per user in sessions of payload time that end after more than ``gap_ms`` of silence.

    A late message may extend a session or join two, until the watermark has passed the
    session's last message by the gap; it is then written once and never revised.
    """
    rows = _event_rows(spark, source, max_files).select("topic", "partition", "offset", "event_ts", "time", "user_id", "rate")
    marked = _with_marker(spark, rows, control, "event_ts", True)
    deduped = marked.withWatermark("event_ts", delay).dropDuplicates(["topic", "partition", "offset", "event_ts"])
    # Times are whole milliseconds, so half of one more keeps messages together that are just the gap apart.
    silence = f"{gap_ms * 1000 + 500} microseconds"
    sessions = (
        deduped.filter(~F.col("_end"))
        .groupBy("user_id", F.session_window("event_ts", silence))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("rate").cast("long")).alias("_s"),
        )
        .select("user_id", "session_start", "session_end", "messages", formats.exact_mean(F.col("_s"), F.col("messages")).alias("exact_mean"))
    )
    return _start(_file_sink(sessions, out), checkpoint, trigger)


def start_window_apply(
    spark,
    source,
    control,
    out,
    checkpoint,
    fn=steps.count_window,
    schema=TIMED_COUNT_SCHEMA,
    keys=("user_id",),
    size="10 seconds",
    slide="2 seconds",
    delay="48 hours",
    trigger=None,
    max_files=None,
) -> StreamingQuery:
    """Run a user's function once on all messages of each key and payload-time window.

    ``fn(key_and_start, rows)`` returns any rows of ``schema``; it gets the messages of
    :func:`rillet.sources.decode.decode_messages` as a pandas DataFrame.
    """
    rows = _event_rows(spark, source, max_files).select("topic", *decode.MESSAGE_COLUMNS, "event_ts")
    marked = _with_marker(spark, rows, control, "event_ts", True)
    deduped = marked.withWatermark("event_ts", delay).dropDuplicates(["topic", "partition", "offset", "event_ts"])
    whole = deduped.filter(~F.col("_end")).drop("_end", "topic")
    applied = custom.apply_windows_stream(whole, list(keys), "event_ts", fn, schema, size, slide)
    return _start(_file_sink(applied, out), checkpoint, trigger)


def run_windowed(spark: SparkSession, name: str, start, source: str, schema: str) -> tuple[DataFrame, int]:
    """Run a windowed job over everything landed, then close the last windows.

    Returns the output table and the number of rows dropped as late, which is
    also logged.
    """
    root = fresh_dir(spark, name)
    control, out = f"{root}/control", f"{root}/out"
    runner.mark_started(spark, control)
    q1 = run_available(start(spark, source, control, out, f"{root}/ck"))
    runner.mark_end_of_input(spark, control)
    q2 = run_available(start(spark, source, control, out, f"{root}/ck"))
    counted = ledger.entry(spark, f"{out}/{KEPT}")["values"].get(LATE_ROWS, 0)
    dropped = q1.late_rows + q2.late_rows + counted
    logging.getLogger(__name__).warning("%s: %d rows dropped as late", name, dropped)
    return spark.read.schema(schema).parquet(out), dropped


def average_rate_by_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = run_windowed(
        spark, "average_rate_by_text", start_average_rate_by_text, stream_path(tables_dir, topics.MESSAGES_LOG),
        AVERAGE_RATE_SCHEMA,
    )
    return out


def timed_message_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = run_windowed(
        spark, "timed_message_count", start_timed_message_count, stream_path(tables_dir, topics.MESSAGES_LOG),
        TIMED_COUNT_SCHEMA,
    )
    return out


def users_posting_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = run_windowed(
        spark, "users_posting_message", start_users_posting_message, stream_path(tables_dir, topics.MESSAGES_LOG),
        USERS_POSTING_SCHEMA,
    )
    return out


def session_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = run_windowed(
        spark, "sessions", start_sessions, stream_path(tables_dir, topics.MESSAGES_LOG), SESSION_SCHEMA
    )
    return out


def custom_window_apply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each user's messages per sliding window with a user function."""
    out, _ = run_windowed(
        spark, "window_apply", start_window_apply, stream_path(tables_dir, topics.MESSAGES_LOG), TIMED_COUNT_SCHEMA
    )
    return out


# -- two inputs, one state ------------------------------------------------------

CO_PROCESS_SCHEMA = (
    "partition int, offset long, user_id string, subject string, rate int, time long, profile_rank int, profile_age int"
)


def start_co_process(
    spark,
    message_source,
    profile_source,
    out,
    checkpoint,
    on_message=steps.attach_profile,
    on_profile=steps.keep_profile,
    schema=CO_PROCESS_SCHEMA,
    message_key="user_id",
    profile_key="user_id",
    trigger=None,
    max_files=None,
) -> StreamingQuery:
    """Run two user functions over messages and profile upserts that share a state per key.

    Each function gets one row and the key's state and returns the new state and any rows of ``schema``.
    """

    def process(batch: ledger.Batch, records: DataFrame) -> DataFrame:
        messages, profiles = _new_of_both(batch, records)
        return custom.co_process_stream(
            batch,
            messages.select(*decode.MESSAGE_COLUMNS),
            profiles.filter(~F.col("deleted")).select(*decode.PROFILE_COLUMNS),
            message_key, profile_key, ARRIVAL, on_message, on_profile, schema,
        )

    return _start_batches(_both_logs(spark, message_source, profile_source, max_files), out, checkpoint, trigger, process)


def custom_co_process_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach to each message its author's latest earlier profile with a pair of user functions."""
    sources = (stream_path(tables_dir, name) for name in (topics.MESSAGES_LOG, topics.PROFILES_LOG))
    return _run_file_job(spark, "co_process", start_co_process, *sources, schema=CO_PROCESS_SCHEMA)


# -- low-rating windows as a maintained table ---------------------------------

LOW_RATING_WINDOWS = (
    "key string, window_start timestamp, window_end timestamp, message_count long, rate_sum long, low boolean"
)
# Buckets of the table of windows for each day of record time.
WINDOW_BUCKETS = 16


def start_low_rating_users(
    spark, source, out, checkpoint, trigger=None, max_files=None, below: int = 5
) -> StreamingQuery:
    """Keep the table of low-rating (key, hopping window) rows current, with no watermark.

    Each batch adds its messages to the counts and sums of their windows and marks
    the windows whose mean is below ``below``; one that recovers loses its mark. Late rows
    still update their windows, as all windows and a bit per position are kept for the
    life of the job. They lie in files, of which a batch rewrites those of its own days.
    """
    rows = _messages(spark, source, max_files).filter(F.col("reason").isNull() & F.col("key").isNotNull()).select(
        *topics.TOPIC_POSITION, "ts", "key", "rate"
    )
    mean = formats.truncated_mean(F.col("rate_sum"), F.col("message_count"))

    def summed(parts: DataFrame) -> DataFrame:
        sums = (F.sum(c).alias(c) for c in ("message_count", "rate_sum"))
        return parts.groupBy("key", "window_start", "window_end").agg(*sums).withColumn("low", mean < below)

    def add(arrived: DataFrame, batch_id: int) -> None:
        batch = ledger.Batch(spark, out, batch_id)
        if batch.committed:
            return
        arrived.persist()
        try:
            new = drop_seen(batch, arrived).withColumn("_window", F.window("ts", "30 seconds", "10 seconds"))
            parts = new.select(
                "key",
                F.col("_window.start").alias("window_start"),
                F.col("_window.end").alias("window_end"),
                F.lit(1).cast("long").alias("message_count"),
                F.col("rate").cast("long").alias("rate_sum"),
            )
            changes = batch.write("changes", summed(parts))
        finally:
            arrived.unpersist()
        bucket = F.concat_ws("-", F.to_date("window_start"), F.pmod(F.xxhash64("key"), F.lit(WINDOW_BUCKETS)))
        batch.merge("windows", LOW_RATING_WINDOWS, bucket, changes, summed)
        batch.commit()

    return _start(rows.writeStream.foreachBatch(add), checkpoint, trigger)


def read_low_rating_table(spark: SparkSession, out: str) -> DataFrame:
    """The current low-rating table: the (key, window) rows whose mean is low."""
    return ledger.read_table(spark, out, "windows", LOW_RATING_WINDOWS).filter("low").select(
        "key", "window_start", "window_end", "message_count",
        formats.truncated_mean(F.col("rate_sum"), F.col("message_count")).alias("mean_rate"),
    )


def low_rating_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "low_rating_users")
    run_available(start_low_rating_users(spark, stream_path(tables_dir, topics.MESSAGES_LOG), f"{root}/out", f"{root}/ck"))
    return read_low_rating_table(spark, f"{root}/out")


# -- explicit late-row accounting ---------------------------------------------

DROPPED_SCHEMA = "partition int, offset long, user_id string, subject string, time long, watermark long, lateness_ms long"
WINDOW_COUNT_SCHEMA = "subject string, window_start long, message_count long"


def _earlier_max_time(spark: SparkSession, out: str, batch_id: int) -> int | None:
    prog = runner.read_batches(spark, out, "progress", "max_time long", before=batch_id)
    row = prog.agg(F.max("max_time")).first()
    return None if row is None else row[0]


def start_watermark_drops(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    delay_ms: int = 2_000,
    size_ms: int = 10_000,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Event-time windows with a short watermark, naming every message dropped as late.

    The watermark of a micro-batch is the newest payload time of all
    earlier batches minus ``delay_ms`` -- the rule Spark applies to
    event-time aggregates. Messages behind it go to ``out/dropped`` with
    the watermark they missed; the others are counted per subject and
    ``size_ms`` window in ``out/windows``. Each batch also records its
    newest time in ``out/progress``. All three are written per batch and
    attempt, and the watermark of a batch reads only earlier batches, so a
    replayed batch makes the same decision. A bit per position in
    ``out/positions`` keeps copies from counting again.
    """
    rows = _messages(spark, source, max_files).filter(F.col("reason").isNull()).select(
        *topics.TOPIC_POSITION, "ts", "user_id", "subject", "time"
    )

    def step(arrived: DataFrame, batch_id: int) -> None:
        read = ledger.Batch(spark, f"{out}/positions", batch_id)
        if read.committed:
            return
        arrived.persist()
        batch = drop_seen(read, arrived).persist()
        try:
            earlier = _earlier_max_time(spark, out, batch_id)
            wm = None if earlier is None else earlier - delay_ms
            late = F.lit(False) if wm is None else F.col("time") < F.lit(wm)
            batch.filter(late).select(
                "partition", "offset", "user_id", "subject", "time",
                F.lit(wm).cast("long").alias("watermark"),
                (F.lit(wm) - F.col("time")).cast("long").alias("lateness_ms"),
            ).write.parquet(runner.attempt_path(out, "dropped", batch_id))
            accepted = batch.filter(~late)
            accepted.groupBy(
                "subject", (F.col("time") - F.pmod(F.col("time"), F.lit(size_ms))).alias("window_start")
            ).agg(F.count(F.lit(1)).alias("message_count")).write.parquet(
                runner.attempt_path(out, "windows", batch_id)
            )
            batch.agg(F.max("time").alias("max_time")).write.parquet(runner.attempt_path(out, "progress", batch_id))
            read.commit()
        finally:
            batch.unpersist()
            arrived.unpersist()

    return _start(rows.writeStream.foreachBatch(step), checkpoint, trigger)


def read_dropped(spark: SparkSession, out: str) -> DataFrame:
    return runner.read_batches(spark, out, "dropped", DROPPED_SCHEMA)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counted messages per subject and window, summed over batches."""
    return (
        runner.read_batches(spark, out, "windows", WINDOW_COUNT_SCHEMA)
        .groupBy("subject", "window_start")
        .agg(F.sum("message_count").alias("message_count"))
    )
