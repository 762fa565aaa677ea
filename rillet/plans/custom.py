"""User-supplied functions over the message streams.

Each query states one of the services' hand-written stream functions as
a user function and runs it through the generic operators of
:mod:`rillet.operators.custom`: an ordered fold per window, a whole-window
function, a keyed state machine and a two-input state machine. They
return what the dedicated queries return, which is how they are tested.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import custom, steps
from rillet.operators.windows import assign_ms_windows, assign_ts_windows
from rillet.plans.enrichment import messages_with_profile_by_key
from rillet.plans.common import arrival, messages, profile_changes

LOW_RANK_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("time", T.LongType()),
    ]
)

HIGH_RANK_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_rank", T.IntegerType()),
        T.StructField("user_age", T.IntegerType()),
    ]
)


def attach_profile(message: Column, profile: Column) -> Column:
    """The message's own fields and its author's profile."""
    own = ["partition", "offset", "key", "time", "user_id", "subject", "rate"]
    user = {"profile_user_id": "user_id", "user_rank": "rank", "user_age": "age"}
    return F.struct(*(message[c].alias(c) for c in own), *(profile[c].alias(name) for name, c in user.items()))


def has_high_rank(row: Column) -> Column:
    return row["user_rank"] > 10


def custom_scalar(
    spark: SparkSession,
    tables_dir: str,
    joiner: Callable[[Column, Column], Column] = attach_profile,
    keep: Callable[[Column], Column] = has_high_rank,
) -> DataFrame:
    """Combine each message with its author's profile at arrival, or null, and keep what a function approves."""
    found = messages_with_profile_by_key(spark, tables_dir)
    message = F.struct(*(c for c in found.columns if c != "_match"))
    return custom.join_rows(found, message, F.when(~F.col("_match.deleted"), F.col("_match")), joiner, keep)


def custom_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two ordered folds per subject and 10-second record-time window.

    ``mean_rate``: the rate accumulator (sum, count) finished as a truncated
    mean. ``authors``: a fold that prepends each author, giving the list
    newest first.
    """
    m = assign_ts_windows(messages(spark, tables_dir), "ts", "10 seconds")
    keys, wins = ["subject"], ["window_start", "window_end"]
    acc0 = F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n"))
    mean = custom.fold_windows(
        m,
        keys,
        wins,
        arrival(),
        F.col("rate"),
        acc0,
        lambda acc, r: F.struct((acc["s"] + r).alias("s"), (acc["n"] + 1).alias("n")),
        lambda acc: (F.when(acc["n"] > 0, ((acc["s"] - acc["s"] % acc["n"]) / acc["n"]).cast("long"))).cast("double"),
        name="mean_rate",
    )
    authors = custom.fold_windows(
        m,
        keys,
        wins,
        arrival(),
        F.col("user_id"),
        F.array().cast("array<string>"),
        lambda acc, u: F.concat(F.array(u), acc),
        name="authors",
    )
    return mean.join(authors, [*keys, *wins])


def custom_window_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole-window function: count each user's messages per sliding event-time window."""
    m = assign_ms_windows(messages(spark, tables_dir).select("user_id", "time"), "time", 10_000, 2_000)
    return custom.apply_windows(
        m, ["user_id"], ["window_start"], steps.count_window, "user_id string, start_time long, message_count long"
    )


def custom_stateful_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-subject running-mean filter as a keyed state machine with (sum, count) state."""
    m = messages(spark, tables_dir).select("partition", "offset", "ts", "user_id", "subject", "rate", "time")
    return custom.keyed_state(
        m, "subject", ["ts", "partition", "offset"], steps.mean_filter_step, lambda: (0, 0), LOW_RANK_SCHEMA
    )


def _enrich_step(key: tuple, profile, rows: pd.DataFrame):
    """Profiles (input 2) replace the key's state; messages (input 1) are emitted with it when rank > 10."""
    out = []
    fields = ("input_side", "partition", "offset", "time", "subject", "rate", "user_id", "rank", "age")
    for side, partition, offset, time, subject, rate, user, rank, age in zip(*(rows[c].tolist() for c in fields), strict=True):
        if side == 2:
            profile = (user, int(rank), None if pd.isna(age) else int(age))
        elif profile is not None and profile[1] > 10:
            out.append((partition, offset, int(time), subject, int(rate), *profile))
    return profile, out


def custom_co_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and profile upserts sharing per-user state, keyed on the payload user ids.

    The message side looks the state up; the profile side replaces it.
    """
    m = messages(spark, tables_dir).select("partition", "offset", "ts", "time", "subject", "rate", "user_id")
    ups = (
        profile_changes(spark, tables_dir)
        .filter(~F.col("deleted"))
        .select("partition", "offset", "ts", "user_id", "rank", "age")
    )
    return custom.co_process(
        m,
        ups,
        "user_id",
        "user_id",
        ["ts", "tie_rank", "partition", "offset"],
        _enrich_step,
        lambda: None,
        HIGH_RANK_SCHEMA,
    )
