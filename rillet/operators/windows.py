"""Event-time and record-time windows.

Windows are half-open ``[start, start + size)``, aligned to the epoch, and
an empty window produces no row. A tumbling window has ``slide == size``;
a hopping or sliding window puts each row into ``size / slide`` windows.

Two time bases are used: the record timestamp (a Spark timestamp, where
:func:`pyspark.sql.functions.window` assigns windows) and the payload
event time in epoch milliseconds, where windows are computed with exact
integer arithmetic so any long value, negative or far away, has a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import shuffle_tasks

# Rows are dealt to tasks by key and a span of so many windows' lengths.
SPAN_WINDOWS = 20
SPAN = "_window_span"


def assign_ts_windows(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (timestamps) for each window holding ``ts``.

    ``size`` and ``slide`` are interval strings such as ``"10 seconds"``.
    A row is copied once per window it belongs to (Spark's Expand).
    """
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return df.withColumn("_win", w).select(
        "*", F.col("_win.start").alias("window_start"), F.col("_win.end").alias("window_end")
    ).drop("_win")


def assign_ms_windows(df: DataFrame, ms: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (epoch ms, long) on an epoch-ms column."""
    slide_ms = slide_ms or size_ms
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    t = F.col(ms)
    last_start = t - F.pmod(t, F.lit(slide_ms))
    copies = size_ms // slide_ms
    if copies == 1:
        start = last_start
        return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size_ms))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    return (
        df.withColumn("_i", offsets)
        .withColumn("window_start", last_start - F.col("_i").cast("long") * F.lit(slide_ms))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
        .drop("_i")
    )


def interval_ms(text: str) -> Column:
    """Milliseconds of an interval such as ``"10 seconds"``."""
    return F.unix_millis(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {text}"))


def spread_windows(df: DataFrame, key: str, ms: Column, size: str, slide: str) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (epoch ms) for each window holding ``ms``, with a window's rows in one task.

    Group the result by ``key``, ``SPAN`` and the window: that needs no other shuffle. Rows are
    dealt out by key and a span of time, before they are copied into their windows; only rows whose windows start
    in two spans are sent twice. Equal rows are merged, so keep the columns that tell them apart.
    """
    length, step = interval_ms(size), interval_ms(slide)
    span = length * SPAN_WINDOWS - F.pmod(length * SPAN_WINDOWS, step)
    last = ms - F.pmod(ms, step)
    first = ms - length - F.pmod(ms - length, step) + step
    spans = F.array_distinct(F.array(first - F.pmod(first, span), last - F.pmod(last, span)))
    dealt = df.withColumn(SPAN, F.explode(spans)).repartition(shuffle_tasks(df), key, SPAN).distinct()
    starts = F.sequence(F.greatest(first, F.col(SPAN)), F.least(last, F.col(SPAN) + span - step), step)
    return dealt.withColumn("window_start", F.explode(starts)).withColumn("window_end", F.col("window_start") + length)


def ms_to_ts(c: Column) -> Column:
    return F.timestamp_millis(c)
