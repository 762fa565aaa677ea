"""Changelog tables: latest value per key, merges into a base table, and history.

A changelog is a stream of upserts and deletes keyed by an id. Each
operator takes changes with a key column, an order (a list of columns,
ascending) and a ``deleted`` flag.

The latest-per-key reduction is a ``max_by`` aggregate, so Spark reduces
each key map-side before the shuffle and a hot key costs one row per
task. Previous/next-change lookups use the bucketed prefix scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators import scan

# Bucket for base-table (snapshot) rows, which come before every log change.
BASE_BUCKET = -(2**62)


def latest_by_key(changes: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """The last change of each key in ``order``; keys whose last change is a delete are absent.

    Rows with a null key are ignored. Output: ``key`` plus ``value_cols``.
    """
    packed = F.struct(*[F.col(c) for c in value_cols], F.col("deleted").alias("_deleted"))
    last = (
        changes.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_v"))
    )
    return last.filter(~F.col("_v._deleted")).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def previous_change(
    changes: DataFrame,
    key: str,
    order: list[Column],
    bucket: Column,
    value: Column,
    name: str = "previous",
    reverse: bool = False,
    unique: list[str] | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous change (or next change, with ``reverse``).

    ``order`` must be numeric or timestamp columns when ``reverse`` is set;
    they are negated to scan from the end.
    """
    if reverse:
        order = [_negate(c) for c in order]
        bucket = -bucket
    return scan.prefix_scan(
        changes, [key], order, bucket, {name: scan.last(value)}, inclusive=False, unique=unique
    )


def _negate(c: Column) -> Column:
    return -c


def change_bucket(is_base: Column, ts: Column, width_ms: int) -> Column:
    """Scan bucket of a change: base-table rows first, then log changes by time."""
    return F.when(is_base, F.lit(BASE_BUCKET)).otherwise(scan.ts_bucket(ts, width_ms))
