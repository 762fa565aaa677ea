"""Ordered per-key scans that stay parallel when one key holds most rows.

Running counts and sums, "mean of the earlier rows", the watermark of all
earlier rows and the as-of lookup of the latest earlier change are all
prefix aggregates over a key's rows in a total order. The plain form,
``Window.partitionBy(key).orderBy(...)``, puts every row of a key in one
task, so a hot key (a third of the log) serialises the job.

:func:`prefix_scan` splits each key into time buckets that follow the
order (a bucket column that never decreases along the order):

1. rows are hash-partitioned on (key, bucket) and ordered inside each
   bucket, where a window frame computes the within-bucket prefix;
2. each (key, bucket) is reduced to a one-row total (count, sum, max,
   last value) from the same shuffled data;
3. an exclusive running total over the buckets of each key gives the
   amount carried into a bucket -- a table with one row per (key,
   bucket), small next to the rows;
4. the carried totals are joined back on (key, bucket) and combined with
   the within-bucket prefix.

The rows are shuffled once; steps 2-4 move only the bucket table. Copies
of a row are removed inside the same shuffle when ``unique`` names the
columns that identify a row (its copies must be equal whole rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import shuffle_tasks

# Default bucket width: one minute of record time. A hot key with 1e11
# rows over a week still gives about 1e7 rows per bucket task.
DEFAULT_BUCKET_MS = 60_000

_BKT = "_scan_bucket"
# Rows without a place in the order come first.
FIRST_BUCKET = -(2**63)

# Session setting that overrides the bucket width, in milliseconds.
BUCKET_CONF = "rillet.scan.bucketMs"
# A scan without a key (a running maximum over the whole log) puts every
# record of a bucket in one task, so its buckets are much narrower.
GLOBAL_BUCKET_CONF = "rillet.scan.globalBucketMs"
DEFAULT_GLOBAL_BUCKET_MS = 1_000


def bucket_width(spark) -> int:
    """Bucket width for scans: ``rillet.scan.bucketMs`` if set, else one minute.

    Narrower buckets spread a hot key over more tasks; wider ones make the
    per-bucket totals table smaller. Size it so that the hottest key's
    rows in one bucket fit a task comfortably.
    """
    return int(spark.conf.get(BUCKET_CONF, str(DEFAULT_BUCKET_MS)))


def global_bucket_width(spark) -> int:
    """Bucket width for scans over the whole log (no key): ``rillet.scan.globalBucketMs`` or one second."""
    return int(spark.conf.get(GLOBAL_BUCKET_CONF, str(DEFAULT_GLOBAL_BUCKET_MS)))


@dataclass(frozen=True)
class Measure:
    """One prefix aggregate: ``kind`` is count, sum, max or last (last non-null value)."""

    kind: str
    column: Column | None = None


def count() -> Measure:
    return Measure("count")


def count_of(c: Column) -> Measure:
    return Measure("count", c)


def total(c: Column) -> Measure:
    return Measure("sum", c)


def maximum(c: Column) -> Measure:
    return Measure("max", c)


def last(c: Column) -> Measure:
    return Measure("last", c)


def time_bucket(ms: Column, width_ms: int) -> Column:
    """Bucket of an epoch-millisecond value; never decreases as ``ms`` grows.

    Only monotonicity matters for a bucket, so a floored double division is
    enough even where it rounds.
    """
    return F.floor(ms / F.lit(width_ms)).cast("long")


def ts_bucket(ts: Column, width_ms: int) -> Column:
    """Bucket of a timestamp; never decreases as ``ts`` grows."""
    return time_bucket(F.unix_millis(ts), width_ms)


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column | None,
    measures: dict[str, Measure],
    inclusive: bool = True,
    unique: list[str] | None = None,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add one column per measure: its aggregate over the key's rows up to this one.

    ``keep_bucket`` keeps the bucket column (``_scan_bucket``) in the
    output. Passing ``bucket=None`` reuses that column from an earlier
    scan over the same keys: the rows are then already partitioned on
    (key, bucket) by the earlier scan's join, and no new shuffle of the
    rows is needed -- chained scans move only their small bucket tables.

    Rows with a null in ``keys`` are left out: the carried totals are joined
    back with a plain equi-join so that the join reuses the (key, bucket)
    partitioning of the rows. They are filtered before the two branches part;
    a filter on one branch only would make it read and shuffle the rows again. ``order`` must be a total
    order inside a key and ``bucket`` must not decrease along it. With ``inclusive`` the current row counts; without,
    only strictly earlier rows do (an empty prefix gives 0 for count and
    sum and null otherwise).
    """
    part = [*keys, _BKT]
    if bucket is None:
        staged = df
    else:
        staged = df.withColumn(_BKT, F.coalesce(bucket, F.lit(FIRST_BUCKET)))
        for key in keys:
            staged = staged.filter(F.col(key).isNotNull())
        staged = staged.repartition(shuffle_tasks(df), *part)
    if unique:
        # Copies are equal whole rows: a key-only distinct merges them
        # inside the (key, bucket) partitioning without a new exchange.
        staged = staged.distinct()

    upper = 0 if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    order_key = F.struct(*order)

    tmp = {n: f"_m_{n}" for n in measures}
    within_cols, total_cols = [], []
    for name, m in measures.items():
        t = tmp[name]
        if m.kind == "count":
            src = F.lit(1) if m.column is None else m.column
            within_cols.append(F.count(src).over(w_in).alias(t + "_w"))
            total_cols.append(F.count(src).alias(t + "_t"))
        elif m.kind == "sum":
            within_cols.append(F.sum(m.column).over(w_in).alias(t + "_w"))
            total_cols.append(F.sum(m.column).alias(t + "_t"))
        elif m.kind == "max":
            within_cols.append(F.max(m.column).over(w_in).alias(t + "_w"))
            total_cols.append(F.max(m.column).alias(t + "_t"))
        elif m.kind == "last":
            within_cols.append(F.last(m.column, ignorenulls=True).over(w_in).alias(t + "_w"))
            total_cols.append(
                F.max_by(m.column, F.when(m.column.isNotNull(), order_key)).alias(t + "_t")
            )
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")

    rows = staged.select("*", *within_cols)
    totals = staged.groupBy(*part).agg(*total_cols)

    w_carry = Window.partitionBy(*keys).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    if not keys:
        w_carry = Window.orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, m in measures.items():
        t = tmp[name]
        if m.kind in ("count", "sum"):
            carry_cols.append(F.sum(t + "_t").over(w_carry).alias(t + "_c"))
        elif m.kind == "max":
            carry_cols.append(F.max(t + "_t").over(w_carry).alias(t + "_c"))
        else:
            carry_cols.append(F.last(t + "_t", ignorenulls=True).over(w_carry).alias(t + "_c"))
    carried = totals.select(*part, *carry_cols)

    joined = rows.join(carried, on=part, how="left")
    out = []
    for name, m in measures.items():
        t = tmp[name]
        w, c = F.col(t + "_w"), F.col(t + "_c")
        if m.kind in ("count", "sum"):
            out.append((F.coalesce(w, F.lit(0)) + F.coalesce(c, F.lit(0))).alias(name))
        elif m.kind == "max":
            out.append(F.greatest(w, c).alias(name))
        else:
            out.append(F.coalesce(w, c).alias(name))
    keep = [c for c in df.columns if c != _BKT]
    if keep_bucket:
        keep.append(_BKT)
    return joined.select(*keep, *out)


def add_carried(rows: DataFrame, carried: DataFrame | None, keys: list[str], totals: list[str]) -> DataFrame:
    """Add to running ``totals`` what the rows before these came to, where a log is worked off in parts.

    ``carried`` has one row per key with the same columns; keys without one start at 0.
    """
    if carried is None:
        return rows
    before = carried.select(*keys, *(F.col(c).alias(f"_before_{c}") for c in totals))
    joined = rows.join(before, keys, "left")
    return joined.withColumns({c: F.col(c) + F.coalesce(f"_before_{c}", F.lit(0)) for c in totals}).select(*rows.columns)
