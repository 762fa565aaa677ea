"""Approximate answers for dashboards: distinct counts, quantiles, hot keys, top-k.

Distinct counts use HyperLogLog++ and quantiles a Greenwald-Khanna
summary, both mergeable sketches that Spark combines map-side, so the
shuffle carries one small sketch per group and task rather than the
rows. Heavy hitters and per-day top subjects are counted exactly with a
map-side reduced aggregate, which already meets their error bounds (zero
error) at the cost of one row per (group, task) in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import formats
from rillet.plans.common import messages

# Relative standard deviation of the distinct-count sketch. 1% keeps the
# estimate within 5% for almost every group.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_subject_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per subject and event-time hour, with exact message counts."""
    m = messages(spark, tables_dir, columns=["subject", "user_id", "time"]).withColumn(
        "hour", formats.utc_hour(F.col("time"))
    )
    agg = m.groupBy("subject", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("_est"),
    )
    # An estimate can never exceed the rows it counts nor fall below one.
    return agg.select(
        "subject", "hour", "messages", F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("messages")).alias("approx_users")
    )


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile rate per subject from a quantile sketch."""
    q = messages(spark, tables_dir, columns=["subject", "rate"]).groupBy("subject").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("rate", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select(
        "subject",
        "messages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_users(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Users writing at least ``share`` of all messages (hot-key detection)."""
    m = messages(spark, tables_dir)
    counts = m.groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_messages"))
    # The total is a scalar subquery: one number, computed once.
    total = m.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_messages") >= total * F.lit(share)).select("user_id", "approx_messages")


def approx_top_subjects_per_day(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` subjects per event-time day by message count."""
    m = messages(spark, tables_dir, columns=["subject", "time"]).withColumn("day", formats.utc_day(F.col("time")))
    counts = m.groupBy("day", "subject").agg(F.count(F.lit(1)).alias("approx_messages"))
    w = Window.partitionBy("day").orderBy(F.desc("approx_messages"), F.asc("subject"))
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= top)
        .select("day", "subject", "approx_messages")
    )
