"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rillet.operators import scan

# Queries whose point is a user-supplied Python function, or that normalise
# Unicode text (once per distinct subject).
PYTHON_ALLOWED = {"custom_window_apply", "custom_stateful_filter", "custom_co_process", "subject_variants"}


def _plan(spark, df) -> str:
    prev = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", prev)


def test_scan_reads_only_the_columns_it_needs(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/message_log.parquet").select(
        "partition", "offset", "timestamp", F.col("key").cast("string").alias("key")
    )
    out = scan.prefix_scan(
        df, ["key"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
        scan.ts_bucket(F.col("timestamp"), 60_000), {"n": scan.count()},
    ).filter(F.col("key").isNotNull())
    plan = _plan(spark, out)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "value" not in read
