"""The live service over several micro-batches and a restart writes what the batch queries give."""

import os

from pyspark.sql import functions as F
from rillet.streaming import ledger


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0], r[1] or "", r[2]))


def test_failed_batch_counts_once(spark, tmp_path):
    """A batch that fails before its commit leaves nothing behind; one that was committed isn't run again."""
    root = str(tmp_path / "ledger")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "key string, n bigint")

    def attempt(batch_id: int) -> ledger.Batch:
        batch = ledger.Batch(spark, root, batch_id)
        batch.write("rows", rows)
        batch.merge("sums", "key string, n bigint", F.col("key"), rows, lambda r: r.groupBy("key").agg({"n": "sum"}).toDF("key", "n"))
        return batch

    attempt(0)
    attempt(0).commit(done=1)
    assert ledger.Batch(spark, root, 0).committed and not ledger.Batch(spark, root, 1).committed
    attempt(1)
    attempt(1).commit()
    assert ledger.read_rows(spark, root, "rows", "key string, n bigint").count() == 4
    assert {tuple(r) for r in ledger.read_table(spark, root, "sums", "key string, n bigint").collect()} == {("a", 2), ("b", 4)}
