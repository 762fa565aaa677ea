"""Tables that a streaming job keeps in step with its micro-batches.

A job that works in ``foreachBatch`` writes rows and changes tables of its own. Both
must count each batch once, although a batch runs again after a failure. Here every
attempt writes into a new folder, and one small commit file per batch then names
what is valid: the attempt's folder, and where each bucket of each table lies. A
batch starts from the commit before it, so running it again gives the same result;
once committed it is skipped. Nothing is overwritten or deleted.

Tables are split into buckets by a column of the caller's choice. A batch rewrites
only the buckets that its changes fall into; all others keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillet.session import hadoop_fs, read_text, write_text_atomically

Entry = dict[str, dict]


def commits(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed batches, in order."""
    fs, folder = hadoop_fs(spark, f"{root}/commits")
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return sorted(int(name) for name in names if name.isdigit())


def entry(spark: SparkSession, root: str, batch_id: int | None = None) -> Entry:
    """What a batch committed; by default the latest one. Without any commit, nothing."""
    if batch_id is None:
        done = commits(spark, root)
        batch_id = done[-1] if done else -1
    text = read_text(spark, f"{root}/commits/{batch_id:012d}") if batch_id >= 0 else None
    return json.loads(text) if text else {"folder": {}, "tables": {}, "values": {}}


def _read(spark: SparkSession, root: str, schema: str | StructType, places: Iterable[str]) -> DataFrame:
    paths = [f"{root}/{place}" for place in places]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A table as the latest commit left it."""
    return _read(spark, root, schema, entry(spark, root)["tables"].get(name, {}).values())


def read_rows(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows called ``name`` of all committed batches."""
    folders = (entry(spark, root, b)["folder"].get(name) for b in commits(spark, root))
    return _read(spark, root, schema, filter(None, folders))


class Batch:
    """One attempt at a micro-batch."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        done = commits(spark, root)
        self.spark, self.root, self.batch_id = spark, root, batch_id
        self.committed = batch_id in done
        earlier = [b for b in done if b < batch_id]
        last = entry(spark, root, earlier[-1]) if earlier else {"tables": {}, "values": {}}
        self.tables = {name: dict(buckets) for name, buckets in last["tables"].items()}
        self.values = last["values"]
        self.place = f"attempts/{batch_id}-{uuid.uuid4().hex}"
        self.rows: dict[str, str] = {}

    def write(self, name: str, rows: DataFrame, *partitions: str) -> DataFrame:
        """Store rows of this batch and read them back, so that later steps don't compute them again."""
        place = f"{self.place}/{name}"
        rows.write.partitionBy(*partitions).parquet(f"{self.root}/{place}")
        self.rows[name] = place
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{place}")

    def read(self, name: str, schema: str | StructType, buckets: Iterable[str] | None = None) -> DataFrame:
        """A table as the batch before left it, or some buckets of it."""
        own = self.tables.get(name, {})
        return _read(self.spark, self.root, schema, own.values() if buckets is None else [own[b] for b in buckets if b in own])

    def merge(
        self, name: str, schema: str | StructType, bucket: Column, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the buckets that ``changes`` fall into by ``combine`` of their old and new rows.

        ``bucket`` names the bucket of a row; there should be few of them (thousands), each
        small enough for one task to rewrite.
        """
        key = bucket.cast("string")
        touched = [row[0] for row in changes.select(key).distinct().collect()]
        if not touched:
            return
        old = self.read(name, schema, touched)
        merged = combine(old.unionByName(changes.select(*old.columns))).to(old.schema).withColumn("bucket", key)
        place = f"{self.place}/{name}"
        merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{self.root}/{place}")
        self.tables.setdefault(name, {}).update({b: f"{place}/bucket={b}" for b in touched})

    def forget(self, name: str, expired: Callable[[str], bool]) -> None:
        """Leave out buckets from here on."""
        self.tables[name] = {b: place for b, place in self.tables.get(name, {}).items() if not expired(b)}

    def commit(self, **values) -> None:
        """Make everything this attempt wrote valid at once. ``values`` are small facts for the next batch."""
        written = {"folder": self.rows, "tables": self.tables, "values": self.values | values}
        fs, folder = hadoop_fs(self.spark, f"{self.root}/commits")
        fs.mkdirs(folder)
        write_text_atomically(self.spark, f"{self.root}/commits/{self.batch_id:012d}", json.dumps(written))

    def deliver(self, name: str, folder: str) -> None:
        """Move the files of the committed rows called ``name`` into ``folder``, for readers that know no commits.

        If this stops halfway, calling it again for the same batch moves the rest.
        """
        place = entry(self.spark, self.root, self.batch_id)["folder"][name]
        fs, rows = hadoop_fs(self.spark, f"{self.root}/{place}")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for status in fs.listStatus(rows):
            file = status.getPath().getName()
            if file.endswith(".parquet") and not fs.rename(status.getPath(), path(f"{folder}/{file}")):
                raise RuntimeError(f"could not move {file} to {folder}")
