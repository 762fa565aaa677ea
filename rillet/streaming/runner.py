"""Plumbing shared by the streaming jobs: sources, sinks, progress and end of input."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.session import hadoop_fs, work_path
from rillet.sources import topics

# Far-future event time carried by the end-of-input marker.
END_OF_INPUT_MS = 253_402_300_799_000  # 9999-12-31 23:59:59 UTC


def stream_path(tables_dir: str, name: str) -> str:
    """Stream source path of a landed log: a glob, as file streams need, that matches only its table."""
    table = topics.table_path(tables_dir, name)
    return table[:-1] + f"[{table[-1]}]"


def log_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic log as a stream: new files of a path, or a streaming DataFrame of records such as ``read_kafka`` gives."""
    if isinstance(source, DataFrame):
        return source
    return topics.read_log_stream(spark, source, max_files_per_trigger)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything, then surface any failure.

    ``query.late_rows`` is then the number of rows that its stateful operators
    dropped as late in this run. Spark keeps the progress of the last batches
    only, so it is collected while the query runs.
    """
    late: dict[int, int] = {}
    done = False
    while not done:
        done = query.awaitTermination(1)
        for progress in query.recentProgress:
            late[progress.batchId] = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
    if query.exception():
        raise query.exception()
    query.late_rows = sum(late.values())
    return query


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder below the shared checkpoint folder for one run of a job."""
    return work_path(spark, "streams", *parts, unique=True)


def end_marker_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A control stream that carries end-of-input markers written by :func:`mark_end_of_input`."""
    return spark.readStream.schema("end_ms long").json(folder)


def _hadoop_fs(spark: SparkSession, path: str):
    return hadoop_fs(spark, path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, p = _hadoop_fs(spark, folder)
    fs.mkdirs(p)


def mark_started(spark: SparkSession, folder: str) -> None:
    """Create the job's control folder (on whatever file system holds the checkpoints)."""
    make_folder(spark, folder)


def mark_end_of_input(spark: SparkSession, folder: str) -> None:
    """Declare the input complete: event time jumps far ahead, so every open window closes.

    The marker is a JSON file in the job's own control folder, written to a
    hidden name and renamed, so the stream never sees a partial file.
    """
    fs, p = _hadoop_fs(spark, folder)
    fs.mkdirs(p)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(folder + "/.end-of-input.json.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray((json.dumps({"end_ms": END_OF_INPUT_MS}) + "\n").encode("utf-8")))
    out.close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(folder + "/end-of-input.json"))


def attempt_path(out: str, table: str, batch_id: int) -> str:
    """A new folder for one attempt at writing a micro-batch's rows of ``table``.

    A batch replayed after a failure writes a second attempt next to the
    first instead of deleting it; readers take the latest committed
    attempt of each batch, so the result counts every batch once.
    """
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    return f"{out}/{table}/batch={batch_id}/attempt={name}"


def committed_attempts(spark: SparkSession, out: str, table: str) -> dict[int, str]:
    """Batch id -> folder of its latest attempt that committed (``_SUCCESS`` written)."""
    fs, root = hadoop_fs(spark, f"{out}/{table}")
    if not fs.exists(root):
        return {}
    jvm = spark.sparkContext._jvm
    best: dict[int, str] = {}
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not name.startswith("batch="):
            continue
        done = sorted(
            a.getPath().getName()
            for a in fs.listStatus(b.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if done:
            best[int(name.split("=", 1)[1])] = f"{out}/{table}/{name}/{done[-1]}"
    return best


def read_batches(spark: SparkSession, out: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of ``table`` over its committed batches (ids below ``before``), with a ``batch`` column."""
    paths = [p for b, p in committed_attempts(spark, out, table).items() if before is None or b < before]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch int")
    rows = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)/", 1).cast("int")
    return rows.withColumn("batch", batch)
