"""Session helpers: configuration the jobs rely on and the shared work folder."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library assumes: UTC timestamps (window
# labels and hour/day buckets are defined in UTC) and adaptive execution
# so that shuffle partitions are coalesced and skewed joins are split.
# Broadcast joins are chosen only from sizes measured at run time: static
# planning never broadcasts on an estimate, and adaptive execution
# broadcasts a join side only once its shuffle output is known to be small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


# Stored bytes whose rows one task sorts or hashes. Narrow records take about 25 bytes each in
# files, but hundreds in memory, and more once copied into windows.
TASK_BYTES = 8 << 20
# Beyond so many tasks, keeping track of them costs more than larger ones that may spill.
MOST_TASKS = 20_000


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if there are none."""
    folders: dict[str, set[str]] = {}
    for file in df.inputFiles():
        folder, _, name = unquote(file).rpartition("/")
        folders.setdefault(folder, set()).add(name)
    size = 0
    for folder, names in folders.items():
        fs, path = hadoop_fs(df.sparkSession, folder)
        size += sum(status.getLen() for status in fs.listStatus(path) if status.getPath().getName() in names)
    return size


def shuffle_tasks(df: DataFrame) -> int:
    """How many tasks to spread rows over whose sorting or hashing takes far more memory than their shuffled bytes.

    At least the session's number, and more for large inputs, so that a task's memory doesn't grow
    with them. Adaptive execution joins shuffled partitions up to a size in compressed bytes, which may be
    millions of narrow rows; it leaves a repartition into a given number as it is.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, min(-(-stored_bytes(df) // TASK_BYTES), MOST_TASKS))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts, models and output folders below it. Where it is
    unset, they go to a folder below the warehouse, which all executors
    share as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_rillet").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder, optionally made unique per run."""
    base = ensure_checkpoint_dir(spark)
    segs = [p.strip("/") for p in parts if p]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join([base, *segs])


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file: written under a hidden name, then renamed into place.

    ``path`` must not exist yet; readers see either no file or the whole file.
    """
    fs, p = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}")


def publish(spark: SparkSession, root: str, target: str) -> None:
    """Make ``target`` the current version of ``root`` (an atomic, append-only pointer)."""
    import time

    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    fs, p = hadoop_fs(spark, f"{root}/_published")
    fs.mkdirs(p)
    write_text_atomically(spark, f"{root}/_published/{name}", target)


def published(spark: SparkSession, root: str) -> str | None:
    """The target most recently published under ``root``."""
    fs, p = hadoop_fs(spark, f"{root}/_published")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if not st.getPath().getName().startswith("."))
    return read_text(spark, f"{root}/_published/{names[-1]}") if names else None


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
