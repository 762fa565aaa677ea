import random
import re
from pathlib import Path

from pyspark.sql import Row
from pyspark.sql import functions as F
from rillet.operators import scan
from rillet.plans.common import messages


def _model(rows, inclusive):
    out = {}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r["k"], r["t"], r["i"])):
        by_key.setdefault(r["k"], []).append(r)
    for k, rs in by_key.items():
        for j, r in enumerate(rs):
            prefix = rs[: j + 1] if inclusive else rs[:j]
            vals = [p["v"] for p in prefix if p["v"] is not None]
            out[r["i"]] = (
                len(prefix),
                sum(vals) if vals else 0,
                max((p["t"] for p in prefix), default=None),
                vals[-1] if vals else None,
            )
    return out


def _data(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}"
        v = None if rnd.random() < 0.2 else rnd.randint(-5, 9)
        rows.append({"i": i, "k": k, "t": rnd.randint(0, 5000), "v": v})
    return rows


def test_prefix_scan_matches_row_model(spark):
    rows = _data()
    df = spark.createDataFrame([Row(**r) for r in rows], "i int, k string, t long, v int")
    for inclusive in (True, False):
        got = scan.prefix_scan(
            df,
            ["k"],
            [F.col("t"), F.col("i")],
            scan.time_bucket(F.col("t"), 100),
            {
                "n": scan.count(),
                "s": scan.total(F.col("v")),
                "mx": scan.maximum(F.col("t")),
                "lv": scan.last(F.col("v")),
            },
            inclusive=inclusive,
        ).collect()
        model = _model(rows, inclusive)
        assert len(got) == len(rows)
        for g in got:
            assert (g.n, g.s, g.mx, g.lv) == model[g.i], (inclusive, g)


def test_prefix_scan_drops_copies_inside_its_shuffle(spark):
    rows = _data(60, seed=3)
    doubled = rows + rows[:10]
    df = spark.createDataFrame([Row(**r) for r in doubled], "i int, k string, t long, v int")
    got = scan.prefix_scan(
        df, ["k"], [F.col("t"), F.col("i")], scan.time_bucket(F.col("t"), 100),
        {"n": scan.count()}, unique=["i"],
    ).collect()
    model = _model(rows, True)
    assert sorted(g.i for g in got) == sorted(r["i"] for r in rows)
    assert all(g.n == model[g.i][0] for g in got)


def test_global_prefix_without_keys(spark):
    rows = _data(100, seed=5)
    for r in rows:
        r["k"] = "all"
    df = spark.createDataFrame([Row(**r) for r in rows], "i int, k string, t long, v int")
    got = scan.prefix_scan(
        df.drop("k"), [], [F.col("t"), F.col("i")], scan.time_bucket(F.col("t"), 250),
        {"mx": scan.maximum(F.col("t"))}, inclusive=False,
    ).collect()
    model = _model(rows, False)
    assert all(g.mx == model[g.i][2] for g in got)


def test_hot_key_is_spread_over_tasks(spark):
    # Made-up data: one key holds a third of the rows, spread over an hour.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("k"),
        (F.col("id") * 120).alias("t"),
        F.col("id").alias("i"),
    )
    out = scan.prefix_scan(
        df, ["k"], [F.col("t"), F.col("i")], scan.time_bucket(F.col("t"), 60_000), {"n": scan.count()}
    )
    hot = out.filter(F.col("k") == "hot").withColumn("task", F.spark_partition_id())
    # Small test data would be coalesced into one partition by adaptive
    # execution; keep the hash partitioning visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = hot.groupBy("task").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) > 4
    assert max(r["count"] for r in per_task) < n / 3 / 2
    # The running count stays exact across the buckets.
    counts = sorted(r.n for r in out.filter(F.col("k") == "hot").select("n").collect())
    assert counts == list(range(1, n // 3 + 1))
