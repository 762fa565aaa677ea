"""Text forms of times, labels and lists."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from rillet.functions import formats


def test_time_of_day_leaves_out_zero_parts(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 1, 0), "00:01"),
        (dt.datetime(2024, 1, 1, 0, 0, 10), "00:00:10"),
        (dt.datetime(2024, 1, 1, 0, 1, 10), "00:01:10"),
        (dt.datetime(2024, 1, 1, 12, 0, 0, 500_000), "12:00:00.500"),
        (dt.datetime(2024, 1, 1, 23, 59, 40), "23:59:40"),
        (dt.datetime(2024, 1, 1, 0, 0, 0), "00:00"),
    ]
    df = spark.createDataFrame([Row(ts=t, want=w) for t, w in rows])
    got = df.select(formats.time_of_day(F.col("ts")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_list_text_and_truncated_mean(spark):
    df = spark.createDataFrame([Row(items=["ann", "bob", "ann"], s=-7, n=2), Row(items=[], s=11, n=2)])
    got = df.select(
        formats.list_text(F.col("items")).alias("t"), formats.truncated_mean(F.col("s"), F.col("n")).alias("m")
    ).collect()
    assert [(r.t, r.m) for r in got] == [("List(ann, bob, ann)", -3.0), ("List()", 5.0)]


def test_record_line_leaves_out_a_null_key(spark):
    df = spark.createDataFrame([Row(t="users", k=None, v=None), Row(t="messages", k="ann", v="{}")], "t string, k string, v string")
    got = [r.line for r in df.select(formats.record_line(F.col("t"), F.col("k"), F.col("v")).alias("line")).collect()]
    assert got == ["Topic: users, value: null", "Topic: messages, key: ann, value: {}"]
