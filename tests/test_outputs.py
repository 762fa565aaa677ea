"""Output topics: wire formats of each output and the one-job backfill."""

import datetime as dt
import json

from pyspark.sql import Row

from rillet.plans import outputs

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _one(df):
    r = df.collect()[0]
    return (None if r.key is None else bytes(r.key).decode()), bytes(r.value).decode()


def test_windowed_mean_label_and_text(spark):
    rows = spark.createDataFrame(
        [Row(subject="a", window_start=T0, window_end=T0 + dt.timedelta(seconds=10), mean_rate=5.0)]
    )
    assert _one(outputs.windowed_mean_records(rows, "subject", "t")) == ("[00:00-00:00:10]: a", "5.0")
    rows = spark.createDataFrame(
        [Row(key="bob", window_start=T0 - dt.timedelta(seconds=20), window_end=T0 + dt.timedelta(seconds=10), mean_rate=3.0)]
    )
    assert _one(outputs.windowed_mean_records(rows, "key", "t")) == ("[23:59:40-00:00:10]: bob", "3.0")


def test_json_outputs(spark):
    hr = spark.createDataFrame(
        [Row(key="ann", time=1704067205000, user_id="ann", subject="a", rate=4, profile_user_id="ann", user_rank=11, user_age=20)]
    )
    k, v = _one(outputs.high_rank_users_records(hr))
    assert k == "ann"
    assert json.loads(v) == {"time": 1704067205000, "userId": "ann", "topic": "a", "rate": 4,
                             "user": {"userId": "ann", "rank": 11, "age": 20}}
    mc = spark.createDataFrame([Row(key="ann", message_count=1)])
    assert _one(outputs.message_count_records(mc)) == ("ann", "1")
    lr = spark.createDataFrame([Row(user_id="ann", subject="a", rate=9, time=1704067201000)])
    k, v = _one(outputs.low_rank_messages_records(lr))
    assert k is None and json.loads(v) == {"userId": "ann", "topic": "a", "rate": 9, "time": 1704067201000}
    up = spark.createDataFrame([Row(users_text="List(ann, bob, ann)")])
    assert _one(outputs.users_posting_message_records(up)) == (None, '"List(ann, bob, ann)"')
    tc = spark.createDataFrame([Row(user_id="ann", message_count=2, start_time=1704067200000)])
    k, v = _one(outputs.timed_message_count_records(tc))
    assert json.loads(v) == {"userId": "ann", "count": 2, "startTime": 1704067200000}
