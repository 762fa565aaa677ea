import pyarrow.parquet as pq
import pytest

from rillet.sources import decode, topics
from tests.row_model import decode_message, decode_profile


def _distinct_rows(path):
    t = pq.read_table(path).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_messages_match_row_model(spark, which):
    from tests.conftest import data_dir

    d = data_dir(which)
    log = topics.read_messages_log(spark, d)
    got = {(r.partition, r.offset): r for r in decode.decode_messages(log).collect()}
    bad = {(r.partition, r.offset): r.reason for r in decode.message_quarantine(log).collect()}
    rows = _distinct_rows(topics.table_path(d, "message_log"))
    assert len(got) + len(bad) == len(rows)
    for (_, p, o), r in rows.items():
        fields, reason = decode_message(r["key"], r["value"])
        if reason:
            assert bad[(p, o)] == reason, (r["value"], bad.get((p, o)))
        else:
            g = got[(p, o)]
            assert (g.time, g.user_id, g.subject, g.rate) == fields
            assert g.key == (None if r["key"] is None else r["key"].decode())


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_profiles_match_row_model(spark, which):
    from tests.conftest import data_dir

    d = data_dir(which)
    log = topics.read_profiles_log(spark, d)
    got = {(r.partition, r.offset): r for r in decode.decode_profiles(log).collect()}
    bad = {(r.partition, r.offset): r.reason for r in decode.profile_quarantine(log).collect()}
    rows = _distinct_rows(topics.table_path(d, "profile_log"))
    assert len(got) + len(bad) == len(rows)
    for (_, p, o), r in rows.items():
        fields, reason = decode_profile(r["key"], r["value"])
        if reason:
            assert bad[(p, o)] == reason
        elif fields == ("delete",):
            assert got[(p, o)].deleted and got[(p, o)].rank is None
        else:
            g = got[(p, o)]
            assert (g.user_id, g.rank, g.age) == fields and not g.deleted

def test_nothing_may_follow_the_object(spark):
    # Made-up payloads: one good record with different ends, and a repeated field.
    good = '{"time":1,"userId":"u","topic":"t","rate":3}'
    ends = ["", " \n", " trailing", good, "," + good, "]", "}", ",5]", " []"]
    rows = [(b"k", (good + end).encode(), "messages", 0, i, None) for i, end in enumerate(ends)]
    log = spark.createDataFrame(rows, topics.LOG_SCHEMA)
    assert {r.offset for r in decode.decode_messages(log).collect()} == {0, 1}
    assert {(r.offset, r.reason) for r in decode.message_quarantine(log).collect()} == {(i, "bad_json") for i in range(2, 9)}
    profile = '{"userId":"u","rank":3,"age":20}'
    rows = [(b"k", (profile + end).encode(), "users", 0, i, None) for i, end in enumerate(ends)]
    assert {r.offset for r in decode.decode_profiles(spark.createDataFrame(rows, topics.LOG_SCHEMA)).collect()} == {0, 1}


def test_each_field_is_looked_up_once(spark, odd_dir):
    from rillet.sources import decode, topics

    parsed = decode.parse_messages(topics.read_messages_log(spark, odd_dir))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$.{name}") for name in ("time", "userId", "topic", "rate")] == [1, 1, 1, 1]
