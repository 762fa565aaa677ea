"""Payload fields against a walk in plain Python, repeated fields, and daily revisions added in parts."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import revisions, stats
from rillet.plans.common import messages
from rillet.sources import decode, topics
from rillet.streaming import ledger
from tests.counting import counted


def walk(value: dict, path: str = ""):
    for name, own in value.items():
        at = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
        yield at, kinds[type(own)]
        if isinstance(own, dict):
            yield from walk(own, at)


def expected_fields(records) -> set[tuple]:
    seen = defaultdict(set)
    for r in records:
        try:
            value = json.loads(r["value"].decode()) if r["value"] is not None else None
        except (UnicodeDecodeError, json.JSONDecodeError):
            continue
        if isinstance(value, dict):
            for path, kind in walk(value):
                seen[r["topic"], path, kind].add((r["timestamp"].replace(tzinfo=None), r["partition"], r["offset"]))
    return {(*k, len(own), min(own)[0], max(own)[0]) for k, own in seen.items()}


def test_repeated_field_names_are_valid(spark):
    value = bytearray(b'{"time":1,"userId":"u","topic":"t","rate":3,"client":1,"client":2,"rate":4}')
    log = spark.createDataFrame([(None, value, "messages", 0, 1, None)], topics.LOG_SCHEMA)
    assert [(r.user_id, r.rate) for r in decode.decode_messages(log).collect()] == [("u", 4)]


def test_blocks_of_subjects_give_the_same_pairs(spark, monkeypatch, small_dir):
    whole = stats.related_subjects(spark, small_dir).collect()
    monkeypatch.setattr(stats, "PAIRED_SUBJECTS", 3)
    assert sorted(stats.related_subjects(spark, small_dir).collect()) == sorted(whole) != []


def test_revisions_grow_by_new_days_only(spark, small_dir, tmp_path):
    rows, root = messages(spark, small_dir), str(tmp_path / "revisions")
    first = rows.filter(F.col("ts") < "2026-03-05")
    revisions.add_arrivals(spark, first, root)
    before = ledger.entry(spark, root)
    revisions.add_arrivals(spark, first, root)
    assert ledger.entry(spark, root) == before
    revisions.add_arrivals(spark, rows, root)
    revisions.add_arrivals(spark, rows, root)
    assert len(ledger.commits(spark, root)) == 2
    whole = revisions.daily_stats_revisions(spark, small_dir)
    assert sorted(revisions.read_revisions(spark, root).collect()) == sorted(whole.collect())


def test_revisions_compute_arrivals_once(spark, small_dir, tmp_path):
    arrived, seen = counted(messages(spark, small_dir))
    revisions.add_arrivals(spark, arrived, f"{tmp_path}/revisions")
    assert seen.value == messages(spark, small_dir).count()
