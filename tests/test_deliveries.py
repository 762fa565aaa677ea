"""Jobs return their query's rows and leave tables, topic records and text behind; scalar user functions."""

import json
from pathlib import Path

import pandas as pd
import pytest

from rillet.plans import  privacy
from rillet.plans.common import messages
from rillet.session import checkpoint_dir
from rillet.sources import decode
from rillet.streaming import jobs


def newest(spark, kind: str, name: str) -> str:
    root = Path(checkpoint_dir(spark).removeprefix("file:")) / kind / name
    return str(max(root.iterdir(), key=lambda p: p.stat().st_mtime_ns))


def same(got, want):
    assert got.columns == want.columns and got.count() == want.count() and got.exceptAll(want).count() == 0


def test_streamed_rows_become_records(spark, small_dir):
    rows = jobs.low_rank_messages_stream(spark, small_dir)
    path = newest(spark, "streams", "low_rank_messages")
    assert spark.read.parquet(f"{path}/records").count() == rows.count() > 0


def test_erasing_decodes_each_log_once(spark, small_dir, monkeypatch):
    calls = []
    for name in ("parse_messages", "parse_profiles"):
        parse = getattr(decode, name)
        monkeypatch.setattr(decode, name, lambda *args, _parse=parse, _name=name: calls.append(_name) or _parse(*args))
    privacy.erase_deleted_users(spark, small_dir)
    assert sorted(calls) == ["parse_messages", "parse_profiles"]
