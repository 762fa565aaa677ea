"""Streaming jobs equal their batch queries over several micro-batches and a restart.

The logs of the ``odd`` tables are landed as four files split at time
boundaries (arrival order is kept across files), plus a made-up re-delivery:
copies of a few records of the first file stored again in the third.
The jobs first see two files, stop, and resume from their checkpoint after
the other two arrive.
"""

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from rillet.sources import topics
from rillet.streaming import jobs, ledger, runner
from tests.conftest import data_dir

PARTS = 4


def _split(table: pa.Table, bounds) -> list[pa.Table]:
    ts = pc.cast(table["timestamp"], pa.int64())
    out = []
    for i in range(PARTS):
        lo, hi = bounds[i], bounds[i + 1]
        mask = pc.and_(pc.greater_equal(ts, lo), pc.less(ts, hi) if i < PARTS - 1 else pc.less_equal(ts, hi))
        out.append(table.filter(mask))
    return out


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    src = data_dir("odd")
    root = tmp_path_factory.mktemp("landed")
    msgs = pq.read_table(topics.table_path(src, topics.MESSAGES_LOG))
    profs = pq.read_table(topics.table_path(src, topics.PROFILES_LOG))
    all_ts = pc.cast(pa.concat_arrays([msgs["timestamp"].combine_chunks(), profs["timestamp"].combine_chunks()]), pa.int64())
    lo, hi = pc.min(all_ts).as_py(), pc.max(all_ts).as_py()
    bounds = [lo + (hi - lo) * i // PARTS for i in range(PARTS)] + [hi]
    parts = {"messages": _split(msgs, bounds), "profiles": _split(profs, bounds)}
    parts["messages"][2] = pa.concat_tables([parts["messages"][2], parts["messages"][0].slice(0, 5)])
    stamp = time.time() - 1000
    files = {}
    for name, tables in parts.items():
        os.makedirs(root / "all" / name, exist_ok=True)
        files[name] = []
        for i, t in enumerate(tables):
            f = root / "all" / name / f"part-{i}.parquet"
            pq.write_table(t, f)
            os.utime(f, (stamp + i, stamp + i))
            files[name].append(f)
    return root, files


def _stage(root, files, name, upto):
    """Expose the first ``upto`` files of a log in the job's source folder."""
    d = root / f"src-{name}"
    os.makedirs(d, exist_ok=True)
    for f in files[:upto]:
        target = d / f.name
        if not target.exists():
            os.link(f, target)
            st = os.stat(f)
            os.utime(target, (st.st_mtime, st.st_mtime))
    return str(d)


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _run_twice(spark, landed, tag, start_fn, logs, **kw):
    root, files = landed
    run_dir = root / f"run-{tag}"
    out, ck = str(run_dir / "out"), str(run_dir / "ck")
    for upto in (2, PARTS):
        sources = [_stage(root / tag, files[log], log, upto) for log in logs]
        q = start_fn(spark, *sources, out, ck, max_files=1, **kw)
        runner.run_available(q)
    return out


def test_profile_batch_rewrites_only_touched_buckets(spark, landed, tmp_path):
    _, files = landed
    log = pq.read_table(files["profiles"][0])
    source, out = tmp_path / "source", str(tmp_path / "out")
    os.makedirs(source)
    snapshot = topics.read_snapshot(spark, data_dir("odd"))
    tables = []
    for i, rows in enumerate((log, log.filter(pc.is_valid(log["key"])).slice(0, 1))):
        pq.write_table(rows, source / f"part-{i}.parquet")
        runner.run_available(jobs.start_latest_profiles(spark, str(source), snapshot, out, f"{out}-ck"))
        tables.append(ledger.entry(spark, out)["tables"][jobs.PROFILES])
    before, after = tables
    assert len(before) == len(after) == jobs.PROFILE_BUCKETS
    assert sum(after[b] != before[b] for b in before) <= 1


def test_watermark_drops_match_replay(spark, landed):
    from tests.row_model import decode_message

    root, files = landed
    src = _stage(root / "wm", files["messages"], "messages", PARTS)
    out, ck = str(root / "run-wm" / "out"), str(root / "run-wm" / "ck")
    runner.run_available(jobs.start_watermark_drops(spark, src, out, ck, delay_ms=2000, max_files=1))
    got = {(r.partition, r.offset): (r.batch, r.watermark) for r in jobs.read_dropped(spark, out).collect()}
    # Replay: batch i sees file i; copies of earlier positions never reach it.
    seen, newest, want = set(), None, {}
    for i, f in enumerate(files["messages"]):
        batch = []
        for r in pq.read_table(f).to_pylist():
            pos = (r["partition"], r["offset"])
            fields, reason = decode_message(r["key"], r["value"])
            if reason or pos in seen:
                continue
            seen.add(pos)
            batch.append((pos, fields[0]))
        wm = None if newest is None else newest - 2000
        for pos, t in batch:
            if wm is not None and t < wm:
                want[pos] = (i, wm)
        times = [t for _, t in batch]
        if times:
            newest = max(times) if newest is None else max(newest, max(times))
    assert got == want


def _run_windowed(spark, landed, tag, start_fn):
    root, files = landed
    control = str(root / f"{tag}-control")
    runner.mark_started(spark, control)
    out, ck = str(root / f"run-{tag}" / "out"), str(root / f"run-{tag}" / "ck")
    src = _stage(root / tag, files["messages"], "messages", PARTS)
    runner.run_available(start_fn(spark, src, control, out, ck, max_files=1))
    runner.mark_end_of_input(spark, control)
    runner.run_available(start_fn(spark, src, control, out, ck, max_files=1))
    return out


@pytest.mark.parametrize(
    "start",
    [jobs.start_watermark_drops, jobs.start_low_rating_users, jobs.start_message_count, jobs.start_low_rank_messages],
)
def test_jobs_keep_no_rows_in_memory(spark, small_dir, tmp_path, start):
    """What a job knows of earlier batches lies in its own tables, not in Spark's state store."""
    runner.run_available(start(spark, runner.stream_path(small_dir, topics.MESSAGES_LOG), str(tmp_path / "out"), str(tmp_path / "ck")))
    assert (tmp_path / "ck" / "commits").exists() and not (tmp_path / "ck" / "state").exists()


@pytest.mark.parametrize("start", [jobs.start_high_rank_users, jobs.start_co_process])
def test_two_input_jobs_keep_no_rows_in_memory(spark, small_dir, tmp_path, start):
    sources = [runner.stream_path(small_dir, name) for name in (topics.MESSAGES_LOG, topics.PROFILES_LOG)]
    runner.run_available(start(spark, *sources, str(tmp_path / "out"), str(tmp_path / "ck")))
    assert (tmp_path / "ck" / "commits").exists() and not (tmp_path / "ck" / "state").exists()


@pytest.mark.parametrize("start", [jobs.start_timed_message_count, jobs.start_average_rate_by_text])
def test_windowed_jobs_keep_no_rows_in_memory(spark, small_dir, tmp_path, start):
    control = str(tmp_path / "control")
    runner.mark_started(spark, control)
    source = runner.stream_path(small_dir, topics.MESSAGES_LOG)
    runner.run_available(start(spark, source, control, str(tmp_path / "out"), str(tmp_path / "ck")))
    assert (tmp_path / "ck" / "commits").exists() and not (tmp_path / "ck" / "state").exists()
