"""Held-out quality of the learned models."""

import math
import os
import time

import pytest

from rillet.plans import learning
from rillet.sources.decode import TYPED_SQL
from tests.conftest import data_dir
from tests.oracle_support import duck

os.environ["TZ"] = "UTC"
time.tzset()

START = "epoch_ms(TIMESTAMP '2026-03-08 00:00:00')"


def _baseline_and_truth(tables_dir):
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE m AS WITH {TYPED_SQL} SELECT * FROM messages WHERE rate BETWEEN 0 AND 9")
    con.execute(f"CREATE TABLE tr AS SELECT * FROM m WHERE time < {START}")
    con.execute(f"CREATE TABLE te AS SELECT * FROM m WHERE time >= {START} AND time < {START} + 86400000")
    base = con.sql(
        """WITH s AS (SELECT subject, avg(rate) mu FROM tr GROUP BY 1), g AS (SELECT avg(rate) mu FROM tr)
           SELECT sqrt(avg(power(rate - coalesce(s.mu, g.mu), 2))) FROM te LEFT JOIN s USING (subject), g"""
    ).fetchall()[0][0]
    truth = {(p, o): r for p, o, r in con.sql('SELECT "partition", "offset", rate FROM te').fetchall()}
    n_train = con.sql("SELECT count(*) FROM tr").fetchall()[0][0]
    return base, truth, n_train


@pytest.mark.parametrize("which", ["sf0.01"])
def test_rate_prediction_beats_subject_means(spark, tmp_path, which):
    d = data_dir(which)
    base, truth, n_train = _baseline_and_truth(d)
    pred = learning.rate_prediction(spark, d, model_dir=str(tmp_path / "model")).collect()
    got = {(r.partition, r.offset): r.predicted_rate for r in pred}
    assert set(got) == set(truth)
    rmse = math.sqrt(sum((got[k] - truth[k]) ** 2 for k in truth) / len(truth))
    assert rmse <= base
    if n_train >= 20_000:
        assert rmse <= 0.97 * base, (rmse, base)
    model, enc = learning.load_model(spark, str(tmp_path / "model"))
    assert enc["subject"].count() > 0 and model.stages


def test_taste_clusters_cover_every_poster(spark, small_dir):
    from rillet.plans import stats

    rows = learning.user_taste_clusters(spark, small_dir, k=4).collect()
    summary = {r.user_id: r for r in stats.user_activity_summary(spark, small_dir).collect()}
    assert {r.user_id for r in rows} == set(summary)
    assert {r.cluster for r in rows} <= set(range(4))
    for r in rows:
        assert r.messages == summary[r.user_id].messages
        assert abs(r.mean_rate - summary[r.user_id].exact_mean) < 1e-9


@pytest.mark.parametrize("query", [learning.rate_prediction, learning.user_taste_clusters])
def test_results_come_from_stored_rows(spark, mid_dir, query):
    """The log is decoded once, however many steps a model takes."""
    assert not [f for f in query(spark, mid_dir).inputFiles() if "message_log" in f]
