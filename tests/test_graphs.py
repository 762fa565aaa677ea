"""Graph queries against brute-force answers over edges computed in DuckDB."""

import numpy as np

from rillet.plans import graphs
from rillet.plans.common import messages
from rillet.sources.decode import TYPED_SQL
from tests.conftest import data_dir
from tests.counting import counted
from tests.oracle_support import duck


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, s in edges:
        a, b = find(("u", u)), find(("s", s))
        if a != b:
            parent[a] = b
    groups = {}
    for u, s in edges:
        groups.setdefault(find(("u", u)), set()).update({("u", u), ("s", s)})
    out = {}
    for members in groups.values():
        users = sorted(m[1] for m in members if m[0] == "u")
        subjects = [m for m in members if m[0] == "s"]
        for u in users:
            out[u] = (users[0], len(users), len(subjects))
    return out


def test_components_match_union_find(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    edges = con.sql(
        f"WITH {TYPED_SQL} SELECT user_id, subject FROM messages GROUP BY 1, 2 HAVING count(*) >= 20"
    ).fetchall()
    want = _components(edges)
    got = {r.user_id: (r.component, r.component_users, r.component_subjects)
           for r in graphs.user_subject_components(spark, d).collect()}
    assert got == want


def test_transition_rank_matches_power_iteration(spark):
    d = data_dir("odd")
    con = duck(d)
    subjects = [r[0] for r in con.sql(f"WITH {TYPED_SQL} SELECT DISTINCT subject FROM messages").fetchall()]
    edges = con.sql(
        f"""WITH {TYPED_SQL}, p AS (
              SELECT subject, lag(subject) OVER (PARTITION BY user_id ORDER BY ts, "partition", "offset") AS prev
              FROM messages)
            SELECT prev, subject, count(*) FROM p WHERE prev IS NOT NULL AND prev <> subject GROUP BY 1, 2"""
    ).fetchall()
    idx = {s: i for i, s in enumerate(subjects)}
    n = len(subjects)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out_w = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = score[out_w == 0].sum()
        flow = (score[out_w > 0, None] * w[out_w > 0] / out_w[out_w > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - score).max() < 1e-15:
            score = new
            break
        score = new
    got = {r.subject: (r.score, r.out_weight) for r in graphs.subject_transition_rank(spark, d).collect()}
    assert set(got) == set(subjects)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for s, i in idx.items():
        assert abs(got[s][0] - score[i]) < 1e-9
        assert got[s][1] == int(out_w[i])


def test_transition_rank_computes_messages_once(spark, small_dir, monkeypatch):
    rows, seen = counted(messages(spark, small_dir))
    monkeypatch.setattr(graphs, "messages", lambda *args, **kwargs: rows)
    ranked = graphs.subject_transition_rank(spark, small_dir).count()
    assert ranked == messages(spark, small_dir).select("subject").distinct().count()
    assert seen.value == messages(spark, small_dir).count()
