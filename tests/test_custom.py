"""User-function operators reproduce the dedicated queries they re-express."""
from rillet.plans import custom


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_fold_authors_newest_first(spark, odd_dir):
    from pyspark.sql import functions as F

    from rillet.operators.windows import assign_ts_windows
    from rillet.plans.common import messages

    f = custom.custom_fold(spark, odd_dir).select("subject", "window_start", "authors")
    m = assign_ts_windows(messages(spark, odd_dir), "ts", "10 seconds")
    want = m.groupBy("subject", "window_start").agg(
        F.sort_array(F.collect_list(F.struct("ts", "partition", "offset", "user_id")), asc=False).alias("l")
    ).select("subject", "window_start", F.transform("l", lambda x: x["user_id"]).alias("authors"))
    assert sorted((r[0], r[1], tuple(r[2])) for r in f.collect()) == sorted(
        (r[0], r[1], tuple(r[2])) for r in want.collect()
    )


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def number_rows(key, state, rows):
    """Each row with its place among the key's rows and the rows' numbers so far, which must stay whole."""
    out = []
    for at, value in zip(rows["at"].tolist(), rows["value"].tolist(), strict=True):
        state = (state[0] + 1, state[1] + (0 if value != value or value is None else value))
        out.append((key[0], at, *state))
    return state, out
