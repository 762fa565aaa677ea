"""Shared pieces of the expected-result SQL (DuckDB dialect) that check the Spark plans.

Each plan module keeps, beside its Spark code, a constant ``NAME_SQL``
that states the query's result over the views ``message_log``,
``profile_log`` and ``profile_snapshot``. The SQL is written for clarity,
with whole-partition windows and DuckDB's own JSON functions, as an
independent statement of what the Spark plan must return.
"""

from rillet.sources.decode import TYPED_SQL

WITH_TYPED = f"WITH {TYPED_SQL}"


def ms(ts: str) -> str:
    """Epoch milliseconds of a timestamp, floored like Spark's ``unix_millis``."""
    return f"(epoch_us({ts}) // 1000)"


def ts_of_ms(ms_expr: str) -> str:
    """A UTC timestamp from epoch milliseconds."""
    return f"timezone('UTC', epoch_ms(CAST({ms_expr} AS BIGINT)))"


def floor_to(ms_expr: str, step: int) -> str:
    """``ms`` rounded down to a multiple of ``step`` (also for negative values)."""
    return f"({ms_expr} - ((({ms_expr}) % {step}) + {step}) % {step})"


def trunc_div(s: str, n: str) -> str:
    """Integer division truncated toward zero, for a positive divisor."""
    return f"(CASE WHEN ({s}) >= 0 THEN ({s}) // ({n}) ELSE -((-({s})) // ({n})) END)"


def trunc_mean(s: str, n: str) -> str:
    return f"CAST({trunc_div(s, n)} AS DOUBLE)"
