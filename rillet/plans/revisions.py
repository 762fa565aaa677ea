"""Daily figures as they were known after each day of arrivals.

Messages arrive late, so a day's figures change after the day is over. The revisions table
keeps one row per subject, day and day of arrival, and grows by the rows of new
arrivals only: earlier rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import formats
from rillet.operators import scan
from rillet.plans.common import messages
from rillet.plans.sqlparts import WITH_TYPED, ms
from rillet.session import ensure_checkpoint_dir, work_path
from rillet.streaming import ledger

REVISIONS = "subject string, day date, known_on date, new_messages bigint, messages bigint, exact_mean double"
TOTALS = "subject string, day date, messages bigint, rate_sum bigint"
EPOCH = dt.date(1970, 1, 1)


def add_arrivals(spark: SparkSession, arrived: DataFrame, root: str) -> None:
    """Add to the table at ``root`` what arrived on days after the last one it knows.

    ``arrived`` holds decoded messages of whole days; those of known days are left out, so adding a
    day again changes nothing. Totals so far are kept per day, and only the days that get
    new messages are rewritten there.
    """
    known = ledger.commits(spark, root)
    dated = arrived.select(
        "subject", "rate", formats.utc_day(F.col("time")).alias("day"), formats.utc_day(F.unix_millis("ts")).alias("known_on")
    )
    if known:
        dated = dated.filter(F.col("known_on") > F.lit(EPOCH + dt.timedelta(known[-1])))
    # Stored, as several steps read these few rows and the messages take long to decode.
    ensure_checkpoint_dir(spark)
    new = dated.groupBy("subject", "day", "known_on").agg(
        F.count("rate").alias("new_messages"), F.sum(F.col("rate").cast("long")).alias("new_sum")
    ).checkpoint()
    last = new.agg(F.max("known_on")).first()[0]
    if last is None:
        return
    batch = ledger.Batch(spark, root, (last - EPOCH).days)
    so_far = Window.partitionBy("subject", "day").orderBy("known_on")
    running = new.withColumns({"messages": F.sum("new_messages").over(so_far), "rate_sum": F.sum("new_sum").over(so_far)})
    running = scan.add_carried(running, batch.read("totals", TOTALS), ["subject", "day"], ["messages", "rate_sum"])
    mean = formats.exact_mean(F.col("rate_sum"), F.col("messages")).alias("exact_mean")
    batch.write("revisions", running.select("subject", "day", "known_on", "new_messages", "messages", mean))
    own = new.groupBy("subject", "day").agg(F.sum("new_messages").alias("messages"), F.sum("new_sum").alias("rate_sum"))
    batch.merge(
        "totals", TOTALS, F.col("day"), own,
        lambda rows: rows.groupBy("subject", "day").agg(F.sum("messages").alias("messages"), F.sum("rate_sum").alias("rate_sum")),
    )
    batch.commit()


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    return ledger.read_rows(spark, root, "revisions", REVISIONS)


def daily_stats_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subject's daily messages and mean rate as known after every day of arrivals."""
    root = work_path(spark, "daily-revisions", unique=True)
    add_arrivals(spark, messages(spark, tables_dir, columns=["subject", "rate", "time", "ts"]), root)
    return read_revisions(spark, root)


DAILY_STATS_REVISIONS_SQL = f"""{WITH_TYPED},
d AS (SELECT subject, CAST(epoch_ms(time) AS DATE) AS day, CAST(epoch_ms({ms("ts")}) AS DATE) AS known_on,
  count(*) AS new_messages, sum(rate) AS rates FROM messages GROUP BY 1, 2, 3)
SELECT subject, day, known_on, new_messages, CAST(sum(new_messages) OVER w AS BIGINT) AS messages,
  CAST(sum(rates) OVER w AS DOUBLE) / sum(new_messages) OVER w AS exact_mean
FROM d WINDOW w AS (PARTITION BY subject, day ORDER BY known_on)"""
