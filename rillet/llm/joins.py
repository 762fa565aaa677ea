"""Keep intermediate tables, and join whole texts with narrow ones without moving the texts where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import work_path

# Rows of a few numbers each: below 64 MB.
MOST_ROWS = 1_000_000


def sendable(narrow: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Mark a table for broadcast if it has at most ``most_rows`` rows; a larger one is shuffled with the texts.

    The table is counted, so it should be a checkpoint.
    """
    return F.broadcast(narrow) if narrow.count() <= most_rows else narrow


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet below ``spark.checkpoint.dir`` and read it back.

    Like a checkpoint it cuts the lineage, but it is compressed, and later
    steps read only the columns that they need.
    """
    path = work_path(table.sparkSession, name, unique=True)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
