"""rillet: keyed event-stream analytics on Spark.

The library reads topic logs (key, value, topic, partition, offset,
timestamp), decodes rated messages and user-profile changelogs, and runs
the stream operators over them as Spark DataFrame jobs: latest-value
tables, point-in-time enrichment joins, running aggregates, stateful
filters, and tumbling, hopping and sliding windows. Every operator works
on batch DataFrames; the ``rillet.streaming`` package runs the same
logic as Structured Streaming queries.
"""

__all__ = ["session"]
