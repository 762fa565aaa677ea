"""Count how many rows Spark computes, to notice work that is done again."""

from pyspark.sql import DataFrame


def counted(df: DataFrame):
    """``df`` and an accumulator of its rows, which counts a row each time it is computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def mark(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    return df.mapInPandas(mark, df.schema), seen
