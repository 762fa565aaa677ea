"""Run a function over whole texts in Arrow batches and keep every input column."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import blocks

# A function of the texts (and one more column, if asked for) that returns one Arrow array per result column.
TextFunction = Callable[..., list[pa.Array]]


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Spark keeps Python workers for later tasks. An idle one would otherwise hold
    hundreds of megabytes while the executor's JVM needs them for the next stage.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_texts(
    docs: DataFrame, make: Callable[[], TextFunction], result: str, text: str = "text", also: str | None = None
) -> DataFrame:
    """Apply a function to the column ``text`` of ``docs``.

    ``make`` is called once per task and returns the function, so that it can
    load what it needs there; it gets the texts and, if named, the column ``also``. The output has two struct columns: ``row`` with
    all columns of ``docs`` as they were and ``found`` with the columns that
    the schema string ``result`` names. Nothing can clash between the two.
    """
    found = T.StructType.fromDDL(result)
    schema = T.StructType([T.StructField("row", docs.schema, False), T.StructField("found", found, False)])
    names = found.fieldNames()
    given = [docs.columns.index(c) for c in (text, also) if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            columns = [batch["row"].field(i) for i in given]
            rows = pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "text", "also"][: 1 + len(given)])
            for part in blocks(rows):
                results = pa.StructArray.from_arrays(apply(*part.columns[1:]), names)
                yield pa.RecordBatch.from_arrays([part["row"], results], ["row", "found"])
            batch = columns = rows = part = results = None
            release_memory()

    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).mapInArrow(run, schema)
