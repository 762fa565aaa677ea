r"""Format conversations as training text in windows of a token budget.

Each turn becomes ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. A control string
inside a text can't end a turn: ``<|`` gets a backslash between its characters,
and one more if there are some already, so that it can be undone exactly
(:func:`unescape`).

A conversation over the budget is cut between turns into several windows.
Prefix sums of turn tokens choose the turns of each. Every window repeats the
system turn that opens the conversation and then, up to ``history`` tokens, the
last turns before its own. Assistant texts are the training target; repeated ones
are masked, so that each is learnt once. A turn that is larger than the budget
gets a window of its own and stays whole.

Very long conversations are first dealt into segments by the prefix sums, each of
``SEGMENT`` budgets, so that no task handles an unbounded conversation. The
segments get the turns that they repeat along with their own.

Rows are ordered by turn, then role and text; repeated rows are turns of their
own. Null roles and texts are empty, a null turn comes first, and rows with a
null conversation id form one conversation. An empty table gives no windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.textmap import map_texts
from rillet.llm.tokens import encoder, vocabulary_path
from rillet.operators.scan import count, prefix_scan, total

BUDGET = 2048
HISTORY = 256
SEGMENT = 64
_TURNS_PER_BUCKET = 1000

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM, TARGET = "system", "assistant"
_ESCAPED = re.compile(r"<\\(\\*)\|")

WINDOWS = (
    "conv_id {id}, part bigint, window bigint, formatted string, n_tokens bigint, fresh_from bigint, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


def _escape(text):
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def format_turn(role, text):
    """The formatted turn of a role and a text column; a role is kept on one line."""
    name = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(START), _escape(name), F.lit("\n"), _escape(text), F.lit(END))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns, as they were before."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, text = turn.removesuffix(END).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def _count_tokens(path: str):
    encode = encoder(path)

    def counted(turns: pa.Array) -> list[pa.Array]:
        return [pa.array([len(encode(t or "")) for t in turns.to_pylist()], pa.int64())]

    return counted


def _window(kept: list, own: list) -> tuple[str, int, int, list[dict]]:
    """Formatted text, tokens, where its own turns begin, and the spans to learn."""
    parts, spans, at, fresh = [], [], 0, 0
    for turn in [*kept, *own]:
        if len(parts) == len(kept):
            fresh = at
        if turn.role == TARGET and len(parts) >= len(kept):
            start = at + turn.formatted.index("\n") + 1
            spans.append({"start": start, "end": at + len(turn.formatted) - len(END)})
        parts.append(turn.formatted)
        at += len(turn.formatted)
    return "".join(parts), sum(t.tokens for t in [*kept, *own]), fresh, spans


def _fill(budget: int, history: int):
    """Cut each segment's turns, which come in order, into windows."""

    def windows(turns: Iterator) -> Iterator[tuple]:
        system, before, own, used = [], [], [], 0
        for turn in turns:
            if turn.kind == 0:
                system = [turn]
                continue
            if turn.kind == 1:
                before.append(turn)
                continue
            if own and used + turn.tokens > budget:
                yield _window([*system, *before], own)
                if own[0].opens and own[0].role == SYSTEM:
                    system, own = own[:1], own[1:]
                before, own = [*before, *own], []
            if not own:
                spare = budget - sum(t.tokens for t in system) - turn.tokens
                before = _tail(before, min(history, spare))
                used = sum(t.tokens for t in [*system, *before])
            own.append(turn)
            used += turn.tokens
        if own:
            yield _window([*system, *before], own)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        made, size = [], 0
        for (_, part), turns in groupby(rows, key=lambda r: (r.conversation, r.segment)):
            first = next(turns)
            for k, window in enumerate(windows(_chain(first, turns))):
                made.append((first.conv_id, part, k, *window))
                size += len(window[0])
                if size > 4_000_000:
                    yield pd.DataFrame(made, columns=_NAMES)
                    made, size = [], 0
        yield pd.DataFrame(made, columns=_NAMES)

    return run


_NAMES = ["conv_id", "part", "window", "formatted", "n_tokens", "fresh_from", "loss_spans"]


def _chain(first, rest: Iterator) -> Iterator:
    yield first
    yield from rest


def _tail(turns: list, most: int) -> list:
    """The last turns that have at most so many tokens together."""
    used, at = 0, len(turns)
    while at and used + turns[at - 1].tokens <= most:
        at -= 1
        used += turns[at].tokens
    return turns[at:]


def format_conversations(
    turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, vocabulary: str | None = None
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows of about ``budget`` tokens.

    Returns conv_id, part and window (their order), formatted, n_tokens,
    fresh_from (characters repeated from earlier windows) and loss_spans
    (character ranges of the texts to learn).
    """
    path = vocabulary or vocabulary_path()
    rows = turns.select(
        F.to_json(F.struct("conv_id")).alias("conversation"),
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumn("formatted", format_turn(F.col("role"), F.col("text")))
    rows = map_texts(rows, lambda: _count_tokens(path), "tokens bigint", "formatted").select("row.*", "found.tokens")
    order = [F.col("turn"), F.col("role"), F.col("text")]
    bucket = F.floor(F.col("turn") / _TURNS_PER_BUCKET)
    measures = {"place": count(), "upto": total(F.col("tokens"))}
    rows = prefix_scan(rows, ["conversation"], order, bucket, measures).drop("text")

    width = SEGMENT * budget
    segment = F.floor((F.col("upto") - F.col("tokens")) / width)
    rows = rows.withColumn("segment", segment).withColumn("opens", F.col("place") == 1)
    own = rows.withColumn("kind", F.lit(2))
    # The turns just before the next segment begins are its history.
    ahead = F.greatest(F.floor(F.col("upto") / width), F.col("segment") + 1)
    repeated = rows.filter(F.col("upto") + history >= (F.col("segment") + 1) * width)
    repeated = repeated.withColumn("segment", ahead).withColumn("kind", F.lit(1))
    later = rows.filter("segment > 0").select("conversation", F.col("segment").alias("later")).distinct()
    system = rows.filter(F.col("opens") & (F.col("role") == SYSTEM)).join(later, "conversation")
    system = system.withColumn("segment", F.col("later")).drop("later").withColumn("kind", F.lit(0))
    dealt = own.unionByName(repeated).unionByName(system).repartition("conversation", "segment")
    dealt = dealt.sortWithinPartitions("conversation", "segment", "kind", "place")
    return dealt.mapInPandas(_fill(budget, history), WINDOWS.format(id=turns.schema["conv_id"].dataType.simpleString()))
