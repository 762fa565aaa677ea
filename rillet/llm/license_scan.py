"""Find licence statements in documents with a positional index of rare words.

Each licence template is a sequence of words, a short notice or a whole licence,
with a mandatory key phrase in it. The index is data: postings that list
templates under their anchor, the word of the key phrase with the highest
inverse document frequency in the scanned corpus. A document looks up
its anchor words only; each posting says where the template would have to begin,
and there the key phrase must stand word by word, and enough of the other
words at their relative positions. Since the anchor is part of the mandatory
phrase, no place is missed. More licences make the index longer, not the query;
``templates_from`` reads them from a table.

Words are runs of ASCII letters and digits (A-Z in lower case) and non-ASCII
characters. Null and empty texts have no words and no licence. Repeated rows are
scanned each for itself, and an empty table gives an empty result. All work is on
DataFrame functions, without a shuffle of texts.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCORE_AT_LEAST = 0.8
# Words of a licence text that are its key phrase unless another one is given.
KEY_WORDS = 8
# The index is part of the query's plan, which every task gets.
MOST_CHARACTERS = 16_000_000


@dataclass(frozen=True)
class Template:
    """Words of a licence statement; ``key`` is the mandatory phrase within ``text`` (default: all of it).

    ``least`` is the share of words that must stand at their places.
    """

    label: str
    text: str
    key: str = ""
    least: float = SCORE_AT_LEAST

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> list[str]:
        return (self.key or self.text).split()

    @property
    def key_at(self) -> int:
        n = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.key_words)


# Short statements that name a licence; every place of them is counted.
STATEMENTS = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)


def _gpl(version: str) -> tuple[Template, ...]:
    """Title or short mention, and the header of source files for this version or later, and for this version only."""
    label, name = f"gpl-{version}", "gnu general public license"
    published = f"{name} as published by the free software foundation"
    return (
        # The title has no words before the name, so the key phrase is enough.
        Template(label, f"under the {name} version {version}", f"{name} version {version}", least=0.75),
        Template(label, f"under the terms of the {published} either version {version}", f"{published} either version {version}"),
        Template(label, f"under the terms of the {published} version {version}", f"{published} version {version}"),
    )


# Opening words of well-known licence texts and notices.
NOTICES = (
    *(t for version in "32" for t in _gpl(version)),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        "permission to use copy modify",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
)


def templates_from(licenses: DataFrame) -> tuple[Template, ...]:
    """Templates of a table of licences: ``label``, ``text`` and, if it has them, ``key`` and ``least``.

    Texts are split into words like documents. Without a ``key``, the first ``KEY_WORDS`` words are mandatory, so
    leave out lines that differ from file to file, such as the copyright line. Rows without a label or a word are skipped.
    """
    size = licenses.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_CHARACTERS:
        raise ValueError(f"licence texts have {size} characters; at most {MOST_CHARACTERS} fit the index")

    def words(text: str | None) -> list[str]:
        return [w for w in re.split(BREAKS, (text or "").lower()) if w]

    templates = []
    for row in (r.asDict() for r in licenses.distinct().collect()):
        text = words(row["text"])
        if text and row["label"] is not None:
            key = words(row.get("key")) or text[:KEY_WORDS]
            least = row.get("least")
            templates.append(Template(row["label"], " ".join(text), " ".join(key), SCORE_AT_LEAST if least is None else least))
    return tuple(sorted(templates, key=lambda t: (t.label, t.text, t.key)))


def _document_frequency(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """Number of documents that have each of the words."""
    own = docs.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, words)))).alias("word"))
    return {r.word: r["count"] for r in own.groupBy("word").count().collect()}


def _constant(value: object, schema: str) -> Column:
    """A value of any size as one constant of the plan."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _postings(templates: tuple[Template, ...], frequency: dict[str, int]) -> dict[str, list[dict[str, int]]]:
    """Anchor word -> its templates, each with the anchor's position in it."""
    index: dict[str, list[dict[str, int]]] = {}
    for k, template in enumerate(templates):
        anchor = min(template.key_words, key=lambda w: (frequency.get(w, 0), w))
        at = template.key_at + template.key_words.index(anchor)
        index.setdefault(anchor, []).append({"template": k, "at": at})
    return index


def _n_same(words: Column, start: Column, expected: Column) -> Column:
    """How many of the expected words stand at their places from ``start`` on."""
    return F.size(F.filter(expected, lambda word, i: F.get(words, start + i) == word))


def find_licenses(
    docs: DataFrame,
    statements: tuple[Template, ...] = STATEMENTS,
    notices: tuple[Template, ...] = NOTICES,
    text: str = "text",
) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``n_words`` and ``places``.

    A place has the template's ``label``, ``start`` (word position), ``score``
    (share of its words that stand there) and ``stated`` (true for statements).
    """
    templates = (*statements, *notices)
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), BREAKS), "")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), words.alias("words"))
    frequency = _document_frequency(rows, sorted({w for t in templates for w in t.key_words}))
    index = _postings(templates, frequency)
    postings = _constant(index, "map<string, array<struct<template: int, at: int>>>")
    known = _constant(
        [
            {"label": t.label, "words": t.words, "key": t.key_words, "key_at": t.key_at, "least": t.least, "stated": k < len(statements)}
            for k, t in enumerate(templates)
        ],
        "array<struct<label: string, words: array<string>, key: array<string>, key_at: int, least: double, stated: boolean>>",
    )

    anchors = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*index), i)), lambda i: i.isNotNull())
    rows = rows.select("row", "words", anchors.alias("anchors"))

    def place(i: Column, posting: Column) -> Column:
        template, start = F.get(known, posting["template"]), i - posting["at"]
        key = template["key"]
        there = _n_same(F.col("words"), start + template["key_at"], key) == F.size(key)
        share = _n_same(F.col("words"), start, template["words"]) / F.size(template["words"])
        return F.struct(
            template["label"].alias("label"),
            start.alias("start"),
            F.when(there, F.when(share >= template["least"], share)).alias("score"),
            template["stated"].alias("stated"),
        )

    def places(i: Column) -> Column:
        found = F.transform(postings[F.get("words", i)], lambda posting: place(i, posting))
        return F.filter(found, lambda p: p["score"].isNotNull())

    return rows.select("row", F.size("words").cast("long").alias("n_words"), F.flatten(F.transform("anchors", places)).alias("places"))
