"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Lines are compared by their words: runs of anything but white space, in lower
case. A line repeats an earlier one (smaller doc_id, then smaller line number)
if the words are equal or, from ``least_words`` words on, if one word inserted,
removed or replaced makes them equal. The earlier line counts even if it is
itself removed, so the result doesn't depend on any order of work.

Near repeats are found by a deletion-neighbourhood join: each line emits a key
for every text that is left when one word is deleted, and lines with an equal key
meet. Keys of replaced words carry the word's position, and those of removed
words meet only the shorter line itself, so all lines of a key are within one
edit of each other and its earliest line speaks for all: no pairs are made. The
edit distance to that line is verified on the words.

Only lines that can have a near repeat emit keys: one edit leaves the first or
the second half of a line as it was, so a line whose halves both stand alone has
none, and one that shares only one half is edited outside it. This is exact and
leaves few lines, for which texts are read again, and about half of their keys.

Lines without a word (blank ones) are never removed. Null and empty texts stay as
they are. All work is on DataFrame functions; hashes of 128 bits stand for
lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.joins import sendable, stored
from rillet.session import ensure_checkpoint_dir

LEAST_WORDS = 8
# Hashes that are gathered before they join those of a line.
RUN = 128


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"\s+"), "")


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words")).select(
        "doc_id", "line", _words(F.col("words")).alias("words")
    )


def _names(words: Column) -> list[Column]:
    """Two hashes, ``a`` and ``b``, that stand for a line."""
    return [F.xxhash64(words).alias("a"), F.xxhash64(F.lit(1), words).alias("b")]


def _half(n: Column) -> Column:
    """Words in half a line, in steps of two, so that most lines have as many as those one word shorter."""
    return F.greatest(2 * F.floor(n / 4), F.lit(1)).cast("int")


def _halves(words: Column, n: Column) -> Column:
    """Hashes of the parts of a line that one edit elsewhere leaves alone: even for its start, odd for its end."""
    sizes = [_half(n), _half(n - 1)]
    first = [F.shiftleft(F.xxhash64(F.slice(words, 1, size)), 1) for size in sizes]
    second = [F.shiftleft(F.xxhash64(F.slice(words, n - size + 1, size)), 1) + 1 for size in sizes]
    return F.array_distinct(F.array(*first, *second))


def _running_hashes(word: Callable[[Column], Column], n: Column) -> Column:
    """Hashes of the first 0, 1, 2, ... of ``n`` words.

    An array is copied whenever it grows, so hashes are gathered in short runs, and these in one array.
    """

    def run(done: Column, start: Column) -> Column:
        places = F.sequence(start, F.least(start + RUN, n) - 1)
        before = F.element_at(F.element_at(done, -1), -1)
        hashes = F.aggregate(
            places,
            F.array(before),
            lambda run, i: F.concat(run, F.array(F.xxhash64(F.element_at(run, -1), word(i)))),
            lambda run: F.slice(run, 2, RUN),
        )
        return F.concat(done, F.array(hashes))

    return F.flatten(F.aggregate(F.sequence(F.lit(0), n - 1, F.lit(RUN)), F.array(F.array(F.lit(7).cast("long"))), run))


def _edit_keys(ahead: Column, behind: Column, n: Column, starts: Column, ends: Column) -> Column:
    """Keys of a line: with each word replaced, with each removed, and the line itself.

    A line that only ``starts`` like another has no edit in its first half, and
    one that only ``ends`` like another has none in its second half.
    """
    first = F.when(ends, 0).otherwise(_half(n - 1))
    last = F.when(starts, n).otherwise(n - 1 - _half(n - 1))
    places = F.sequence(first, F.least(last, n - 1))

    def rest(i: Column, kind: Column) -> Column:
        return F.xxhash64(kind, F.get(ahead, i), F.get(behind, n - 1 - i))

    def key(kind: int, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("key"))

    # A longer line that loses the word after its i-th leaves this line, cut at i.
    cuts = F.transform(F.sequence(first, last), lambda i: key(2, F.xxhash64(F.lit(-1), F.get(ahead, i), F.get(behind, n - i))))
    return F.concat(
        F.transform(places, lambda i: key(0, rest(i, i))),
        F.transform(places, lambda i: key(1, rest(i, F.lit(-1)))),
        cuts,
    )


def _within_one_edit(a: Column, b: Column) -> Column:
    """True if the words that two lines share from the start and from the end leave at most one word."""

    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: F.equal_null(p, q)), F.lit(False))
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(
    docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Lines to remove: doc_id and line (counted from 0). ``least_words`` is 2 or more."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    n = F.size("words")
    lines = _lines(docs).filter(n > 0).select(
        "doc_id",
        "line",
        *_names(F.col("words")),
        F.when(n >= least_words, _halves(F.col("words"), n)).alias("halves"),
    )
    lines = stored(lines, "lines")
    here = F.struct("doc_id", "line")
    texts = lines.groupBy("a", "b").agg(
        F.min(here).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("halves").alias("halves")
    )
    texts = stored(texts, "distinct-lines")

    # Lines with a half that another line has, too.
    halves = texts.filter("halves is not null").select("first.*", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    at_end = F.col("half") % 2 != 0
    chosen = halves.join(common, "half").groupBy("doc_id", "line")
    chosen = chosen.agg(F.bool_or(~at_end).alias("starts"), F.bool_or(at_end).alias("ends")).checkpoint()
    near = _lines(docs.join(sendable(chosen.select("doc_id").distinct()), "doc_id", "left_semi"))
    near = near.join(sendable(chosen), ["doc_id", "line"]).select("*", *_names(F.col("words"))).checkpoint()

    keyed = near.withColumn("ahead", _running_hashes(lambda i: F.get("words", i), n))
    keyed = keyed.withColumn("behind", _running_hashes(lambda i: F.get("words", n - 1 - i), n))
    keys = _edit_keys(F.col("ahead"), F.col("behind"), n, F.col("starts"), F.col("ends"))
    keyed = keyed.select("doc_id", "line", F.inline(keys))
    earliest = keyed.groupBy("key").agg(
        *(F.min(F.when(F.col("kind") == kind, here)).alias(f"k{kind}") for kind in range(3)),
        F.count(F.lit(1)).alias("n"),
    )
    # Replacements meet each other; a line with a word removed meets the shorter line, and that one the longer.
    partner = F.when(F.col("kind") == 0, F.col("k0")).when(F.col("kind") == 1, F.col("k2")).otherwise(F.col("k1"))
    pairs = keyed.join(earliest.filter("n > 1").drop("n"), "key").select("doc_id", "line", partner.alias("earlier"))
    pairs = pairs.filter(F.col("earlier") < here).distinct()
    pairs = pairs.select("doc_id", "line", F.col("earlier.doc_id").alias("other_doc"), F.col("earlier.line").alias("other_line"))
    others = near.select(F.col("doc_id").alias("other_doc"), F.col("line").alias("other_line"), F.col("words").alias("others"))
    pairs = pairs.join(near.select("doc_id", "line", "a", "b", "words"), ["doc_id", "line"])
    pairs = pairs.join(others, ["other_doc", "other_line"]).filter(_within_one_edit(F.col("words"), F.col("others")))
    earlier = F.struct(F.col("other_doc").alias("doc_id"), F.col("other_line").alias("line"))
    edited = pairs.groupBy("a", "b").agg(F.min(earlier).alias("near"))

    sources = texts.select("a", "b", "first", "copies").join(edited, ["a", "b"], "left")
    sources = sources.filter("copies > 1 or near is not null")
    sources = sources.select("a", "b", F.least("first", F.coalesce("near", "first")).alias("source"))
    return lines.drop("halves").join(sources, ["a", "b"]).filter(here > F.col("source")).select("doc_id", "line")


def remove_repeated_lines(
    docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``row`` (all columns of ``docs``), ``kept_text``, ``n_lines`` and ``n_removed``."""
    lines = repeated_lines(docs, least_words, doc_id, text).checkpoint()
    removed = lines.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("line").alias("_removed"))
    removed = F.broadcast(removed) if sendable(lines) is not lines else removed
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.join(removed, F.col(f"row.`{doc_id}`") == F.col("_doc"), "left")
    whole = F.col(f"row.`{text}`")
    split = rows.withColumn("lines", F.when(F.col("_removed").isNotNull(), F.split(whole, "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("_removed"))
    joined = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return split.select(
        "row",
        F.when(F.col("lines").isNull(), whole).otherwise(joined).alias("kept_text"),
        F.coalesce(F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Documents with their repeated lines removed, without those that lose every word."""
    found = remove_repeated_lines(docs, doc_id=doc_id, text=text, **options)
    found = found.filter((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S"))
    columns = [F.col("kept_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*columns)
