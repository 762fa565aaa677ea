"""Count the tokens of whole texts by merging the symbols of all their words at once.

The vocabulary is a byte-pair encoding with word ends whose texts are cut at white
space: a ``.json`` file of the ``tokenizers`` library. White space is dropped before
any merge, so a text has as many tokens as the pieces between its spaces have
together. Each distinct piece of a block of texts is counted once:

1. Its words are laid end to end in one array of symbols.
2. In every step each word looks up its neighbouring pairs and merges the pair of
   the lowest rank wherever it occurs; all words take their step together.
3. A word without any known pair is done: its surviving symbols are its tokens.

This equals merging one pair at a time, because a merged symbol only takes part in
pairs of higher rank than the one that made it. The constructor checks that.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rillet.llm.textmap import map_texts
from rillet.llm.words import PRINTED, split_words

VOCABULARY = "word_bpe_49k.json"
NONE = np.iinfo(np.int64).max
# Longer words are merged one by one, looking only at what each merge changes.
LONG_WORD = 1024


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in printed else chr(next(hidden)) for b in range(256)]


class WordVocabulary:
    """Merge table of a vocabulary file and the text rules that come before merging."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, cut = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not end or cut["behavior"] != "Removed" or not cut["invert"]:
            raise ValueError(f"{path} isn't a byte-pair vocabulary with word ends that drops white space")
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.words = regex.compile(cut["pattern"]["Regex"]).findall
        added = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.control = regex.compile("|".join(added) or r"(?!)")

        ids = model["vocab"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + end] for c in letters])
        self.size = len(ids)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, made = (np.array([ids[t] for t in column]) for column in zip(*((a, b, a + b) for a, b in pairs)))
        born = np.full(self.size, -1)
        born[made] = np.arange(len(made))
        if len(np.unique(made)) < len(made) or (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError(f"{path} merges symbols before it makes them")
        order = np.argsort(left * self.size + right)
        self.keys, self.ranks, self.made, self.left, self.right = (left * self.size + right)[order], order, made, left, right

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or ``NONE``."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_words(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Symbols that survive in each word; ``symbols`` holds the words end to end, ``sizes`` their lengths."""
        counts, own = sizes.copy(), np.arange(len(sizes))
        while len(own):
            first = np.cumsum(sizes) - sizes
            ranks = np.full(len(symbols), NONE)
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
            ranks[first + sizes - 1] = NONE
            lowest = np.minimum.reduceat(ranks, first)
            at = np.flatnonzero((ranks != NONE) & (ranks == np.repeat(lowest, sizes)))
            at = _every_other(at, np.diff(at) == 1)
            symbols[at] = self.made[ranks[at]]
            stays = np.repeat(lowest != NONE, sizes)
            stays[at + 1] = False
            merged = np.bincount(np.searchsorted(first, at, side="right") - 1, minlength=len(sizes))
            sizes = sizes - merged
            counts[own] = sizes
            symbols, own, sizes = symbols[stays], own[lowest != NONE], sizes[lowest != NONE]
        return counts

    def merge_long_word(self, symbols: np.ndarray) -> int:
        """Symbols that survive in one word of any length."""
        n = len(symbols)
        symbols = np.append(symbols, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def note(at: np.ndarray) -> None:
            found = self.rank(symbols[at], symbols[after[at]])
            at, found = at[found != NONE], found[found != NONE]
            order = np.argsort(found, kind="stable")
            values, starts = np.unique(found[order], return_index=True)
            for value, places in zip(values.tolist(), np.split(at[order], starts[1:]), strict=False):
                if value not in waiting:
                    heapq.heappush(ranks, value)
                waiting.setdefault(value, []).append(places)

        note(np.arange(n - 1))
        left = n
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[(symbols[at] == self.left[rank]) & (symbols[after[at]] == self.right[rank])]
            at = _every_other(at, after[at[:-1]] == at[1:])
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            left -= len(at)
            note(np.concatenate([at, before[at][before[at] >= 0]]))
        return left

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece of text; a piece holds no white space of ASCII."""
        words, n_words, extra = [], np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            parts = [piece]
            if "<" in piece or not piece.isascii():
                parts = self.control.split(piece)
                extra[i] = len(parts) - 1
            found = [w for part in parts for w in self.words(part.lower() if part.isascii() else self.normalize(part))]
            n_words[i] = len(found)
            words += found
        if not words:
            return extra
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary
        offsets = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        data = np.frombuffer(distinct.buffers()[2], np.uint8)[: offsets[-1]]
        symbols, sizes = self.inner[data], np.diff(offsets)
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        short = sizes <= LONG_WORD
        counts = np.zeros(len(sizes), np.int64)
        counts[short] = self.merge_words(symbols[np.repeat(short, sizes)], sizes[short])
        for i in np.flatnonzero(~short):
            counts[i] = self.merge_long_word(symbols[offsets[i] : offsets[i + 1]])
        return extra + _sums(counts[np.asarray(coded.indices)], np.cumsum(n_words))


def _every_other(at: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The places to merge: of places that overlap in a chain, the first, third and so on."""
    starts = np.flatnonzero(np.append(True, ~joined)) if len(at) else np.zeros(0, np.int64)
    chain = np.repeat(starts, np.diff(np.append(starts, len(at))))
    return at[(np.arange(len(at)) - chain) % 2 == 0]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values that end before ``ends``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


@cache
def _vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def _counter(path: str) -> Callable[[pa.Array], list[pa.Array]]:
    vocabulary = _vocabulary(path)

    def counted(texts: pa.Array) -> list[pa.Array]:
        pieces = split_words(texts, PRINTED)
        coded = pieces.texts().dictionary_encode()
        counts = vocabulary.count_pieces(coded.dictionary.cast(pa.large_string()).to_pylist())
        return [pa.array(_sums(counts[np.asarray(coded.indices)], pieces.first[1:]))]

    return counted


def count_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Number of tokens of every whole text.

    ``vocabulary`` is the path of the file on every executor, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Counts equal those of
    the ``tokenizers`` library: no begin or end token is added, and a control string
    inside a text counts as its one token.

    Returns ``row`` (all columns of the document as they were, so nothing can clash)
    and ``n_tokens``. A null or empty text has none. Each row stands for itself, so
    ids may be null or repeated; an empty table gives an empty result.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = map_texts(docs, lambda: _counter(path), "n_tokens bigint", text)
    return counted.select("row", "found.n_tokens")
