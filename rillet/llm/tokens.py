"""Token ids of texts by a byte-level BPE vocabulary.

The vocabulary is a file of ranks (one base64 token and its id per line); its
folder is an argument and defaults to the environment variable TOKENIZER_DIR.
Ids equal those of the ``tokenizers`` library for the JSON file of the same
vocabulary; tiktoken finds them several times faster. As there, the string of the
end-of-text token in a text is that token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken

# How the vocabulary's texts are cut before pairs are merged.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


# White space that the split pattern would take in one run, but with too deep a search.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@cache
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encoder(path: str) -> Callable[[str], list[int]]:
    """A function that gives the ids of a whole text of any length."""
    usual = _encoding(path, SPLIT_PATTERN).encode_ordinary

    def encode(text: str) -> list[int]:
        if END_OF_TEXT in text:
            first, *others = text.split(END_OF_TEXT)
            return encode(first) + [i for part in others for i in (END_OF_TEXT_ID, *encode(part))]
        if len(text) < 50_000 or not _LONG_SPACE.search(text):
            return usual(text)
        # Such a run is one piece by itself, but for its last character if a word follows.
        whole, ids, at = _encoding(path, "(?s:.+)").encode_ordinary, [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += usual(text[at : run.start()]) + whole(text[run.start() : end])
            at = end
        return ids + usual(text[at:])

    return encode
