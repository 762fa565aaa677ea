"""Score documents by the difference of two language models' cross-entropy.

One model is trained on target documents (wanted quality), the other on all
documents. Both are interpolated word-pair models over one vocabulary: the words
of the corpus, and one more that stands for all unknown words. The score of a
document is its mean loss per word under the target model minus that under the
background model: the lower, the more it reads like the target.

No document is scored by a model that has seen it: documents are dealt into two
folds, and each fold is scored by the models of the other.

The models are counts of all words and word pairs. They grow with the corpus
and never leave the cluster:

1. Documents are dealt into blocks of bounded size, each of one fold. A block
   adds up its own counts, so a frequent word is one number for each block. It
   sends them, sorted by hash, as one array for each shard of the hashes.
2. A shard adds up what all blocks sent and answers each with the counts of the
   other fold, in the order in which the block asked.
3. Each block scores its documents with the answers.

Words are runs of ASCII letters and digits (A-Z in lower case) and non-ASCII
characters; 64-bit hashes stand for words and pairs. Null texts and texts
without words have zero words and a null score. Repeated rows count and are
scored as often as they occur. If the other fold has no target document, scores
are null. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.joins import sendable
from rillet.llm.words import ALNUM, blocks, split_words
from rillet.session import ensure_checkpoint_dir

BLOCK_BYTES = 8_000_000
# Words that a prior counts for: after a given word, and in the whole target.
PRIOR = 20.0
WORD_PRIOR = 1000.0

# Counts are mostly zeros and ones, so compressed arrays take few of the shuffle's bytes.
ANSWERS = "block bigint, shard bigint, n binary, n_target binary"
SENT = f"{ANSWERS}, grams array<bigint>"


def _packed(counts: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One compressed array for each range between cuts."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(counts[i:j].astype("<i8").tobytes()) for i, j in pairwise(cuts)], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(unpack, column.to_pylist())), "<i8")


class _Block:
    """Words and pairs of a block of texts, by their place among its distinct ones.

    The first distinct one has hash 0 and stands for the run of no words, which
    occurs once for each word.
    """

    def __init__(self, texts: pa.Table):
        owner, first, single, pairs, n_words, n_texts = [], [], [], [], 0, 0
        for batch in texts.to_batches():
            for part in blocks(batch):
                words = split_words(part["text"], ALNUM, lower=True)
                hashes, at = words.ngrams(2)
                single.append(words.hash)
                pairs.append(hashes)
                first.append(at + n_words)
                owner.append(words.text_of() + n_texts)
                n_words, n_texts = n_words + len(words.hash), n_texts + len(part)
        none = np.zeros(0, np.int64)
        self.owner = np.concatenate([none, *owner])  # the text of each word
        self.first = np.concatenate([none, *first])  # the first word of each pair
        everything = np.concatenate([np.zeros(1, np.uint64), *single, *pairs])
        self.distinct, place = np.unique(everything, return_inverse=True)
        self.word, self.pair = place[1 : n_words + 1], place[n_words + 1 :]

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """How often each distinct word and pair occurs in the chosen texts."""
        of_word = chosen[self.owner]
        size = len(self.distinct)
        n = np.bincount(self.word[of_word], minlength=size) + np.bincount(self.pair[of_word[self.first]], minlength=size)
        n[0] = of_word.sum()
        return n


def _count(shards: int):
    """Counts of one block, in all its texts and in target texts, cut into shards."""

    def count(texts: pa.Table) -> pa.Table:
        block, target = _Block(texts), np.asarray(texts["target"])
        shard = ((block.distinct >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        used, begins = np.unique(shard, return_index=True)
        cuts = np.append(begins, len(shard))
        counts = [_packed(block.count(chosen), cuts) for chosen in (np.ones(len(texts), bool), target)]
        grams = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(block.distinct.view(np.int64)))
        ids = pa.array(np.full(len(used), texts["block"][0].as_py()))
        return pa.table([ids, used.astype(np.int64), *counts, grams], ["block", "shard", "n", "n_target", "grams"])

    return count


def _other_fold(sent: pa.Table) -> pa.Table:
    """Replace each block's counts by those of the other fold; even blocks are one fold, odd ones the other."""
    grams = sent["grams"].combine_chunks()
    sizes = np.asarray(grams.value_lengths())
    odd = np.repeat(np.asarray(sent["block"]) % 2, sizes)
    distinct, place = np.unique(np.asarray(grams.flatten()), return_inverse=True)
    answers = {}
    for c in ("n", "n_target"):
        sums = np.bincount(2 * place + odd, _unpacked(sent[c]), minlength=2 * len(distinct))
        answers[c] = _packed(sums[2 * place + 1 - odd], np.cumsum([0, *sizes]))
    return pa.table({"block": sent["block"], "shard": sent["shard"], **answers})


def _gap(block: _Block, n: np.ndarray, n_target: np.ndarray) -> np.ndarray:
    """Loss of each word after the one before it under the target model less that under the background, in nats.

    The background's chances are the target's prior, so a small target changes
    them only as far as its counts go and rare words don't count against a text.
    """
    at, word, pair = block.first, block.word, block.pair

    def after_word(alone: np.ndarray, prior: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # A pair's evidence weighs more the more often its first word was seen.
        chance = alone.copy()
        chance[at + 1] = (counts[pair] + PRIOR * prior[at + 1]) / (counts[word[at]] + PRIOR)
        return chance

    common = np.where(n[word] > 0, n[word], 0.5) / (n[0] + 0.5)
    usual = after_word(common, common, n)
    wanted = (n_target[word] + WORD_PRIOR * common) / (n_target[0] + WORD_PRIOR)
    return np.log(usual) - np.log(after_word(wanted, (usual + wanted) / 2, n_target))


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Score one block's documents by the counts of the other fold."""
    block, answers = _Block(texts), answers.sort_by("shard")
    n, n_target = (_unpacked(answers[c]) for c in ("n", "n_target"))
    n_words = np.bincount(block.owner, minlength=len(texts))
    means = np.full(len(texts), np.nan)
    if n_target[0]:
        sums = np.bincount(block.owner, _gap(block, n, n_target), minlength=len(texts))
        np.divide(sums, n_words, out=means, where=n_words > 0)
    return pa.table({"doc_id": texts["doc_id"], "n_words": n_words, "score": pa.array(means, from_pandas=True)})


def score_documents(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``score`` (nats per word; lower is closer to the target) of every row.

    ``target`` has the ids of the target documents in its column ``doc_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = target.select(F.col(doc_id).alias("doc_id"), F.lit(True).alias("target")).distinct().checkpoint()
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = 2 * (1 + size // (2 * BLOCK_BYTES))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(sendable(wanted), "doc_id", "left")
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(n_blocks))
    # Both passes over the texts read the same shuffle.
    dealt = rows.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), block.alias("block")).repartition("block")
    sent = dealt.groupBy("block").applyInArrow(_count(n_blocks), SENT)
    answers = sent.groupBy("shard").applyInArrow(_other_fold, ANSWERS)
    result = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words bigint, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, result)
