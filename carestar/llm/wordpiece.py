"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie.  Where a word leaves the trie, the failure link of the
node leads to the node of what remains after the longest pieces are taken off,
and the node knows how many pieces that takes.  So a word's count is a sum over
links, and no piece is ever built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from carestar.llm.tables import extended, packed, unpacked

# Words whose counts a task remembers before it starts anew.
REMEMBERED = 400_000
ROOT = 0


class LongestMatch:
    """Counts the pieces of words for a vocabulary of byte strings.

    A piece that begins with a blank can only begin a word.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.next: dict[int, int] = {}
        whole, parent, byte_of, depth = [False], [0], [0], [0]
        for piece in vocabulary:
            node = ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(whole)
                    whole.append(False)
                    parent.append(node)
                    byte_of.append(byte)
                    depth.append(depth[node] + 1)
                node = self.next[key]
            whole[node] = node != ROOT
        self.fail = [-1] * len(whole)
        self.popped = [0] * len(whole)
        for node in np.argsort(depth, kind="stable")[1:].tolist():
            if whole[node]:
                self.fail[node], self.popped[node] = ROOT, 1
                continue
            at, count = self.fail[parent[node]], self.popped[parent[node]]
            while at >= 0 and (at << 8 | byte_of[node]) not in self.next:
                at, count = self.fail[at], count + self.popped[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.next[at << 8 | byte_of[node]], count

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell is one unknown piece."""
        node, count = ROOT, 0
        following, fail, popped = self.next, self.fail, self.popped
        for byte in b" " + word:
            while (to := following.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    return 1
                count += popped[node]
                node = fail[node]
            node = to
        while node != ROOT:
            if fail[node] < 0:
                return 1
            count += popped[node]
            node = fail[node]
        return count


@cache
def _matcher(rank_file: bytes) -> tuple[LongestMatch, dict[bytes, int]]:
    return LongestMatch([base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line]), {}


def _count(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    matcher, known = _matcher(rank_file)
    for batch in batches:
        n_words, n_tokens = [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").encode().split()
            if len(known) > REMEMBERED:
                known.clear()
            total = 0
            for word in words:
                if (n := known.get(word)) is None:
                    n = matcher.count(word)
                    if len(word) <= 32:
                        known[word] = n
                total += n
            n_words.append(len(words))
            n_tokens.append(total)
        yield pa.record_batch([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                              names=["row", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the number of words and of greedy word pieces of each whole text.

    ``rank_file`` lists the vocabulary, one base64 piece per line.  Words stand
    between ASCII white space.  A null text has no words.  Existing columns
    ``n_words`` and ``n_tokens`` are replaced.
    """
    rows = packed(docs).withColumn("text", F.col("row")[text].cast("string"))
    out = rows.mapInArrow(partial(_count, rank_file=rank_file),
                          extended(docs, [StructField("n_words", LongType()), StructField("n_tokens", LongType())]))
    return unpacked(out, docs, ["n_words", "n_tokens"])
