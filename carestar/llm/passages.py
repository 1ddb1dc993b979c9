"""Passages of words that documents repeat from earlier ones, found with suffix automata.

A window is a fixed number of consecutive words.  A document's words go where a
window covers them that also stands in a document with a smaller id.

1. Each window is named after the smallest hash among the shorter runs of words in
   it.  Equal windows get equal names, and neighbouring windows mostly share one, so
   a text falls into a few stretches of windows, each with one name.
2. The stretches of one name are a shard of the reference.  Names that only one
   document has are dropped, and stretches with equal words are kept once, for the
   smallest id.
3. Where a shard still holds several stretches, they pass in the order of their ids
   through a suffix automaton of the stretches before them.  The matching statistics,
   the length of the longest match that ends at each word, show which windows an
   earlier document holds.  Words are compared themselves, not by hash.

An automaton of the whole reference would grow with the corpus, so it is not sent to
all tasks: a stretch goes to the one shard that can match it.  A shard with very many
different stretches is divided by longer runs of words, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from carestar.llm.tables import extended, packed, stored, unpacked

# Different stretches in a shard from which it is divided.
CROWDED = 5_000
# A sum over a text has one odd factor for each position, so that equal runs hash alike wherever they stand.
FACTORS = 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())]))
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
LAST = (1 << 63) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sums:
    """Hashes of any run of a sequence of numbers, from running sums."""

    def __init__(self, values: np.ndarray, factor: int = FACTORS[0]):
        n = len(values) + 1
        self._back = np.full(n, pow(factor, -1, 1 << 64), np.uint64)
        self._back[0] = 1
        self._back = np.multiply.accumulate(self._back)
        ahead = np.full(n, factor, np.uint64)
        ahead[0] = 1
        self._sums = np.append(np.uint64(0), np.cumsum(values * np.multiply.accumulate(ahead)[:-1]))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[stop] - self._sums[start]) * self._back[start])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a text whose words are parted by single spaces."""
    data = np.frombuffer(text, np.uint8)
    stop = np.append(np.flatnonzero(data == 32), len(data))
    return Sums(data.astype(np.uint64) + np.uint64(1)).of(np.append(0, stop[:-1] + 1), stop)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def stretches(text: bytes, window: int, core: int) -> tuple[np.ndarray, ...]:
    """The name, first window, number of windows and two hashes of the words of each stretch."""
    words = word_hashes(text)
    at = np.arange(len(words) - core + 1)
    sums = Sums(words)
    names = smallest(sums.of(at, at + core), window - core + 1)
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    number = np.diff(np.append(first, len(names)))
    stop = first + number + window - 1
    return names[first], first, number, sums.of(first, stop), Sums(words, FACTORS[1]).of(first, stop)


class SuffixAutomaton:
    """Knows every run of words in the passages added so far."""

    def __init__(self) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self._next.append(following)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the shorter runs of ``target``, those that end ``state`` and ``word``."""
        if self._length[target] == self._length[state] + 1:
            return target
        shorter = self._state(self._length[state] + 1, dict(self._next[target]), self._link[target])
        self._link[target] = shorter
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = shorter
            state = self._link[state]
        return shorter

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if (known := self._next[last].get(word)) is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state(self._length[last] + 1, {}, 0), last
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._split(state, word, self._next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, how many words up to it stand together in a passage."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state, length = self._next[state][word], length + 1
            yield length


def spans(covered: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges in ascending order, joined where they overlap or touch."""
    out: list[dict[str, int]] = []
    for start, stop in covered:
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(stop, out[-1]["stop"])
        else:
            out.append({"start": start, "stop": stop})
    return out


def _stretches(batches: Iterator[pa.RecordBatch], window: int, core: int) -> Iterator[pa.RecordBatch]:
    names = ["name", "piece", "first", "windows"]
    for batch in batches:
        found, of = [], []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or b"").split()
            if len(words) >= window:
                found.append(stretches(b" ".join(words), window, core))
                of.append(np.full(len(found[-1][0]), i))
        if found:
            name, first, number, one, two = map(np.concatenate, zip(*found))
            piece = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(name), [None, pa.py_buffer(np.stack([one, two], 1))])
            row = pa.array(np.concatenate(of))
            yield pa.record_batch([batch.column("row").take(row), batch.column("rank").take(row), pa.array(name.view(np.int64)),
                                   piece.cast(pa.binary()), pa.array(first.astype(np.int32)), pa.array(number.astype(np.int32))],
                                  names=["row", "rank", *names])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the stretches that each text is asked for."""
    for batch in batches:
        for i in range(batch.num_rows):
            words = batch.column("text")[i].as_py().split()
            wanted = pa.RecordBatch.from_struct_array(batch.column("wanted")[i].values)
            texts = [b" ".join(words[a:a + n + window - 1]) for a, n in zip(*(wanted.column(c).to_pylist() for c in ("first", "windows")))]
            yield pa.record_batch([wanted.column("name"), wanted.column("piece"), wanted.column("rank"), pa.array(texts, pa.binary())],
                                  names=["name", "piece", "rank", "text"])


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """What earlier documents hold of each stretch; rows come ordered by name and rank."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("name", "rank", "piece", "text"))))
    for _, shard in groupby(rows, key=lambda r: r[0]):
        automaton, pieces, found = SuffixAutomaton(), [], []
        for _, equal in groupby(shard, key=lambda r: r[1]):
            texts = {piece: text.split() for _, _, piece, text in equal}  # a repeated row brings its stretches again
            for piece, words in texts.items():
                pieces.append(piece)
                found.append(spans([(i + 1 - window, i + 1) for i, n in enumerate(automaton.matches(words)) if n >= window]))
            for words in texts.values():
                automaton.add(words)
        yield pa.record_batch([pa.array(pieces, pa.binary()), pa.array(found, ARROW_SPANS)],
                              names=["piece", "held"])


def repeated_spans(texts: DataFrame, window: int, core: int, crowded: int) -> DataFrame:
    """The word ranges of each text that windows of texts with a smaller rank cover.

    ``texts`` has a ``row`` that names the text, a ``rank`` and the UTF-8 bytes
    ``text``.  Returns ``row`` and ``spans``, in no order; texts without a span are absent.
    """
    row_type = texts.schema["row"].dataType.simpleString()
    found = stored(texts.mapInArrow(partial(_stretches, window=window, core=core),
                                    f"row {row_type}, rank long, name long, piece binary, first int, windows int"), "stretches")
    names = found.groupBy("name").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high").select("name")
    shared = stored(found.join(names, "name"), "shared-stretches")
    pieces = stored(shared.groupBy("name", "piece").agg(F.min(F.struct("rank", "row", "first", "windows")).alias("least")), "pieces")
    number = pieces.groupBy("name").agg(F.count(F.lit(1)).alias("number")).where("number > 1")
    wanted = pieces.join(number, "name").select("least.row", "number", F.struct("name", "piece", "least.rank", "least.first", "least.windows").alias("w"))
    cut = (wanted.groupBy("row").agg(F.collect_list("w").alias("wanted")).join(texts.select("row", "text"), "row").select("text", "wanted")
           .mapInArrow(partial(_cut, window=window), "name long, piece binary, rank long, text binary"))
    crowds = stored(number.where(F.col("number") > (crowded if core < window else LAST)).select("name"), "crowded-names")
    if not crowds.isEmpty():
        cut = stored(cut, "crowded-stretches")
    matched = (cut.join(crowds, "name", "left_anti").repartition("name").sortWithinPartitions("name", "rank")
               .mapInArrow(partial(_match, window=window), f"piece binary, held {SPANS.simpleString()}"))
    if not crowds.isEmpty():
        parts = cut.join(crowds, "name", "left_semi").select(F.col("piece").alias("row"), "rank", "text")
        closer = repeated_spans(parts, window, core + (window - core + 1) // 2, crowded)
        matched = matched.unionByName(closer.select(F.col("row").alias("piece"), F.col("spans").alias("held")))

    def moved(span: Column) -> Column:
        return F.struct((span["start"] + F.col("first")).alias("start"), (span["stop"] + F.col("first")).alias("stop"))

    whole = F.array(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("windows") + (window - 1)).alias("stop")))
    covered = (shared.join(pieces.select("piece", F.col("least.rank").alias("least")), "piece").join(matched, "piece", "left")
               .select("row", F.when(F.col("rank") > F.col("least"), whole).otherwise(F.transform("held", moved)).alias("covered"))
               .where(F.size("covered") > 0))
    return covered.groupBy("row").agg(F.flatten(F.collect_list("covered")).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            kept, counts, removed = [], [], []
            for text, covered in zip(part.column("text"), part.column("spans")):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                gone = spans(sorted((s["start"], s["stop"]) for s in covered.as_py() or []))
                for span in reversed(gone):
                    del words[span["start"]:span["stop"]]
                kept.append(b" ".join(words))
                removed.append(gone)
            yield pa.record_batch([part.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(removed, ARROW_SPANS)],
                                  names=["row", "kept", "n_words", "removed"])


def remove_earlier_passages(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """``docs`` without the words that a window of an earlier document covers.

    An earlier document is one with a smaller ``doc_id``; a null id comes last.
    Rows with one id never remove words from each other.  Adds ``kept``, the words
    left, joined by single spaces, ``n_words`` before the cut and ``removed``, the
    ranges of words taken out.  A null ``text`` has no words.  Columns of ``docs``
    with these names are replaced; every row gives a row.
    """
    rank = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(LAST))
    # Rows with the same id and text share their spans, so this key is enough and no numbered copy is stored.
    rows = packed(docs).select(F.struct(rank.alias("rank"), F.xxhash64("row.text").alias("text")).alias("key"),
                               F.col("row").alias("doc"), F.col("row.text").cast("binary").alias("text"))
    texts = rows.select(F.col("key").alias("row"), F.col("key.rank").alias("rank"), "text")
    found = repeated_spans(texts, window, window // 2, crowded)
    out = extended(docs, [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("removed", SPANS)])
    cut = rows.join(found.withColumnRenamed("row", "key"), "key", "left").select("doc", "text", "spans").mapInArrow(_without, out)
    return unpacked(cut, docs, ["kept", "n_words", "removed"])
