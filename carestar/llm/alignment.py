"""Alignment of two tokenizers' ids over the same text.

Both tokenizers cut the bytes of " " + text.  Where a token of either one ends at
the same byte, the text falls into groups: the ids of both between two such ends
stand for the same bytes.  Within a group, tokens whose bytes overlap are linked.

The ends they have in common are found by intersecting the keys of two
dictionaries, which lead from an end to the token that ends there.  In order, they
slice both lists of ids.

How telling a link is shows across the corpus: the number of documents that hold a
link between the same two ids.  Tasks list the links of a block of documents as
places in the block's own list of id pairs, so only one row for each pair and
block is counted, and no count of all pairs has to fit anywhere.  Documents stay
rows of their own, and the counts meet them block by block.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.bpe import SPLIT
from carestar.llm.tables import stored

# Bytes of a text whose ends are looked up in one pair of dictionaries.
STRETCH = 1 << 20
# Distinct links of documents, and documents, that a block holds before it is closed.
BLOCK_LINKS, BLOCK_DOCS = 2_000_000, 20_000
# Rows that tasks pass on at once, and id pairs in a row.
ROWS, ROW_PAIRS = 500, 10_000
# An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 32

FIGURES = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
BLOCKS = f"block long, doc struct<{FIGURES}>, links array<int>, times array<int>, place int, pairs array<long>, held array<int>"
RESULT = f"{FIGURES.replace(':', '')}, n_best long, count_sum long"


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Ids by a byte-level BPE vocabulary in a tokenizer's JSON file; special tokens are ordinary text."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        special = {t["content"] for t in content.get("added_tokens", [])}
        as_byte = byte_of_character()
        ranks = {bytes(as_byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """Ids by a SentencePiece model, which puts the leading space itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self._model.get_piece_size()
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(self._model.id_to_piece(list(range(n))))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode_as_ids(text), np.int64)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending lists of ends of the ends that both hold, in order."""
    places: tuple[list[np.ndarray], list[np.ndarray]] = [], []
    i = j = 0
    for stop in range(STRETCH, int(a[-1]) + STRETCH, STRETCH):
        i_stop, j_stop = int(np.searchsorted(a, stop, "right")), int(np.searchsorted(b, stop, "right"))
        ends_a = dict(zip(a[i:i_stop].tolist(), range(i, i_stop)))
        ends_b = dict(zip(b[j:j_stop].tolist(), range(j, j_stop)))
        common = list(filter(ends_a.__contains__, ends_b))  # ascending, as the keys are
        for place, ends in zip(places, (ends_a, ends_b)):
            place.append(np.fromiter(map(ends.__getitem__, common), np.int64, len(common)))
        i, j = i_stop, j_stop
    return np.concatenate(places[0]), np.concatenate(places[1])


class Aligned:
    """The groups and links of one text; nothing where the tokens don't give back the text."""

    def __init__(self, aligner: Aligner, text: str | None):
        self.aligner, self.a = aligner, np.empty(0, np.int64)
        self.b = self.cut_a = self.cut_b = self.ends_a = self.ends_b = self.a
        if not text:
            return
        whole = b" " + text.encode()
        a, b = aligner.a.encode(text), aligner.b.encode(text)
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(aligner.sizes, (a, b)))
        if aligner.spelled(0, a) == whole == aligner.spelled(1, b):
            self.a, self.b, self.ends_a, self.ends_b = a, b, ends_a, ends_b
            self.cut_a, self.cut_b = common_ends(ends_a, ends_b)

    def groups(self) -> bytes:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        if not len(self.a):
            return b""
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.cut_a] = last_b[self.cut_b] = True
        # a group's ids of A stand before its ids of B, and both behind all earlier groups
        of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        before = np.append(0, self.cut_b + 1)[of_a], self.cut_a[of_b] + 1
        written = np.empty(len(self.a) + len(self.b), np.int64)
        written[np.arange(len(self.a)) + before[0]] = 2 * self.a + last_a
        written[np.arange(len(self.b)) + before[1]] = self.aligner.first_b + 2 * self.b + last_b
        return joined(self.aligner.written, written)[:-1]

    def links(self) -> np.ndarray:
        """The id pair of every link, repeats included."""
        if not len(self.a):
            return self.a
        a_ends, b_ends = np.zeros((2, self.ends_a[-1]), bool)
        a_ends[self.ends_a - 1] = b_ends[self.ends_b - 1] = True
        ends = np.flatnonzero(a_ends | b_ends)  # between two ends lie bytes of one token of each
        of_a, of_b = (np.cumsum(e, dtype=np.int64)[ends] - e[ends] for e in (a_ends, b_ends))
        return self.a[of_a] * PAIR + self.b[of_b]


def joined(table: pa.Array, places: np.ndarray) -> bytes:
    """The entries of ``table`` at ``places``, one behind the other."""
    parts = []
    for at in range(0, len(places), STRETCH):
        taken = table.take(pa.array(places[at:at + STRETCH]))
        start, stop = np.frombuffer(taken.buffers()[1], np.int32)[[taken.offset, taken.offset + len(taken)]]
        parts.append(taken.buffers()[2][int(start):int(stop)].to_pybytes())
    return b"".join(parts)


class Aligner:
    """Aligns the tokens of two tokenizers."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.a, self.b = ByteLevelTokens(a_file), PieceTokens(b_file)
        self._spelling = [pa.array(t.bytes, pa.binary()) for t in (self.a, self.b)]
        self.sizes = [np.array([len(x) for x in t.bytes], np.int64) for t in (self.a, self.b)]
        # each id as it stands within a group and at the end of its side
        self.first_b = 2 * len(self.a.bytes)
        self.written = pa.array([f"{i}{sign}".encode() for n, signs in ((len(self.a.bytes), ",|"), (len(self.b.bytes), ",;"))
                                 for i in range(n) for sign in signs], pa.binary())

    def spelled(self, side: int, ids: np.ndarray) -> bytes:
        return joined(self._spelling[side], ids)

    def align(self, text: str | None) -> Aligned:
        return Aligned(self, text)


@cache
def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    return Aligner(a_file, b_file)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str | None]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist())


def _groups(batches: Iterator[pa.RecordBatch], a_file: bytes, b_file: bytes) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(a_file, b_file)
    for doc_id, text in _texts(batches):
        yield pa.record_batch([pa.array([doc_id], pa.int64()), pa.array([aligner.align(text).groups().decode()])],
                              names=["doc_id", "groups"])


def _block(number: int, docs: list[dict], links: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row for each document of a block, then rows that list the block's id pairs."""
    pairs, places = np.unique(np.concatenate(links), return_inverse=True)
    held = np.bincount(places, minlength=len(pairs))
    links = np.split(places, np.cumsum([len(x) for x in links])[:-1])
    figures = pa.struct([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in docs[0]])
    kinds = {"block": pa.int64(), "doc": figures, "links": pa.list_(pa.int32()), "times": pa.list_(pa.int32()), "place": pa.int32(),
             "pairs": pa.list_(pa.int64()), "held": pa.list_(pa.int32())}

    def rows(n: int, **values: list) -> pa.RecordBatch:
        values["block"] = [number] * n
        return pa.record_batch([pa.array(values.get(name, [None] * n), kind) for name, kind in kinds.items()], names=list(kinds))

    for at in range(0, len(docs), ROWS):
        part = slice(at, at + ROWS)
        yield rows(len(docs[part]), doc=docs[part], links=[x.astype(np.int32) for x in links[part]],
                   times=[x.astype(np.int32) for x in times[part]])
    for at in range(0, len(pairs), ROW_PAIRS):
        part = slice(at, at + ROW_PAIRS)
        yield rows(1, place=[at], pairs=[pairs[part]], held=[held[part].astype(np.int32)])


def _blocks(batches: Iterator[pa.RecordBatch], a_file: bytes, b_file: bytes) -> Iterator[pa.RecordBatch]:
    """The documents of a task in blocks, each with the list of the id pairs that are linked in it."""
    aligner, number = _aligner(a_file, b_file), TaskContext.get().partitionId() << 32
    docs, links, times, held = [], [], [], 0
    for doc_id, text in _texts(batches):
        found = aligner.align(text)
        groups, all_links = found.groups(), found.links()
        docs.append({"doc_id": doc_id, "n_a": len(found.a), "n_b": len(found.b), "n_groups": len(found.cut_a),
                     "n_links": len(all_links), "groups_sha256": hashlib.sha256(groups).hexdigest() if groups else ""})
        pairs, repeats = np.unique(all_links, return_counts=True)
        links.append(pairs)
        times.append(repeats)
        held += len(pairs)
        if held >= BLOCK_LINKS or len(docs) >= BLOCK_DOCS:
            yield from _block(number, docs, links, times)
            number, docs, links, times, held = number + 1, [], [], [], 0
    if docs:
        yield from _block(number, docs, links, times)


def _weighed(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block with what the corpus-wide counts say about their links."""
    counts = np.zeros((2, known.num_rows), np.int64)
    if known.num_rows:
        counts[:, known["place"].to_numpy()] = known["best"].to_numpy(), known["count"].to_numpy()
    parts = []
    for batch in docs.to_batches():
        links, times = (batch.column(n).flatten().to_numpy() for n in ("links", "times"))
        ends = np.append(0, np.cumsum(batch.column("links").value_lengths().to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(x[links] * times))[ends]) for x in counts]
        figures = batch.column("doc")
        parts.append(pa.record_batch([*figures.flatten(), *map(pa.array, sums)], names=[*[f.name for f in figures.type], "n_best", "count_sum"]))
    return pa.Table.from_batches(parts)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file, read through Spark, so that any store will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def align_tokens(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """The groups of each document's ids: ``doc_id`` and ``groups``, written ``a1,a2|b1;a3|b2,b3``.

    ``a_file`` is the JSON file of a byte-level BPE tokenizer, ``b_file`` a
    SentencePiece model.  Null and empty texts, and texts that either tokenizer
    changes, have no tokens and an empty ``groups``.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_groups, a_file=a_file, b_file=b_file), "doc_id long, groups string")


def link_figures(docs: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """How each document's tokens align, and how usual its links are in the corpus.

    Returns, for every row of ``docs`` (``doc_id``, ``text``; repeated rows give
    repeated rows, and count as documents of their own): the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, the digest ``groups_sha256`` of what
    :func:`align_tokens` writes (empty without tokens), ``n_best``, the links whose
    id pair is the most frequent of its A id, and ``count_sum``, the sum of the
    links' counts.  A pair's count is the number of documents that hold it.
    """
    blocks = stored(docs.select("doc_id", "text").mapInArrow(partial(_blocks, a_file=a_file, b_file=b_file), BLOCKS),
                    "aligned-blocks")
    listed = blocks.where("doc is null").select("block", "place", F.posexplode(F.arrays_zip("pairs", "held")).alias("pos", "p")).select(
        "block", (F.col("place") + F.col("pos")).alias("place"), F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    counts = listed.groupBy("pair").agg(F.sum("held").alias("count"))
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("count").alias("most"))
    judged = counts.join(most, F.shiftright("pair", 32) == F.col("a_id")).select(
        "pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    known = listed.join(judged, "pair").select(F.col("block").alias("in_block"), "place", "count", "best")
    docs = blocks.where("doc is not null").select("block", "doc", "links", "times")
    return docs.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(_weighed, RESULT)
