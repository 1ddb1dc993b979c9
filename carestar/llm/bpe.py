"""Byte-level BPE encoding with a transducer, and streaming decoding.

The encoding of a text's first bytes never changes but for its last tokens, and
two tokens may stand side by side only if BPE, run on both, gives them back.  So
the last token of each prefix follows from the last tokens of the few prefixes
before it.  The transducer's state is just that: the places where a longer token
may still begin, and the last token before each.  It reads a byte at a time and
says which token ends there; tokens are emitted as soon as every way to go on
contains them.

States and transitions are made when a text first needs them and kept in a
table, which starts anew when it is full.  Short pieces that are new go through the
table together, a byte of each at a time.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from carestar.llm.tables import extended, packed, unpacked

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts without uncommon characters, in terms of Python's own, faster expressions: up to U+00FF their
# classes differ only in the separators U+001C to U+001F and in numbers that are no digits.
COMMON_SPLIT = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
UNCOMMON = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\xff]")
# Entries of the tables of transitions and of known pieces before they start anew.
TABLE, KNOWN = 200_000, 200_000
# States before they start anew, and cells of the table that short pieces go through.
STATES, CELLS = 110_000, 16_000_000
# Characters up to which a piece is short, short pieces that are read together, and characters of texts split together.
SHORT, TOGETHER, SPLIT_CHARS = 32, 1 << 14, 1 << 18
# Bytes read before settled tokens are emitted.
LOOKAHEAD = 1024
# Characters from which a text's pieces are listed one by one.
LONG_TEXT = 1 << 20
# Rows that a task hands over at a time.
ROWS = 500
# Tokens decoded at a time.
STREAM = 1 << 16
# Columns that decoding adds.
DECODED = [StructField("decoded", StringType()), StructField("n_tokens", LongType()), StructField("ids_sha256", StringType())]


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes, read through Spark, so that any store will do."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@cache
def read_tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in lines}


class Transducer:
    """Encodes pieces of text by merge ranks."""

    def __init__(self, rank_file: bytes):
        self.ranks = {token: rank for rank, token in read_tokens(rank_file).items()}
        self.starts = {token[:i] for token in self.ranks for i in range(1, len(token))}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: tuple[dict, dict] = {}, {}
        self._pieces: dict[str, bytes] = {}  # ids as little-endian 32-bit numbers
        self._restart()

    def _restart(self) -> None:
        # A state: the last token, and each place before it where a longer token may still begin, as the
        # bytes read since and what the token before it has that a merge across the border could take.
        self._states: list[tuple[bytes, tuple[tuple[bytes, int], ...]]] = [(b"", ())]
        self._numbers = {self._states[0]: 0}
        self._steps: dict[int, tuple[int, bytes]] = {}
        self._borders: dict[tuple[bytes, bytes], int] = {}
        self._border_parts: list[tuple[tuple[bytes, float], ...]] = [()]
        self._border_numbers = {(): 0}
        self._pairs: dict[tuple[int, bytes], bool] = {}
        # For short pieces: the next state by state and column of a byte (-1 if not known yet), and each state's last token.
        self._columns = np.full(256, -1, np.int64)
        self._next = np.full((1024, 32), -1, np.int32)
        self._ends = np.zeros((2, 1024), np.int32)  # id and length

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; none for a byte or a token that merges never make."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= self.ranks[token]:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of a token while it is made, each with the rank of the merge that takes it."""
        edges = self._edges[side]
        if token not in edges:
            parts, part, taken = [], token, float("inf")
            while True:
                parts.append((part, taken))
                if (both := self.halves(part)) is None:
                    break
                part, taken = both[side], self.ranks[part]
            edges[token] = parts
        return edges[token]

    def _border(self, left: bytes, byte: bytes) -> int:
        """Number of the parts at the end of ``left`` that begin a token together with ``byte``."""
        key = left, byte
        if key not in self._borders:
            parts = tuple(p for p in self._edge(left, 1) if p[0] + byte in self.ranks or p[0] + byte in self.starts) if left else ()
            number = self._borders[key] = self._border_numbers.setdefault(parts, len(self._border_parts))
            if number == len(self._border_parts):
                self._border_parts.append(parts)
        return self._borders[key]

    def _stands(self, border: int, token: bytes) -> bool:
        """Whether BPE keeps ``token`` after this border: no merge across it comes first."""
        rank_of = self.ranks.get
        for b, b_taken in self._edge(token, 0):
            for a, a_taken in self._border_parts[border]:
                rank = rank_of(a + b)
                if rank is not None and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def _step(self, state: int, byte: int) -> tuple[int, bytes]:
        """The state after one more byte, and the last token of what has been read."""
        added, last, places = bytes([byte]), b"", []
        ranks, starts, pairs = self.ranks, self.starts, self._pairs
        before, known = self._states[state]
        for read, border in (*known, (b"", self._border(before, added))):
            read += added
            if not last and read in ranks and (len(read) == 1 or self.halves(read)):
                if not border:
                    last = read
                else:
                    pair = border, read
                    if (stands := pairs.get(pair)) is None:
                        stands = pairs[pair] = self._stands(border, read)
                    if stands:
                        last = read
            if read in starts:
                places.append((read, border))
        after = last, tuple(places)
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
        return number, last

    def transduce(self, piece: bytes) -> list[int]:
        """Token ids of one piece, reading its bytes once."""
        if len(self._steps) > TABLE:
            self._restart()
        out: list[int] = []
        last: list[bytes] = []  # the last token of each prefix since the tokens in out
        state, known, add = 0, self._steps.get, last.append
        for at in range(0, len(piece), LOOKAHEAD):
            if last:
                settled = self._settled(last, state)
                out += self._behind(last, settled)
                del last[:settled]
            for byte in piece[at:at + LOOKAHEAD]:
                key = state << 8 | byte
                step = known(key) or self._steps.setdefault(key, self._step(state, byte))
                state, token = step
                add(token)
        return out + self._behind(last, len(last))

    def _settled(self, last: list[bytes], state: int) -> int:
        """The end of the tokens that every continuation contains."""
        paths = []
        for read, _ in (*self._states[state][1], (b"", 0)):
            at = len(last) - len(read)
            path = {at}
            while at > 0:
                at -= len(last[at - 1])
                path.add(at)
            paths.append(path)
        return max(set.intersection(*paths))

    def _behind(self, last: list[bytes], at: int) -> list[int]:
        out = []
        while at:
            token = last[at - 1]
            out.append(self.ranks[token])
            at -= len(token)
        return out[::-1]

    def _grow(self, states: int, columns: int) -> None:
        """Make room in the table for so many states and columns."""
        rows, width = self._next.shape
        if states > rows or columns > width:
            wider = np.full((states * 3 // 2 if states > rows else rows, max(width, columns)), -1, np.int32)
            wider[:rows, :width] = self._next
            ends = np.zeros((2, len(wider)), np.int32)
            ends[:, :rows] = self._ends
            self._next, self._ends = wider, ends

    def transduce_all(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of many short pieces, none empty, as little-endian 32-bit numbers."""
        if len(self._states) > STATES or self._next.size > CELLS:
            self._restart()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")  # the longest first, so that those still open stand in front
        sizes, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        used = np.flatnonzero(np.bincount(data, minlength=256))
        new = used[self._columns[used] < 0]
        count = int(self._columns.max()) + 1
        self._columns[new] = np.arange(count, count + len(new))
        self._grow(len(self._states), count + len(new))
        path = np.zeros((sizes[0] + 1, len(pieces)), np.int32)  # the state of each piece after each byte
        for at in range(sizes[0]):
            still = np.searchsorted(-sizes, -at)  # pieces of more than this many bytes
            state, byte = path[at, :still], data[starts[:still] + at]
            column = self._columns[byte]
            after = self._next[state, column]
            if (missing := np.flatnonzero(after < 0)).size:
                for key in np.unique(state[missing].astype(np.int64) << 8 | byte[missing]).tolist():
                    number, last = self._step(key >> 8, key & 255)
                    self._grow(number + 1, 0)
                    self._next[key >> 8, self._columns[key & 255]] = number
                    self._ends[:, number] = self.ranks[last], len(last)
                after[missing] = self._next[state[missing], column[missing]]
            path[at + 1, :still] = after
        found, left, which = [], sizes.copy(), np.arange(len(pieces))
        while which.size:  # from the end of each piece back over its last tokens
            ids, lengths = self._ends[:, path[left[which], which]]
            found.append((which, ids))
            left[which] -= lengths
            which = which[left[which] > 0]
        counts = np.bincount(np.concatenate([w for w, _ in found]), minlength=len(pieces))
        ends = np.cumsum(counts)
        out = np.empty(ends[-1], "<u4")
        for back, (which, ids) in enumerate(found, 1):
            out[ends[which] - back] = ids
        cuts, packed_ids, result = (4 * np.append(0, ends)).tolist(), out.tobytes(), [b""] * len(pieces)
        for i, start, end in zip(order.tolist(), cuts, cuts[1:]):
            result[i] = packed_ids[start:end]
        return result

    def _learn(self, pieces: set[str]) -> None:
        """Keep the ids of those pieces that are short."""
        new = pieces.difference(self._pieces)
        if len(self._pieces) + len(new) > KNOWN:
            self._pieces.clear()
            new = pieces
        rest = []
        for piece in new:
            if not 0 < len(piece) <= SHORT:
                continue
            whole = self.ranks.get(piece.encode())
            if whole is None:
                rest.append(piece)
            else:
                self._pieces[piece] = whole.to_bytes(4, "little")
        for at in range(0, len(rest), TOGETHER):
            part = rest[at:at + TOGETHER]
            self._pieces.update(zip(part, self.transduce_all([p.encode() for p in part])))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = whole.to_bytes(4, "little") if whole is not None else struct.pack(f"<{len(found := self.transduce(data))}I", *found)
        if len(piece) <= SHORT:
            if len(self._pieces) >= KNOWN:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    def encode(self, text: str, split: regex.Pattern) -> np.ndarray:
        """Token ids of a text, each match of ``split`` on its own."""
        return next(self.encode_all([text], split))

    def encode_all(self, texts: list[str], split: regex.Pattern) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        known, new = self._pieces.get, self._piece
        at = 0
        while at < len(texts):
            lists, chars = [], 0
            while at < len(texts) and (not lists or chars + len(texts[at]) <= SPLIT_CHARS):
                text, pattern = texts[at], split
                if split.pattern == SPLIT and not UNCOMMON.search(text):
                    pattern = COMMON_SPLIT
                lists.append(pattern.findall(text) if len(text) < LONG_TEXT else (m.group() for m in pattern.finditer(text)))
                chars, at = chars + len(text), at + 1
            if chars < LONG_TEXT:
                self._learn(set().union(*lists))
            for pieces in lists:
                yield np.frombuffer(b"".join([known(p) or new(p) for p in pieces]), "<u4")


class Utf8Stream:
    """Turns a stream of bytes into text, holding back a character until its last byte has come.

    The state is the bytes of the open character.  Bytes that can't belong to a
    character give U+FFFD.
    """

    def __init__(self) -> None:
        self.open = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self.open + data
        cut = len(data)
        if not last:
            for back in range(1, min(3, len(data)) + 1):
                lead = data[-back]
                if lead >= 0xC0:  # a lead byte tells how many bytes its character has
                    if back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                        cut -= back
                    break
                if lead < 0x80:
                    break
        self.open = data[cut:]
        return data[:cut].decode("utf-8", "replace")


@cache
def _transducer(rank_file: bytes) -> Transducer:
    return Transducer(rank_file)


def _encode(batches: Iterator[pa.RecordBatch], rank_file: bytes, split: str) -> Iterator[pa.RecordBatch]:
    transducer, pattern = _transducer(rank_file), regex.compile(split)
    gc.set_threshold(1_000_000, 50, 100)  # the tables hold many small objects and no cycles
    for batch in batches:
        texts = batch.column("text")
        for at in range(0, len(texts), ROWS):
            ids = [i.astype(np.int32) for i in transducer.encode_all([t or "" for t in texts[at:at + ROWS].to_pylist()], pattern)]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch([batch.column("row")[at:at + ROWS],
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                                  names=["row", "ids"])


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", split: str = SPLIT) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``.

    Special tokens are ordinary text.  A null or empty text has no ids.  An
    existing column ``ids`` is replaced.
    """
    rows = packed(docs).withColumn("text", F.col("row")[text].cast("string"))
    out = rows.mapInArrow(partial(_encode, rank_file=rank_file, split=split),
                          extended(docs, [StructField("ids", ArrayType(IntegerType()))]))
    return unpacked(out, docs, ["ids"])


def decode_stream(chunks: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids, as far as its characters are complete after each chunk."""
    stream = Utf8Stream()
    for ids in chunks:
        yield stream.feed(b"".join([tokens[i] for i in ids.tolist()]))
    yield stream.feed(b"", last=True)


def _decode(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    tokens = read_tokens(rank_file)
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            texts, counts, digests = [], [], []
            for one in batch.column("ids"):
                ids = one.values.to_numpy() if one.is_valid else np.empty(0, np.int32)
                chunks = (ids[i:i + STREAM] for i in range(0, len(ids), STREAM))
                texts.append("".join(decode_stream(chunks, tokens)))
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(digests, pa.string())], names=["row", "decoded", "n_tokens", "ids_sha256"])


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with its ``ids`` turned back to text in ``decoded``, their number and their SHA-256.

    Null ids decode to an empty text.  The digest is that of the ids as
    little-endian unsigned 32-bit numbers.
    """
    rows = packed(encoded).withColumn("ids", F.col("row")["ids"])
    out = rows.mapInArrow(partial(_decode, rank_file=rank_file), extended(encoded, DECODED))
    return unpacked(out, encoded, [f.name for f in DECODED])


def _round_trip(batches: Iterator[pa.RecordBatch], rank_file: bytes, split: str) -> Iterator[pa.RecordBatch]:
    for encoded in _encode(batches, rank_file, split):
        for batch in _decode([encoded], rank_file):  # one, as neither holds more than ROWS rows
            yield pa.record_batch([batch.column("row"), encoded.column("ids"), *batch.columns[1:]],
                                  names=["row", "ids", *batch.schema.names[1:]])


def round_trip(docs: DataFrame, rank_file: bytes, text: str = "text", split: str = SPLIT) -> DataFrame:
    """What :func:`decode` makes of :func:`encode`, in one Python process per task instead of two.

    Each process keeps the transducer's tables, so this halves the memory they take on an executor.
    """
    added = [StructField("ids", ArrayType(IntegerType())), *DECODED]
    rows = packed(docs).withColumn("text", F.col("row")[text].cast("string"))
    out = rows.mapInArrow(partial(_round_trip, rank_file=rank_file, split=split), extended(docs, added))
    return unpacked(out, docs, [f.name for f in added])
