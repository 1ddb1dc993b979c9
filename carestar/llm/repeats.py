"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two places, in one text or in two,
is a repeat, and every byte it covers is removed.  Repeats are found with
merged suffix orders:

1. Every window of ``length`` bytes is filed under its anchor, the 16-byte
   gram with the smallest hash in it.  Equal windows have equal anchors, so
   only texts around anchors that occur twice can hold repeats.
2. The neighbourhoods of such anchors are dealt out by anchor.  Neighbourhoods
   with equal bytes are one string with a count.
3. A task splits its strings into shards, keeps the suffix order of each (the
   rows of its Burrows-Wheeler transform), and merges them: the interleave of
   the shards is right for a short prefix at first and is refined round by
   round, each round doubling the prefix.  A round walks the interleave once
   and deals the suffix that starts one known prefix earlier to the next free
   row of its block, so no suffixes are compared or sorted again.  A boundary
   that first appears in a round bounds the common prefix there.  Blocks that
   are left at ``length`` bytes are the repeated intervals.  Suffixes alone in
   their block leave.
4. The repeated windows go back to every place of their neighbourhood.

An anchor can have very many different neighbourhoods (at the edge of a passage
that a large part of the corpus shares), too many for one task.  They are cut
into pieces of fewer windows, which are filed under the longer string that all
windows of the piece hold.  That deals them to many tasks, which merge them in
the same way.  Pieces still crowded are cut again, at last to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from carestar.llm.tables import extended, packed, stored, unpacked

GRAM = 16
# Window starts handled at a time; their positions fit the low bits of a hash.
BLOCK = 1 << 20
# Bytes whose suffixes are merged at a time, few enough for a processor's cache, and bytes of a shard.
MERGE_BYTES = 1 << 18
SHARD_BYTES = 1 << 16
# Strings under one anchor that a task merges at once; more are cut into pieces of a ``FINER``-th of the windows.
CROWDED = 128
FINER = 8

ANCHORS = "doc long, start int, windows int, anchor long, around long"
STRINGS = "anchor long, around long, copies long, bytes binary"
PIECES = STRINGS + ", part long, piece long, first int"
MARKS = "anchor long, around long, first int, last int"


def _words64(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for i in range(min(8, len(out))):
        n = (len(data) - i) // 8
        out[i::8] = data[i:i + 8 * n].view(order + "u8")
    return out


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    words = _words64(data, "<")
    h = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += words[8:]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    return h


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: text index, first start in ``data``, windows, anchor hash."""
    low = np.uint64(BLOCK * 2 - 1)
    for x in range(0, len(data) - length + 1, BLOCK):
        part = data[x:x + BLOCK + length - 1]
        grams = _gram_hashes(part)
        least = _sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        at = (least & low).astype(np.int64)
        starts = np.arange(x, x + len(at))
        text = np.searchsorted(offsets, starts, "right") - 1
        fits = starts + length <= offsets[text + 1]
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (fits[1:] != fits[:-1])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(at)))
        keep = fits[first]
        first, windows = first[keep], windows[keep]
        yield text[first], starts[first], windows, grams[at[first]].view(np.int64)


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings (null: empty) end to end, and where each begins."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = _text_buffers(batch.column("text"))
        keys = batch.column("doc").to_numpy(zero_copy_only=False)
        view = memoryview(data)
        for text, start, windows, anchor in anchor_runs(data, offsets, length):
            stop = (start + windows + length - 1).tolist()
            around = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), stop)),
                                 np.uint64, len(stop))
            yield pa.record_batch([pa.array(keys[text]), pa.array((start - offsets[text]).astype(np.int32)),
                                   pa.array(windows.astype(np.int32)), pa.array(anchor),
                                   pa.array(around.view(np.int64))],
                                  names=["doc", "start", "windows", "anchor", "around"])


def _cut_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed neighbourhoods of each text."""
    names = ["anchor", "around", "copies"]
    for batch in batches:
        data, offsets = _text_buffers(batch.column("text"))
        places = batch.column("places")
        owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        flat = places.flatten()
        start = flat.field("start").to_numpy() + offsets[owner]
        stop = start + flat.field("windows").to_numpy() + length - 1
        view = memoryview(data)
        strings = pa.array([bytes(view[a:b]) for a, b in zip(start.tolist(), stop.tolist())], pa.binary())
        yield pa.record_batch([*(flat.field(n) for n in names), strings], names=[*names, "bytes"])


def repeated_starts(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, groups: np.ndarray, length: int,
                    shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Positions whose next ``length`` bytes also start elsewhere in the strings of their group.

    ``offsets`` bounds the strings in ``data``; a string counts ``copies`` times
    and belongs to the group that ``groups`` numbers.
    """
    n = len(data)
    sizes = np.diff(offsets)
    left = (np.repeat(offsets[1:], sizes) - np.arange(n)).astype(np.int32)
    weight = np.repeat(copies, sizes)
    prefix = np.zeros(n, np.uint64)
    words = _words64(data, ">")
    prefix[:len(words)] = words
    depth = 8
    rows = np.flatnonzero(left >= depth)
    # The suffix order of each shard, then their first interleave: a merge of sorted runs.
    shards = np.split(rows, np.searchsorted(rows, np.arange(shard_bytes, n, shard_bytes)))
    rows = np.concatenate([s[np.argsort(prefix[s])] for s in shards])
    rows = rows[np.argsort(prefix[rows], kind="stable")]
    group = np.repeat(groups, sizes)
    rows = rows[_dealt(group[rows])]
    keys, own = prefix[rows], group[rows]
    new = np.append(True, (keys[1:] != keys[:-1]) | (own[1:] != own[:-1]))[:len(rows)]
    block = np.full(n, -1, np.int32)
    while len(rows):
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(rows)))
        shared = np.repeat(np.add.reduceat(weight[rows], first) > 1, size)
        number = np.repeat(np.arange(len(first)), size)[shared]
        rows = rows[shared]
        if depth == length:
            break
        block.fill(-1)
        block[rows] = number
        step = min(depth, length - depth)
        depth += step
        following = number[rows >= step]
        rows = rows[rows >= step] - step
        own = block[rows]
        kept = np.flatnonzero((own >= 0) & (left[rows] >= depth))
        kept = kept[_dealt(own[kept])]
        rows, own, following = rows[kept], own[kept], following[kept]
        new = np.append(True, (own[1:] != own[:-1]) | (following[1:] != following[:-1]))[:len(rows)]
    return rows


def _dealt(blocks: np.ndarray) -> np.ndarray:
    """The order that deals rows to their blocks and keeps it within each: counting passes of 16 bits."""
    order = np.argsort(blocks.astype(np.uint16), kind="stable")
    if not len(order) or blocks.max() < 1 << 16:
        return order
    return order[np.argsort((blocks[order] >> 16).astype(np.uint16), kind="stable")]


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the strings of a task, which come ordered by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > 2 * MERGE_BYTES:
            whole = pa.Table.from_batches(held)
            ready = _upto_last_anchor(whole)
            yield from _merge_groups(whole.slice(0, ready), length)
            held = whole.slice(ready).to_batches()
    if held:
        yield from _merge_groups(pa.Table.from_batches(held), length)


def _upto_last_anchor(table: pa.Table) -> int:
    anchor = table.column("anchor").to_numpy()
    change = np.flatnonzero(anchor[1:] != anchor[:-1])
    return int(change[-1]) + 1 if len(change) else 0


def _merge_groups(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Merge whole groups of anchors, about ``MERGE_BYTES`` at a time."""
    if not table.num_rows:
        return
    anchor = table.column("anchor").to_numpy()
    around = table.column("around").to_numpy()
    copies = table.column("copies").to_numpy()
    strings = table.column("bytes").combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)
    heads = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(anchor))
    a = 0
    while a < len(heads) - 1:
        b = max(a + 1, int(np.searchsorted(offsets[heads], offsets[heads[a]] + MERGE_BYTES, "right")) - 1)
        lo, hi = heads[a], heads[b]
        bounds = offsets[lo:hi + 1] - offsets[lo]
        groups = np.repeat(np.arange(b - a), np.diff(heads[a:b + 1]))
        found = np.sort(repeated_starts(data[offsets[lo]:offsets[hi]], bounds, copies[lo:hi], groups, length))
        string = np.searchsorted(bounds, found, "right") - 1
        head = np.flatnonzero(np.append(True, (found[1:] != found[:-1] + 1) | (string[1:] != string[:-1]))
                              if len(found) else np.empty(0, bool))
        tail = np.append(head[1:], len(found)) - 1 if len(head) else head
        of = string[head]
        yield pa.record_batch([pa.array(anchor[lo + of]), pa.array(around[lo + of]),
                               pa.array((found[head] - bounds[of]).astype(np.int32)),
                               pa.array((found[tail] - bounds[of]).astype(np.int32))],
                              names=["anchor", "around", "first", "last"])
        a = b


def _pieces(string: bytes, length: int, width: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Cut a string around one anchor into pieces of up to ``width`` windows.

    Gives the hash of what all windows of the piece hold, the hash of the piece,
    its first window and its bytes.  Windows are told apart by how far into them
    the anchor lies, so equal windows of two strings are in pieces that hold the same.
    """
    grams = _gram_hashes(np.frombuffer(string, np.uint8, length))
    anchor = int(np.argmin(grams & ~np.uint64(BLOCK * 2 - 1)))
    last = len(string) - length
    for part in range(anchor // width, (anchor - last) // width - 1, -1):
        first, final = max(0, anchor - part * width - width + 1), min(last, anchor - part * width)
        common = string[anchor - part * width:anchor - part * width - width + 1 + length]
        piece = string[first:final + length]
        yield xxhash.xxh3_64_intdigest(common, part), xxhash.xxh3_64_intdigest(piece), first, piece


def _cut_pieces(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            cut = [list(_pieces(s, length, width)) for s in rows.column("bytes").to_pylist()]
            of = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
            part, piece, first, string = zip(*(p for c in cut for p in c))
            yield pa.record_batch([*(rows.column(c).take(pa.array(of)) for c in ("anchor", "around", "copies")),
                                   pa.array(string, pa.binary()), *(pa.array(np.array(h, np.uint64).view(np.int64)) for h in (part, piece)),
                                   pa.array(first, pa.int32())],
                                  names=["anchor", "around", "copies", "bytes", "part", "piece", "first"])


def _repeated_windows(strings: DataFrame, length: int, width: int) -> DataFrame:
    """Runs of repeated windows in stored strings of at most ``width`` windows, all different under their anchor."""
    crowded = stored(strings.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"), "crowded-anchors")
    marks = (strings.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(partial(_merge, length=length), MARKS))
    if width == 1 or crowded.isEmpty():
        return marks
    width = -(-width // FINER)
    pieces = stored(strings.join(crowded, "anchor").select(strings.columns)
                    .mapInArrow(partial(_cut_pieces, length=length, width=width), PIECES), "pieces")
    twice = stored(pieces.groupBy("part").agg(F.sum("copies").alias("n")).where("n > 1").select("part"), "parts-twice")
    different = pieces.join(twice, "part").groupBy(F.col("part").alias("anchor"), F.col("piece").alias("around")).agg(
        F.sum("copies").alias("copies"), F.first("bytes").alias("bytes"))
    found = stored(_repeated_windows(stored(different, "different-pieces"), length, width)
                   .select(F.col("anchor").alias("part"), F.col("around").alias("piece"), F.col("first").alias("a"), F.col("last").alias("b")),
                   "repeated-pieces")
    return marks.unionByName(pieces.join(found, ["part", "piece"]).select(
        "anchor", "around", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last")))


def _remove(batches: Iterator[pa.RecordBatch], text: str, length: int, as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = _text_buffers(batch.column("row").field(text))
        kept, removed, spans = [], [], []
        for i, places in enumerate(batch.column("places")):
            own = data[offsets[i]:offsets[i + 1]]
            if not places.is_valid or not len(places.values):
                kept.append(own.tobytes())
                removed.append(0)
                spans.append([])
                continue
            edge = np.zeros(len(own) + 1, np.int32)
            np.add.at(edge, places.values.field("first").to_numpy(), 1)
            np.add.at(edge, places.values.field("last").to_numpy() + length, -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept.append(own[~gone].tobytes())
            removed.append(int(gone.sum()))
            bounds = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
            spans.append([{"start": int(s), "end": int(e)} for s, e in bounds.reshape(-1, 2)])
        left = pa.array([k.decode("utf-8", "ignore") for k in kept] if as_text else kept, pa.string() if as_text else pa.binary())
        yield pa.record_batch([batch.column("row"), left, pa.array(removed, pa.int64()),
                               pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                              names=["row", "kept", "n_removed", "spans"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200,
                   as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts more than once in ``docs``.

    Returns the rows of ``docs`` with ``kept`` (the remaining bytes, in which a
    character can be cut in two; with ``as_text`` the whole characters among them), ``n_removed`` and ``spans`` (the maximal removed runs,
    as start and end bytes).  Added columns replace ones of the same name.
    A null text is empty.  Strings never cross texts.  Rows that repeat a text
    are copies of each other, also where the id repeats or is null, and lose
    everything that is at least ``length`` bytes long.  No rows give no rows.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8} bytes")
    key = F.xxhash64(F.col(doc_id), F.col(text)).alias("doc")
    texts = docs.where(F.length(text) > 0).select(key, F.col(text).cast("string").alias("text"))
    anchors = stored(texts.mapInArrow(partial(_find_anchors, length=length), ANCHORS), "anchors")
    # Counts by anchor are stored before they are joined: beside a plain table, Spark can split a crowded anchor's rows.
    twice = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors-twice")
    places = stored(anchors.join(twice, "anchor"), "anchor-places")

    different = stored(places.groupBy("anchor", "around").agg(
        F.first("doc").alias("doc"), F.first("start").alias("start"), F.first("windows").alias("windows"),
        F.count(F.lit(1)).alias("copies")), "different-neighbourhoods")
    wanted = different.groupBy("doc").agg(F.collect_list(F.struct("anchor", "around", "copies", "start", "windows")).alias("places"))
    strings = stored(texts.dropDuplicates(["doc"]).join(wanted, "doc").select("text", "places")
                     .mapInArrow(partial(_cut_strings, length=length), STRINGS), "neighbourhoods")
    marks = _repeated_windows(strings, length, length - GRAM + 1)

    found = (places.join(marks, ["anchor", "around"])
             .select("doc", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
             .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("places")))
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    added = [StructField("kept", StringType() if as_text else BinaryType()), StructField("n_removed", LongType()), StructField("spans", ArrayType(span))]
    rows = packed(docs).withColumn("doc", F.xxhash64(F.col("row")[doc_id], F.col("row")[text]))
    out = rows.join(found, "doc", "left").select("row", "places").mapInArrow(
        partial(_remove, text=text, length=length, as_text=as_text), extended(docs, added))
    return unpacked(out, docs, [f.name for f in added])


def digest(removed: DataFrame) -> DataFrame:
    """One row per document: byte counts, number of removed runs and SHA-256 of what is left."""
    left = F.length("kept").cast("long")
    return removed.select("doc_id", (left + F.col("n_removed")).alias("n_bytes"), "n_removed",
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
