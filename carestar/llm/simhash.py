"""Near-duplicate texts by SimHash and a hierarchical index in Gray order.

Two fingerprints link if they differ in at most ``max_distance`` bits.  The
index factors shared bits into nodes, from the top down:

* Upper nodes hold fingerprints that agree on half of their 16-bit blocks.  Two
  fingerprints that differ in few bits agree in enough blocks to meet in a node.
* A node with many members gets lower nodes, which share half of the rest too
  (in blocks of 8 bits), so that no task meets a crowd of fingerprints.
* In a node, fingerprints are sorted by Gray rank.  Those that share leading
  bits stand together and form the next levels, four bits each.  Two groups are
  compared by their shared bits; the differences add up from level to level, and
  a pair of groups over the limit is dropped with all that is below it.

A node reports links that connect its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from carestar.llm.components import components
from carestar.llm.tables import extended, packed, stored, unpacked

SEED = 42
# Members from which a node is divided further.
CROWDED = 256
# Rows whose nodes are searched at a time.
SEARCH_ROWS = 100_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the XXH64 values of a text's word shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.append(0, stop[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    start, stop = start[:n].tolist(), stop[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        pairs = zip(start[at:at + (1 << 16)], stop[at:at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).cast(pa.large_binary())
        values = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
        yield pa.record_batch([batch.column("row"), pa.array(values.view(np.int64))], names=["row", "fingerprint"])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the SimHash of each text as a long column ``fingerprint``.

    ASCII letters are lower-cased.  A text with fewer words than ``shingle`` is
    one shingle; one without words, also a null, has fingerprint 0.
    """
    rows = packed(docs).withColumn("text", F.col("row")[text].cast("string"))
    out = rows.mapInArrow(partial(_fingerprints, shingle=shingle),
                          extended(docs, [StructField("fingerprint", LongType())]))
    return unpacked(out, docs, ["fingerprint"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(node: np.ndarray, codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of codes in one node that differ in at most ``max_distance`` bits.

    ``node`` is sorted, and the codes of a node by Gray rank, without repeats.
    """
    heads = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    left = right = np.arange(len(heads))
    for shift in range(60, -1, -4):
        shared = codes >> np.uint64(shift)
        below = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (shared[1:] != shared[:-1])))
        first = np.searchsorted(below, heads)
        count = np.diff(np.append(first, len(below)))
        size = count[left] * count[right]
        pair = np.repeat(np.arange(len(left)), size)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        a = first[left[pair]] + nth // count[right[pair]]
        b = first[right[pair]] + nth % count[right[pair]]
        differ = np.bitwise_count(shared[below[a]] ^ shared[below[b]])
        keep = (a <= b) & (differ <= max_distance)
        left, right, heads = a[keep], b[keep], below
    apart = left != right
    return heads[left[apart]], heads[right[apart]]


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` members the smallest one it is connected to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _search_nodes(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within nodes; rows come ordered by node."""
    def search(table: pa.Table) -> pa.RecordBatch:
        nodes = np.stack([table.column(c).to_numpy() for c in ("mask", "shared")])
        number = np.cumsum(np.append(0, (nodes[:, 1:] != nodes[:, :-1]).any(0)))
        codes = table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(codes), number))
        number, codes = number[order], codes[order]
        root = _spanning(len(codes), *near_pairs(number, codes, max_distance))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([pa.array(codes[linked].view(np.int64)), pa.array(codes[root[linked]].view(np.int64))],
                               names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SEARCH_ROWS:
            table = pa.Table.from_batches(held)
            nodes = np.stack([table.column(c).to_numpy() for c in ("mask", "shared")])
            change = np.flatnonzero((nodes[:, 1:] != nodes[:, :-1]).any(0))
            if len(change):
                yield search(table.slice(0, int(change[-1]) + 1))
                held = table.slice(int(change[-1]) + 1).to_batches()
    if held:
        yield search(pa.Table.from_batches(held))


def _masks(bits: list[int], width: int, max_distance: int) -> list[int]:
    """Masks over half of the blocks; codes that differ in few bits agree under one of them."""
    blocks = [sum(1 << b for b in bits[i:i + width]) for i in range(0, len(bits), width)]
    return [sum(kept) for kept in combinations(blocks, max(0, len(blocks) - max_distance))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _nodes(codes: DataFrame, masks: Column) -> DataFrame:
    """One row per code and mask: the node that the code's masked bits name."""
    mask = F.explode(masks).alias("mask")
    return codes.select("fingerprint", mask).withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))


def fingerprint_links(codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``codes`` has distinct longs in ``fingerprint``.  ``max_distance`` is 0 to 3.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    upper = _masks(list(range(64)), 16, max_distance)
    lower = {m: [m | r for r in _masks([b for b in range(64) if not m >> b & 1], 8, max_distance)] for m in upper}
    nodes = stored(_nodes(codes, F.array(*[F.lit(_signed(m)) for m in upper])), "nodes")
    size = nodes.groupBy("mask", "shared").count().where("count > 1")
    members = nodes.join(size, ["mask", "shared"])
    divided = F.create_map(*[x for m, below in lower.items()
                             for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(b)) for b in below]))])
    crowds = members.where(F.col("count") > CROWDED)
    parts = members.where(F.col("count") <= CROWDED).select("mask", "shared", "fingerprint").unionByName(
        _nodes(crowds.select("fingerprint", "mask"), divided[F.col("mask")]).select("mask", "shared", "fingerprint"))
    return (parts.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInArrow(partial(_search_nodes, max_distance=max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links lead to.  Every row of ``docs`` gives a row, repeated
    ones too.  A null id never names a group unless all ids of the group are
    null.  Texts without words share fingerprint 0 and form a group.
    """
    prints = stored(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle=shingle)
                    .select("doc_id", "fingerprint"), "fingerprints")
    smallest = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "smallest-ids")
    roots = components(fingerprint_links(smallest.select("fingerprint"), max_distance))
    rooted = smallest.join(roots, smallest["fingerprint"] == roots["key"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                      max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Rows without an id come last.  Where one id has several texts in a group, one
    of them stays; of rows that repeat both id and text, one stays.
    """
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("name"), F.xxhash64(text).alias("text"))
    rows = docs.select(key.alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    groups = near_duplicates(rows.select("key", F.col("row")[text].alias("text")), "key", "text", shingle, max_distance)
    chosen = groups.select(F.col("component_id").alias("key")).distinct()
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
