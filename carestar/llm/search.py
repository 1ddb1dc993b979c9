"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of the partial scores of equal slices of the dimensions.

1. Every block of vectors names, for each query and slice, its entries with the
   highest partial scores.  Their whole scores are gathered, and the k-th
   highest of a query is its cutoff: no result can be lower.
2. The cutoff goes back to the blocks.  An entry that reaches it has a partial
   score of at least the cutoff divided by the number of slices in some slice,
   so only such entries are collected.
3. Their other slices are added, and those that reach the cutoff are ranked.

Equal vectors are compared once; each stands for its smallest ids, as many as a
result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.tables import stored
from carestar.operators.ranking import top_n_per_group

SLICES = 2
# Vectors in a block, and queries in a block.  Each block is sent once for every block of the other kind.
BLOCK, QUERIES = 4096, 4096
# Queries of a block that are compared at once.
AT_ONCE = 256
# Sums of products below this are exact in floating point.
EXACT = 2.0 ** 53


def scaled(vector: str = "embedding", factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null if the vector or a component is null or not finite."""
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * factor).cast("double"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(sound, values)


def _matrix(blocks: pa.Array, i: int) -> tuple[np.ndarray, pa.StructArray]:
    rows = blocks[i].values
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), -1), rows


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    width = queries.shape[1]
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    if bound >= EXACT:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    edges = [width * s // SLICES for s in range(SLICES + 1)]
    return [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges, edges[1:])]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.StructArray, pa.StructArray, list[np.ndarray]]]:
    """Some queries, a block of vectors, and their partial scores for each slice."""
    for batch in batches:
        for i in range(batch.num_rows):
            queries, query_rows = _matrix(batch.column("queries"), i)
            vectors, vector_rows = _matrix(batch.column("vectors"), i)
            for at in range(0, len(queries), AT_ONCE):
                yield query_rows[at:at + AT_ONCE], vector_rows, _partial_scores(queries[at:at + AT_ONCE], vectors)


def _leaders(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Whole scores of the entries that lead a slice of a block."""
    for query_rows, vector_rows, parts in _compared(batches):
        n = min(k, len(vector_rows))
        lead = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
        lead.sort(axis=1)
        fresh = np.append(np.ones((len(lead), 1), bool), lead[:, 1:] != lead[:, :-1], axis=1)
        whole = sum(np.take_along_axis(p, lead, axis=1) for p in parts)
        names = np.repeat(query_rows.field("name").to_numpy(), fresh.sum(1))
        yield pa.record_batch([pa.array(names), pa.array(whole[fresh].astype(np.int64))], names=["query", "score"])


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries that can reach their query's cutoff, with whole scores."""
    for query_rows, vector_rows, parts in _compared(batches):
        cutoff = query_rows.field("cutoff").to_numpy()[:, None]
        enough = np.logical_or.reduce([p * SLICES >= cutoff for p in parts])
        q, v = np.nonzero(enough)
        score = sum(p[q, v] for p in parts)
        reach = score >= cutoff[q, 0]
        q, v, score = q[reach], v[reach], score[reach]
        yield pa.record_batch([query_rows.field("name").take(pa.array(q)), vector_rows.field("ids").take(pa.array(v)),
                               pa.array(score.astype(np.int64))], names=["query", "ids", "score"])


def _blocks(rows: DataFrame, size: int, name: str, columns: list[str]) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``size`` with vectors of one length."""
    n = -(-rows.count() // size) or 1
    packed = rows.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("name"), F.lit(n)).alias(f"{name}_block")).agg(
        F.collect_list(F.struct(*columns)).alias(name))
    return packed, n


def _shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` to be joined by shuffling both sides.

    Vectors take many times the room of their compressed files, by which the planner would
    judge them small enough to pass through the driver to every task.
    """
    return rows.hint("merge")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
          factor: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and all are returned if there are fewer than ``k``.
    Components are scaled and rounded down first.  Rows without an id, or whose
    vector is null or holds a null, NaN or infinity, take no part; a vector is
    compared with those of its own length.  Rows that repeat id and vector count once.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), scaled(vector, factor).alias("vector"), is_query.alias("asks")).where(
        "id is not null and size(vector) > 0")
    rows = stored(rows.groupBy("id", "vector").agg(F.max("asks").alias("asks")), "scaled-vectors")
    # One more than k: a query's own row is taken out at the end.
    first = top_n_per_group(rows, ["vector"], [F.col("id")], k + 1)
    asked = rows.where("asks").groupBy("vector").agg(F.lit(True).alias("asked"))
    distinct = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct.join(_shuffled(asked), "vector", "left").select(
        "vector", "ids", F.col("ids")[0].alias("name"), F.coalesce("asked", F.lit(False)).alias("asked")), "distinct-vectors")

    candidates, n_blocks = _blocks(distinct, BLOCK, "vectors", ["vector", "ids"])

    def pairs(asking: DataFrame, columns: list[str]) -> DataFrame:
        queries, n_queries = _blocks(asking, QUERIES, "queries", columns)
        left = candidates.withColumn("queries_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
        right = queries.withColumn("vectors_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        return left.join(_shuffled(right), ["width", "queries_block", "vectors_block"]).select("queries", "vectors")

    asking = distinct.where("asked").select("name", "vector")
    leaders = pairs(asking, ["name", "vector"]).mapInArrow(partial(_leaders, k=k + 1), "query long, score long")
    cutoffs = top_n_per_group(leaders, ["query"], [F.col("score").desc()], k + 1).groupBy("query").agg(
        F.when(F.count(F.lit(1)) > k, F.min("score").cast("double")).otherwise(float("-inf")).alias("cutoff"))
    told = stored(asking.join(_shuffled(cutoffs), F.col("name") == F.col("query")).select("name", "vector", "cutoff"), "cutoffs")
    found = pairs(told, ["name", "vector", "cutoff"]).mapInArrow(_collect, "query long, ids array<long>, score long")
    entries = found.select("query", F.explode("ids").alias("vec_id"), "score")
    best = top_n_per_group(entries, ["query"], [F.col("score").desc(), F.col("vec_id")], k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("best"))
    named = lists.join(_shuffled(distinct.where("asked")), F.col("query") == F.col("name")).select("vector", "best")
    own = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return (rows.where("asks").join(_shuffled(named), "vector").select(F.col("id").alias("query_id"), F.posexplode(own))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"),
                    (-F.col("col.s")).alias("score")))
