"""Quality rules: basic checks and the perplexity of a language model of words.

The model is a modified Kneser-Ney model of word pairs.  It grows with the corpus
and is never held in one place: Spark counts the pairs of all texts, and joins give
each its probability.  Tasks number the pairs of a block of documents, so a pair is
counted and looked up once for each block.  A text whose perplexity lies far above
the usual range of its language is rejected as noise.  A low one is no fault: it
shows that other texts say the same.  Repetition within a text fails the base checks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from carestar.llm.tables import extended, stored, unpacked

SPACES = " \t\n\v\f\r"
MARKS = "#*$%&|<>"
# The usual range of log perplexity reaches this many quartile distances beyond the upper quartile.
REACH = 2.0
# A short text strays further from the usual: by this over the root of its words.
STRAY = 4.0
# Words of documents in a block, and documents or word pairs that tasks pass on at once.
BLOCK_WORDS, ROWS, ROW_PAIRS = 8_000_000, 500, 10_000
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def word_pairs(words: list[bytes]) -> np.ndarray:
    """Each word with the one before it, as one number of two 32-bit hashes; 0 stands before the first."""
    codes = np.fromiter(map(crc32, words), np.int64, len(words))
    return np.append(0, codes)[:-1] << 32 | codes


def _block(number: int, docs: list[pa.RecordBatch], pairs: list[np.ndarray], times: list[np.ndarray],
           fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The documents of a block with the places of their pairs, then rows that list the block's pairs."""
    known, places = np.unique(np.concatenate(pairs), return_inverse=True)
    counts = np.bincount(places, np.concatenate(times), len(known)).astype(np.int64)
    ends, at = np.append(0, np.cumsum([len(x) for x in pairs])), 0

    def batch(n: int, values: dict[str, pa.Array]) -> pa.RecordBatch:
        values["block"] = pa.array([number] * n, pa.int64())
        return pa.record_batch([values.get(f.name, pa.nulls(n, f.type)) for f in fields], names=fields.names)

    for part in docs:
        start, stop = ends[at], ends[at + part.num_rows]
        cuts = pa.array(ends[at:at + part.num_rows + 1] - start, pa.int32())
        lists = {"places": places[start:stop], "times": np.concatenate(times[at:at + part.num_rows])}
        yield batch(part.num_rows, dict(zip(part.schema.names, part.columns)) | {
            name: pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for name, x in lists.items()})
        at += part.num_rows
    for first in range(0, len(known), ROW_PAIRS):
        part = slice(first, first + ROW_PAIRS)
        yield batch(1, {"first": pa.array([first], pa.int32()), "pairs": pa.array([known[part]], pa.list_(pa.int64())),
                        "counts": pa.array([counts[part]], pa.list_(pa.int64()))})


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The base figures of each document, and the word pairs of all in blocks."""
    number, fields = TaskContext.get().partitionId() << 32, None
    docs, pairs, times, held = [], [], [], 0
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch, figures = whole.slice(at, ROWS), []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = text.encode().split()
                figures.append(base_figures(text, words))
                found, repeats = np.unique(word_pairs(words), return_counts=True)
                pairs.append(found)
                times.append(repeats)
                held += len(words)
            row = batch.column("row")
            docs.append(pa.record_batch([row, *(pa.array(c, pa.int64()) for c in zip(*figures))], names=["row", *BASE]))
            fields = fields or pa.schema([*docs[0].schema, ("block", pa.int64()), ("first", pa.int32()), ("places", pa.list_(pa.int32())),
                                          ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
            if held >= BLOCK_WORDS:
                yield from _block(number, docs, pairs, times, fields)
                number, docs, pairs, times, held = number + 1, [], [], [], 0
    if docs:
        yield from _block(number, docs, pairs, times, fields)


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of one, two, and three or more, by how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(1, n or 0) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(cut, .1), top) for cut, top in ((1 - 2 * y * n2 / n1, .9), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.9))]


def _kinds(count: str) -> list[Column]:
    """How many counts are one, two, and three or more."""
    return [F.count_if(F.col(count) == 1).alias("ones"), F.count_if(F.col(count) == 2).alias("twos"), F.count_if(F.col(count) > 2).alias("more")]


def _taken(cuts: list[float]) -> Column:
    return F.col("ones") * cuts[0] + F.col("twos") * cuts[1] + F.col("more") * cuts[2]


def _cut(count: str, cuts: list[float]) -> Column:
    return F.when(F.col(count) == 1, cuts[0]).when(F.col(count) == 2, cuts[1]).otherwise(cuts[2])


def _numbers_of(rows: DataFrame, count: str) -> DataFrame:
    return rows.agg(*[F.count_if(F.col(count) == i).alias(f"n{i}") for i in range(1, 5)], *_kinds(count),
                    F.sum(count).alias("total"), F.count(F.lit(1)).alias("rows"))


def pair_model(counts: DataFrame) -> DataFrame:
    """The log probability of the second word of each pair after the first.

    ``counts`` has each ``pair`` of the corpus once with its ``count``.  ``seen`` is the
    log probability in the model of all texts, ``unseen`` the one of a pair that no
    text holds: then only the words that the second one follows elsewhere speak for it.
    """
    before, word = F.shiftright("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    words = stored(counts.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("heads")), "word-heads")
    top, low = _numbers_of(counts, "count").first(), _numbers_of(words, "heads").first()
    cuts, low_cuts = (discounts(*n[:4]) for n in (top, low))
    spare = sum(n * cut for n, cut in zip(low[4:7], low_cuts)) / max(1, low["rows"])
    shares = words.select("word", ((F.col("heads") - _cut("heads", low_cuts) + spare) / F.lit(float(low["total"] or 1))).alias("share"))
    histories = counts.groupBy(before.alias("before")).agg(F.sum("count").alias("total"), *_kinds("count")).select(
        "before", "total", (_taken(cuts) / F.col("total")).alias("left"))
    unseen = F.col("left") * F.col("share")
    return (counts.join(histories, before == F.col("before")).join(shares, word == F.col("word"))
            .select("pair", "count", F.log((F.col("count") - _cut("count", cuts)) / F.col("total") + unseen).alias("seen"), F.log(unseen).alias("unseen")))


def _scored(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block with their log perplexity.  Pairs that only the text itself holds count as unseen."""
    counts, seen, unseen = np.zeros((3, known.num_rows))
    if known.num_rows:
        for values, name in ((counts, "count"), (seen, "seen"), (unseen, "unseen")):
            values[known["place"].to_numpy()] = known[name].to_numpy()
    parts = []
    for batch in docs.to_batches():
        places, times = (batch.column(n).flatten().to_numpy() for n in ("places", "times"))
        of = np.repeat(np.arange(batch.num_rows), batch.column("places").value_lengths().to_numpy())
        logs = np.where(counts[places] > times, seen[places], unseen[places])
        total = np.bincount(of, logs * times, batch.num_rows)
        names = ["row", *BASE]
        parts.append(pa.record_batch([*(batch.column(n) for n in names), pa.array(-total / np.maximum(1, batch.column("n_words").to_numpy()))],
                                     names=[*names, "log_perplexity"]))
    return pa.Table.from_batches(parts)


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    group = ids
    for i in range(1, window):  # windows of i + 1 words, numbered anew each time
        group = np.unique(group[:-1] * len(numbers) + ids[i:], return_inverse=True)[1]
    twice = np.bincount(group)[group] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:len(twice)] += twice
    edge[window:] -= twice
    return int((np.cumsum(edge)[:-1] > 0).sum())


def base_figures(text: str, words: list[bytes]) -> list[int]:
    """Words, characters in words, marks, repeated lines and repeated words of a text."""
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            again += line in seen
            seen.add(line)
    return [len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, MARKS)), again, repeated_words(words)]


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", reach: float = REACH, with_text: bool = True) -> DataFrame:
    """``docs`` with the base figures, ``log_perplexity``, ``base_failed`` and ``kept``.

    A text fails the base checks with fewer than ten words, or if over a fifth
    of its words are repeated; a null text has no words.  Of the others, those
    are kept whose log perplexity per word is not unusual for their language
    (null is one): up to ``reach`` quartile distances beyond the upper quartile,
    and a little more for short texts.  Existing columns of these names are replaced.
    The texts themselves are left out unless ``with_text``, which saves storing them.
    """
    judged = docs if with_text else docs.drop(text)
    added = [*(StructField(c, LongType()) for c in BASE), StructField("log_perplexity", DoubleType())]
    rows = docs.select(F.struct(*[docs[c] for c in judged.columns]).alias("row"), docs[text].cast("string").alias("text"))
    lists = [("places", IntegerType()), ("times", IntegerType()), ("pairs", LongType()), ("counts", LongType())]
    blocks = StructType([StructField("row", judged.schema), *added[:-1], StructField("block", LongType()), StructField("first", IntegerType()),
                         *(StructField(name, ArrayType(kind)) for name, kind in lists)])
    measured = stored(rows.mapInArrow(_measured, blocks), "word-pairs")
    listed = measured.where("first is not null").select("block", "first", F.posexplode(F.arrays_zip("pairs", "counts")).alias("pos", "p")).select(
        "block", (F.col("first") + F.col("pos")).alias("place"), F.col("p.pairs").alias("pair"), F.col("p.counts").alias("held"))
    model = pair_model(stored(listed.groupBy("pair").agg(F.sum("held").alias("count")), "pair-counts"))
    known = listed.join(model, "pair").select(F.col("block").alias("in_block"), "place", "count", F.col("seen").cast("float"), F.col("unseen").cast("float"))
    texts = measured.where("first is null").select("row", *BASE, "block", "places", "times")
    scored = texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(_scored, extended(judged, added)).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    scored = stored(scored.withColumn("_lang", F.col("row")[lang]), "quality-figures")
    ends = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    bands = scored.where("not base_failed").groupBy(F.col("_lang").alias("band_lang")).agg(ends.alias("q"))
    wide = reach * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.02))
    bands = bands.select("band_lang", (F.col("q")[1] + wide).alias("high"))
    joined = scored.join(bands, scored["_lang"].eqNullSafe(bands["band_lang"]), "left")
    stray = STRAY / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    kept = ~F.col("base_failed") & (F.col("log_perplexity") <= F.col("high") + stray)
    return unpacked(joined.withColumn("kept", F.coalesce(kept, F.lit(False))), judged,
                    [f.name for f in added] + ["base_failed", "kept"])
