"""How far the word use of sources differs within a language.

Terms are counted in one pass: each task fills a block in memory with the postings
of its documents, and when the block is full it hands it on as a run in term order
and starts a new one.  Spark deals the runs to shards by language and term and
merges them there, so a shard meets all postings of a term together and sums them
into its frequencies.

Two sources of a language are compared over all of its kept terms, most of which
most sources never use.  The comparison therefore starts from the value it would
have if neither source used any term, and each term that is used corrects it.

A share p is 1 + floor(10^9 * (count + 2) / (N + 2 * V)), with N all occurrences of
kept terms and V the number of kept terms; two shares differ by
floor((p - q)^2 / (p + q)).  All of it is computed in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.tables import stored

# Terms consist of ASCII letters, lower-cased, and characters outside ASCII; the other bytes part them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Postings that a block holds before it is handed on.
BLOCK_POSTINGS = 500_000
# Postings handed on at a time.
ROWS = 50_000
ONE = 1_000_000_000
POSTINGS = "lang string, term string, source string, occurrences long, documents long"


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The postings of a full block in term order."""
    postings = sorted((lang.encode(), term, source.encode(), n, documents[term])
                      for (lang, source), (occurrences, documents) in block.items() for term, n in occurrences.items())
    for at in range(0, len(postings), ROWS):
        columns = list(zip(*postings[at:at + ROWS]))
        yield pa.record_batch([*[pa.array(c, pa.binary()).cast(pa.string()) for c in columns[:3]],
                               *[pa.array(c, pa.int64()) for c in columns[3:]]],
                              names=["lang", "term", "source", "occurrences", "documents"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)):
                terms = text.encode().translate(LETTERS).split()
                occurrences, documents = block.setdefault((lang, source), (Counter(), Counter()))
                held -= len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                held += len(occurrences)
                if held >= BLOCK_POSTINGS:
                    yield from _run(block)
                    block, held = {}, 0
    yield from _run(block)


def term_frequencies(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """The terms that at least ``min_docs`` documents of their language hold.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls are empty strings.
    Returns ``lang``, ``term``, its ``count`` in the language and ``sources``, a list
    of each ``source`` that uses it with its ``count``.
    """
    runs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
                       ).mapInArrow(_index, POSTINGS)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    of_source = merged.groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("count"), F.sum("documents").alias("documents"))
    return (of_source.groupBy("lang", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"),
                 F.collect_list(F.struct("source", "count")).alias("sources"))
            .where(F.col("documents") >= min_docs).drop("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths."""
    wide = "decimal(38,0)"
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(ONE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, F.greatest(total + 2 * terms, F.lit(1)).cast(wide))


def difference(p: Column, q: Column) -> Column:
    """How much two shares differ; at most the larger of them."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Which sources of a language differ, and by which terms.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls are empty strings, and
    repeated rows count as often as they stand there.  For each language and source
    that occurs, also without any term, the result has

    * ``part`` = ``pair``: each other source of the language as ``item``, with the
      summed difference over all kept terms as ``value`` (0 if there are none);
    * ``part`` = ``term``: the ``top`` terms that the source uses more than its
      language does, by the difference between the two.

    ``rank`` counts from 1 in each part, by falling value, then by item.
    """
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    terms = stored(term_frequencies(docs, min_docs), "term-frequencies")
    used = terms.select("lang", "term", F.col("count").alias("lang_count"), F.explode("sources").alias("s")).select(
        "lang", "term", "lang_count", F.col("s.source").alias("source"), F.col("s.count").alias("count"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    known = groups.join(languages, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    none = share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))
    known = stored(known.withColumn("none", none), "sources")  # a row for each source

    shares = used.join(known, ["lang", "source"]).select(
        "lang", "term", "source", "none", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"))
    by_term = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           difference(F.col("p"), F.col("q")).alias("value"))

    # Values of pairs: as if no term were used, then corrections.
    one, other = (known.select("lang", F.col("source").alias(s), F.col("none").alias(n), *more)
                  for s, n, more in (("source", "p0", ["terms"]), ("item", "q0", [])))
    pairs = one.join(other, "lang").where("source <> item")
    unused = pairs.select("lang", "source", "item", (F.col("terms") * difference(F.col("p0"), F.col("q0"))).alias("value"))
    # - a term that one of them uses, as if the other did not; terms of equal share are corrected together
    alike = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("n"))
    single = alike.join(pairs, ["lang", "source"]).select(
        "lang", "source", "item",
        (F.col("n") * (difference(F.col("p"), F.col("q0")) - difference(F.col("p0"), F.col("q0")))).alias("value"))
    single = single.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # - a term that both use
    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("users"))
    both = users.select("lang", "users", F.explode("users").alias("a")).select("lang", "a", F.explode("users").alias("b")).where(
        "a.source < b.source")
    p, p0, q, q0 = (F.col(c) for c in ("a.p", "a.none", "b.p", "b.none"))
    both = both.select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"),
                       (difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0)).alias("value"))
    both = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    halves = single.unionByName(both)
    turned = halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    by_pair = (unused.unionByName(halves).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
               .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    ranked = by_term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.unionByName(by_pair.withColumn("rank", F.row_number().over(order)))
