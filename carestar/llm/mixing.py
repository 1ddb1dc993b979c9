"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equal size.  Slot ``i`` stands at the fractional
part of ``i`` times the golden ratio, a sequence that fills the unit interval
evenly from the start, and belongs to the source whose share of the targets
covers that point.  So any stretch of the mix has about the right shares.

The documents of a source, shuffled by a hash and laid end to end, are cut into
blocks of the slots' size.  The source's first slot takes its first block, and
so on; after the last document the source starts again, twice at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.tables import WORD, packed, stored, unpacked

GOLDEN = 0.6180339887498949
# Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Size of the mix as a part of all sizes, and uses of a document at most.
PORTION, USES = 1.5, 2
# Equal cells of the unit interval in which points and shares are matched.
CELLS = 4096
# Rows that a running sum takes in one task.
RUN = 4096


def words(text: str = "text") -> Column:
    """Number of words in a text; a null has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _key(doc_id: Column, text: Column) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(F.lit("shuffle"), doc_id, text)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, portion: float = PORTION, uses: int = USES) -> DataFrame:
    """Target size of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  ``portion`` of all sizes is shared out by
    weight; a source stops at ``uses`` times its size, and what is left over is
    shared again by the others.  That is the same as one level that all sources
    rise to by weight until they stop.  The level lies where the sources that
    stop before it and the weights of the rest add up to the whole.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select("source", "source_size", F.get(weight, place % len(weights)).alias("weight"))
    stop = (uses * F.col("source_size")).cast("double")
    by_level = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    stopped = F.coalesce(F.sum("stop").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rising = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (portion * F.sum("source_size").over(whole) - F.col("stopped")) / F.col("rising")
    found = (ranked.withColumn("stop", stop).withColumn("stopped", stopped).withColumn("rising", rising)
             .withColumn("level", level)
             .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))).over(whole)))
    return found.select("source", "source_size", F.coalesce(F.least("stop", F.col("level") * F.col("weight")), "stop")
                        .alias("target"))


def _running(df: DataFrame, group: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over a group's earlier rows.

    A group is summed in its parts, which are bounded, and each part starts from
    the sum of the parts before it, so no group meets in one task.
    """
    sums = df.groupBy(*group, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    own = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    keys = group + [part]
    sums = sums.select(*[F.col(c).alias(f"_{c}") for c in keys], "_before")
    found = df.withColumn(name, F.coalesce(F.sum(value).over(own), F.lit(0)))
    return (found.join(sums, [found[c].eqNullSafe(sums[f"_{c}"]) for c in keys])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before", *[f"_{c}" for c in keys]))


def schedule(goals: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``source`` and ``block``, the number of its block within the source."""
    total = goals.agg(F.sum("target")).first()[0] or 0
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    upper = F.sum("target").over(in_order) / (total or 1)
    shares = goals.where("target > 0").withColumn("upper", upper).withColumn(
        "lower", F.lag("upper", 1, 0.0).over(in_order)).withColumn(
        "upper", F.when(F.lead("upper").over(in_order).isNull(), F.lit(1.0)).otherwise(F.col("upper")))
    cells = F.sequence(F.floor(F.col("lower") * CELLS), F.least(F.floor(F.col("upper") * CELLS), F.lit(CELLS - 1).cast("long")))
    shares = shares.select("source", "lower", "upper", F.explode(cells).alias("cell"))
    slots = (goals.sparkSession.range(int(-(-total // block))).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") * GOLDEN) % 1)
             .withColumn("cell", F.floor(F.col("point") * CELLS)).join(shares, "cell")
             .where("lower <= point and point < upper")
             .select("slot", "source", F.floor(F.col("slot") / RUN).alias("run"), F.lit(1).alias("one")))
    return _running(slots, ["source"], "run", ["slot"], "one", "block").select("slot", "source", "block")


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", block: int = 128,
        weights: tuple[int, ...] = WEIGHTS, portion: float = PORTION, uses: int = USES) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents fill which slot of the mix.

    Returns the documents (``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, one row for each row of ``docs``) and the pieces (``doc_id``,
    ``key``, ``slot``, ``use``, ``words``).  Null texts have size 0 and are in
    no slot; a null source is a source.  Rows that repeat an id are documents of
    their own with equal ``key`` only if they repeat the text too.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), words(text).alias("size"),
                        _key(F.col(doc_id), F.col(text)).alias("key"))
    sized = stored(sized, "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    goals = stored(targets(totals.select("source", "source_size"), weights, portion, uses), "targets")
    parts = max(1, sized.count() // RUN)
    laid = sized.where("size > 0").withColumn("part", F.pmod(F.col("key"), F.lit(parts)))
    laid = _running(laid, ["source"], "part", ["key", "doc_id"], "size", "start")
    known = goals.select(F.col("source").alias("_source"), "source_size", "target")
    laid = laid.join(known, laid["source"].eqNullSafe(known["_source"])).drop("_source")
    laid = (laid.withColumn("use", F.explode(F.sequence(F.lit(0), F.lit(uses - 1))))
            .withColumn("start", F.col("start") + F.col("use") * F.col("source_size"))
            .withColumn("end", F.col("start") + F.col("size"))
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))))
    slots = schedule(goals, block).select("slot", F.col("source").alias("_source"), F.col("block").alias("_block"))
    pieces = laid.join(slots, laid["source"].eqNullSafe(slots["_source"]) & (laid["block"] == slots["_block"]))
    covered = F.least("end", (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    pieces = pieces.select("doc_id", "key", "slot", "use", covered.alias("words"))
    documents = sized.join(known, sized["source"].eqNullSafe(known["_source"])).drop("_source")
    return documents, pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    One row per row of ``docs``: ``doc_id``, ``key``, ``size``, ``source_size``,
    ``target`` (both of its source) and ``taken``.
    """
    documents, pieces = mix(docs, **options)
    sums = pieces.groupBy("doc_id", "key").agg(F.sum("words").alias("taken"))
    rows = documents.groupBy("doc_id", "key").agg(F.count(F.lit(1)).alias("rows"))
    each = rows.join(sums, rows["doc_id"].eqNullSafe(sums["doc_id"]) & (rows["key"] == sums["key"])).select(
        rows["doc_id"].alias("_doc_id"), rows["key"].alias("_key"), F.floor(F.col("taken") / F.col("rows")).alias("taken"))
    return documents.join(each, documents["doc_id"].eqNullSafe(each["_doc_id"]) & (documents["key"] == each["_key"]), "left").select(
        "doc_id", "key", "size", "source_size", F.col("target").cast("double").alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixture(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them.

    Blocks end within documents, but the blocks of a source follow one another,
    so at most one document of each source is used in part; it is kept whole.
    """
    taken = taken_words(docs, doc_id=doc_id, source=source, text=text, **options).where("taken > 0").select(
        "key", F.ceil(F.col("taken") / F.col("size")).alias("uses")).groupBy("key").agg(F.max("uses").alias("uses"))
    rows = packed(docs).withColumn("key", _key(F.col("row")[doc_id], F.col("row")[text]))
    used = rows.join(taken, "key").withColumn("use", F.explode(F.sequence(F.lit(1).cast("long"), "uses")))
    return unpacked(used, docs, [])
