"""Conversations from messages that quote each other.

A quoted line begins with one ``>`` for each level of quotation.  Neighbouring
lines of one level are a passage.  The normalised words of the passage, of its
paragraphs and of its lines are hashed and looked up among what earlier messages
of the same conversation wrote themselves, which tells what a message answers,
also if it quotes only a part.  The quotes themselves are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = r"^[ \t]*((?:>[ \t]*)*)"


def _normal(line: Column) -> Column:
    """The words of a line in lower case, without quotation marks."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))


def quoted_lines(text: Column) -> Column:
    """The lines of a message, each with its level of quotation (0: the message's own) and normalised words."""
    return F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), "\r?\n"),
                       lambda x: F.struct(_level(x).alias("level"), _normal(x).alias("words"), x.alias("line")))


def passages(lines: Column) -> Column:
    """Runs of neighbouring lines of one level, each line's words in a line; lines without words part paragraphs only."""
    none = F.array().cast("array<struct<level:int,words:string>>")

    def joined(done: Column, line: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        same = (F.size(done) > 0) & ((last["level"] == line["level"]) | (line["words"] == ""))
        longer = F.struct(last["level"].alias("level"), F.concat_ws("\n", last["words"], line["words"]).alias("words"))
        fresh = F.struct(line["level"].alias("level"), line["words"].alias("words"))
        return F.when(same, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).when(
            line["words"] == "", done).otherwise(F.concat(done, F.array(fresh)))

    return F.transform(F.aggregate(lines, none, joined), lambda p: F.struct(
        p["level"].alias("level"), F.rtrim(p["words"], F.lit("\n")).alias("words")))


def _parts(words: Column) -> Column:
    """A passage as a whole, its paragraphs and its lines, each as one line of words."""
    parts = F.concat(F.array(words), F.split(words, "\n\n+"), F.split(words, "\n+"))
    return F.array_distinct(F.transform(parts, lambda p: F.regexp_replace(p, "\n+", " ")))


def link_replies(messages: DataFrame, thread: str = "conv_id", turn: str = "turn", author: str = "role",
                 text: str = "text") -> DataFrame:
    """Messages without quotes, each with the turn it answers, in reply order.

    Returns ``conv_id``, ``turn``, ``role``, ``reply_to``, ``n_quotes`` (linked
    passages) and ``text`` (own lines only, outer white space trimmed), sorted so
    that a message stands before its answers and answers to one message stand
    together.  A quoted passage, paragraph or line belongs to the earliest message
    that wrote it as a passage, a paragraph or a line; a message answers the
    latest message it quotes at its lowest linked level.  ``reply_to`` is null without a link to an earlier
    turn.  Every row gives a row; a null text is empty, and rows with a null
    conversation or turn are linked to nothing.
    """
    rows = messages.select(F.col(thread).alias("conv_id"), F.col(turn).alias("turn"), F.col(author).alias("role"),
                           quoted_lines(F.col(text)).alias("lines"))
    own_text = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"))
    rows = rows.select("conv_id", "turn", "role", "lines", own_text.alias("text"))

    runs = passages(F.col("lines"))
    own = F.flatten(F.transform(F.filter(runs, lambda p: p["level"] == 0), lambda p: _parts(p["words"])))
    written = rows.select("conv_id", "turn", F.explode(F.array_distinct(own)).alias("words"))
    # One row for each passage of a conversation, so a common one can't multiply.
    first = written.groupBy("conv_id", F.xxhash64("words").alias("hash"), F.md5("words").alias("check")).agg(
        F.min("turn").alias("original"))

    quoted = F.array_distinct(F.filter(runs, lambda p: p["level"] > 0))
    quotes = rows.select("conv_id", "turn", F.posexplode(quoted).alias("place", "quote")).select(
        "conv_id", "turn", "place", F.col("quote.level").alias("level"), F.explode(_parts(F.col("quote.words"))).alias("words")).select(
        "conv_id", "turn", "place", "level", F.xxhash64("words").alias("hash"), F.md5("words").alias("check"))
    links = quotes.join(first, ["conv_id", "hash", "check"]).where("original < turn")
    # The lowest level comes first, then the latest original.
    answers = links.groupBy("conv_id", "turn").agg(
        F.max_by("original", F.struct(-F.col("level"), "original")).alias("reply_to"),
        F.size(F.collect_set("place")).alias("n_quotes"))
    linked = rows.drop("lines").join(answers, ["conv_id", "turn"], "left")
    return linked.select("conv_id", "turn", "role", "reply_to", F.coalesce("n_quotes", F.lit(0)).cast("long").alias("n_quotes"),
                         "text").orderBy("conv_id", F.col("reply_to").asc_nulls_first(), "turn")
