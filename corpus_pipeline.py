"""From raw documents to a tokenised training mix, in stages that each write their result.

1. Language: documents without a recognisable language go.
2. Near duplicates: the document with the smallest id of each group stays.
3. Repeated passages: byte strings of 200 bytes that occur twice are cut out.
4. Mix: documents are used as often as the source weights ask for.
5. Tokens: every text is encoded to token ids and checked by decoding them.

A stage takes the documents that the stage before it kept and the folder of the
input tables, and returns documents; the last one returns their tokens.  Further
columns pass through unchanged whatever their names, and an empty table gives an
empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import bpe, language, mixing, repeats, simhash
from carestar.llm.tables import read_table, stored


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on, and all others in one, so that added columns can't replace them."""
    return docs.select(*used, F.struct(*[docs[c] for c in docs.columns if c not in used]).alias("others"))


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; null texts and texts without letters are not.

    Repeated rows are judged alike.
    """
    profiles = language.learn_profiles(docs.where(~language.held_out()))
    found = language.identify_language(_apart(docs, "text"), profiles).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select("text", "others.*").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; repeated rows are duplicates too."""
    return simhash.one_of_each_group(docs, shingle=3, max_distance=2)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that occur twice; their length is counted anew."""
    kept = repeats.remove_repeats(_apart(docs, "doc_id", "text"), length=200, as_text=True)
    return kept.select("doc_id", F.col("kept").alias("text"), "others.*").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources uses it."""
    return mixing.mixture(docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.round_trip(docs, ranks).select(
        "doc_id", "lang", "source", "ids", "n_tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("language", identified),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
