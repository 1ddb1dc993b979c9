"""The text-corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import (alignment, bpe, divergence, language, licences, mixing, passages, quality, repeats, search, simhash,
                          wordpiece)
from carestar.llm.tables import read_table


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.digest(repeats.remove_repeats(docs, length=200))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; four fifths of the labelled ones teach the profiles."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~language.held_out()).select("text", "lang"))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def token_ids(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Each document encoded to byte-level BPE tokens and decoded again, as digests."""
    ranks = bpe.read_ranks(spark, rank_file or default_ranks())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.round_trip(docs, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix by source weights takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.taken_words(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def token_counts(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return wordpiece.count_tokens(docs, bpe.read_ranks(spark, rank_file or default_ranks())).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic quality figures of each document, and whether it is kept."""
    return quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers align in each document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [alignment.read_file(spark, os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.link_figures(read_table(spark, data_dir, "documents"), *files)


def without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    docs = passages.remove_earlier_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50)
    return docs.select("doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of sources differs within each language, and in which words."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents").select("lang", "source", "text"))
