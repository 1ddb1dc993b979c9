"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams in order.  A text
is given the language whose profile has the text's own most frequent n-grams at
the nearest places: the distances between places are summed, and an n-gram that
the profile lacks counts as the longest one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from carestar.llm.tables import extended, packed, unpacked
from carestar.operators.ranking import top_n_per_group

UNKNOWN = "und"
# N-grams in a profile.
PLACES = 400
# Characters counted at a time, and n-grams a task holds before it hands over its counts.
PART = 1 << 20
HELD = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(sys.maxunicode + 1, np.int64)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            out[point] = ord(char.lower()[0])
    return out


def grams(text: str) -> np.ndarray:
    """The n-grams of one to three letters in a text's words, each as one number.

    Words are runs of letters with a blank on either side; no n-gram crosses words.
    """
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    letters = _letters()[points]
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    one, two, three = letters, letters[1:] << 21, letters[2:] << 42
    pairs = one[:-1] | two
    triples = (pairs[:-1] | three)[one[1:-1] != 0]
    return np.concatenate([one[one != 0], pairs, triples])


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and how often each occurs, without limit on the text's length."""
    if len(text) <= PART:
        return np.unique(grams(text), return_counts=True)
    return _added([np.unique(grams(text[at:at + PART]), return_counts=True) for at in range(0, len(text), PART)])


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return found, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, added up over as much of a task as memory allows."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def handed_over() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            found, n = _added(parts)
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                                  names=["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            joined = " ".join(own)
            parts = held.setdefault(lang, [])
            parts.extend(np.unique(grams(joined[at:at + PART]), return_counts=True) for at in range(0, len(joined), PART))
            held[lang] = [_added(parts)]
        if sum(len(g) for parts in held.values() for g, _ in parts) > HELD:
            yield from handed_over()
    yield from handed_over()


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", places: int = PLACES) -> dict[str, list[int]]:
    """The ``places`` most frequent n-grams of every language, most frequent first.

    All rows with a text and a language count.  The result has at most
    ``places`` numbers per language.  No such rows give no profiles.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = top_n_per_group(counts, ["lang"], [F.col("n").desc(), F.col("gram")], places, "place")
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Profiles as one sorted list of n-grams with the place of each in every language."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.longest = max(map(len, profiles.values()), default=1)
        self.grams = np.unique(np.array([g for own in profiles.values() for g in own], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        for i, lang in enumerate(self.langs):
            own = np.array(profiles[lang], np.int64)
            self.places[np.searchsorted(self.grams, own), i] = np.arange(len(own))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1."""
        found, n = _counts(text) if text else (np.empty(0, np.int64), None)
        if not len(found) or not self.langs or not (found >> 21).any() or not (found & ((1 << 21) - 1)).any():
            return UNKNOWN, 0.0
        own = found[np.lexsort((found, -n))[:self.longest]]
        at = np.searchsorted(self.grams, own)
        at[at < len(self.grams)] = np.where(self.grams[at[at < len(self.grams)]] == own[at < len(self.grams)],
                                            at[at < len(self.grams)], len(self.grams))
        places = self.places[at]
        distance = np.where(places < 0, self.longest, np.abs(places - np.arange(len(own))[:, None])).sum(0)
        best = int(distance.argmin())
        return self.langs[best], 1 - float(distance[best]) / (self.longest * len(own))


def _predict(batches: Iterator[pa.RecordBatch], profiles: dict[str, list[int]]) -> Iterator[pa.RecordBatch]:
    model = Profiles(profiles)
    for batch in batches:
        found = [model.predict(t.as_py()) for t in batch.column("text")]
        yield pa.record_batch([batch.column("row"), pa.array([f[0] for f in found], pa.string()),
                               pa.array([f[1] for f in found], pa.float64())], names=["row", "lang_pred", "score"])


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with the nearest language of each whole text in ``lang_pred`` and its nearness in ``score``.

    A null text, or one without a letter, is ``und`` with score 0.  Ties go to
    the language that is first in the alphabet.  Existing columns of these
    names are replaced.
    """
    rows = packed(docs).withColumn("text", F.col("row")[text].cast("string"))
    out = rows.mapInArrow(partial(_predict, profiles=profiles), extended(
        docs, [StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    return unpacked(out, docs, ["lang_pred", "score"])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of all ids by their CRC-32, and null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))
