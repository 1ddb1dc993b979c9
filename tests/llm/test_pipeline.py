"""The stages from documents to tokens, on made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept string, score string, lang_pred string, spans string, key string, row string, fingerprint string")
EXTRA = ("k", "s", "l", "p", "y", "r", "f")


def _text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *EXTRA) for i, t, s in rows], SCHEMA)


def test_documents_without_language_go_and_columns_stay(spark):
    rows = [(i, _text(i), "a") for i in range(20)] + [(3, _text(3), None), (None, _text(50), "b"), (30, None, "a"), (31, "12 %", "a"), (32, "", "a")]
    docs = _docs(spark, rows)
    kept = pipeline.identified(spark, docs, "")
    assert Counter(kept.collect()) == Counter(r for r in docs.collect() if r["doc_id"] not in (30, 31, 32))
    assert kept.columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    same, other = _text(1), _text(2)
    rows = [(1, same, "a"), (1, same, "a"), (2, same, "b"), (None, same, "a"), (None, same, None),  # one text five times
            (1, other, "a"), (None, _text(3), "a"), (None, _text(3), "a"), (7, _text(4), "a"), (5, _text(4).upper(), "a")]
    docs = _docs(spark, rows).repartition(3)
    kept = pipeline.one_of_each(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(1, same), (1, other), (0, _text(3)), (5, _text(4).upper())])
    assert kept.columns == docs.columns and {r[5:] for r in kept.collect()} == {EXTRA}


def test_repeated_passages_go_and_columns_stay(spark):
    passage = _text(9, 80)
    docs = _docs(spark, [(1, "A " + passage + " B", "a"), (None, "C " + passage + " D", "a"), (3, None, None), (4, "short", "a")])
    kept = pipeline.without_repeats(spark, docs, "")
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts == {1: "AB", None: "CD", 3: "", 4: "short"}
    assert kept.columns == docs.columns and {r[5:] for r in kept.collect()} == {EXTRA}


@pytest.mark.parametrize("rows", [0, 40])
def test_all_stages(spark, scratch, rows):
    texts = [(i if i % 9 else None, _text(i % 30), ["a", "b", None][i % 3]) for i in range(rows)]
    _docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    out = pipeline.run(spark, scratch).collect()
    assert all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in out)
    assert bool(out) == bool(rows)
