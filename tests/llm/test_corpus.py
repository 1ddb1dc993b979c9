"""The corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

from carestar.llm import bpe, language, licences, mixing, quality, quotes, repeats, search, simhash, wordpiece

SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string, ids string"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeßé日", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    passage = _words(rng, 80)
    out = [None, "", " \n\t", "x", "a" * 900, "a" * 900, passage, passage + " end", "Start " + passage]
    out += [_words(rng, rng.randint(1, 60)) + passage[rng.randint(0, 90):] + _words(rng, 9) for _ in range(30)]
    return out + [_words(rng, 6000), out[12], "AB CD ef " * 50, "ab cd EF " * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Repeated and null ids, nulls in every column, and names that operators add themselves."""
    rows = [(None if i == 3 else i // 2 * 2 if i in (7, 11) else i, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4],
             "r", None, "i") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_strings_are_removed(docs, texts):
    length, data = 60, [(t or "").encode() for t in texts]
    starts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    expected = Counter()
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[(bytes(b for b, g in zip(t, gone) if not g), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]))] += 1
    got = repeats.remove_repeats(docs, length=length)
    assert Counter((bytes(r["kept"]), r["n_removed"], len(r["spans"])) for r in got.collect()) == expected
    assert set(docs.columns) < set(got.columns)


def test_crowded_neighbourhoods_give_the_same_result(docs, monkeypatch):
    def result():
        return sorted((r["n_bytes"], r["kept_sha256"]) for r in repeats.digest(repeats.remove_repeats(docs, length=60)).collect())
    before = result()
    monkeypatch.setattr(repeats, "CROWDED", 1)
    assert result() == before
    monkeypatch.setattr(repeats, "FINER", 3)
    assert result() == before


def _fingerprint(text):
    words = regex.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    got = simhash.near_duplicates(docs).collect()
    assert Counter(r["fingerprint"] for r in got) == Counter(f"{_fingerprint(t):016x}" for t in texts)
    assert {r["component_id"] for r in got if r["fingerprint"] == "0" * 16} == {0}


@pytest.mark.parametrize("crowded", [4, 256])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(50)}
    for _ in range(400):
        codes.add(rng.choice(sorted(codes)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64)) * (rng.random() < .3))
    codes = sorted(codes)
    group = {c: c for c in codes}

    def root(c):
        while group[c] != c:
            c = group[c]
        return c
    for i, a in enumerate(codes):
        for b in codes[:i]:
            if (a ^ b).bit_count() <= 2:
                group[max(root(a), root(b))] = min(root(a), root(b))
    signed = [c - (1 << 64) * (c >> 63) for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"))
    found = {r["key"]: r["root"] for r in simhash.components(links).collect()}
    ours, theirs = {}, {}
    for c, s in zip(codes, signed):
        ours.setdefault(found.get(s, s), set()).add(c)
        theirs.setdefault(root(c), set()).add(c)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_tokens_equal_the_library_and_decode(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(spark, path)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, special_tokens={},
                              mergeable_ranks={t: r for r, t in bpe.read_tokens(ranks).items()})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted(map(repr, bpe.round_trip(docs, ranks).select(rows[0].__fields__).collect())) == sorted(map(repr, rows))
    expected = Counter((t or "", tuple(known.encode_ordinary(t or ""))) for t in texts)
    assert Counter((r["decoded"], tuple(r["ids"])) for r in rows) == expected
    counted = wordpiece.count_tokens(docs, ranks).collect()
    pieces = set(bpe.read_tokens(ranks).values())

    def greedy(word):
        word, n = b" " + word, 0
        while word:
            word, n = word[next(k for k in range(min(len(word), 130), 0, -1) if word[:k] in pieces):], n + 1
        return n
    assert Counter((r["n_words"], r["n_tokens"]) for r in counted) == Counter(
        (len(w), sum(map(greedy, w))) for w in ((t or "").encode().split() for t in texts))


def test_new_short_pieces_are_read_together(spark, monkeypatch):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, special_tokens={},
                              mergeable_ranks={t: r for r, t in bpe.read_tokens(ranks).items()})
    rng, alone = random.Random(2), []
    texts = ["".join(rng.choices("aeinorstth  é日😀1.\n", k=rng.randrange(200))) for _ in range(400)]
    single = bpe.Transducer.transduce
    monkeypatch.setattr(bpe.Transducer, "transduce", lambda self, piece: alone.append(piece) or single(self, piece))
    for limits in ({}, {"STATES": 500, "KNOWN": 300, "TOGETHER": 7, "LONG_TEXT": 1000}):  # small tables start anew many times
        for name, value in limits.items():
            monkeypatch.setattr(bpe, name, value)
        found = bpe.Transducer(ranks).encode_all(texts, regex.compile(bpe.SPLIT))
        assert [ids.tolist() for ids in found] == [known.encode_ordinary(t) for t in texts]
        assert all(len(piece.decode()) > bpe.SHORT for piece in alone) or limits


def test_streamed_bytes_give_whole_characters():
    data = "aé日😀".encode() + b"\xff" + "é".encode()
    for size in (1, 2, 3):
        stream = bpe.Utf8Stream()
        parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)] + [stream.feed(b"", last=True)]
        assert "".join(parts) == "aé日😀�é"


def test_languages(spark):
    rows = [(i, t, lang, i) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    profiles = language.learn_profiles(labelled)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "Und der Hund"), (5, "and THE dog " * 200_000)], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(odd, profiles).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert (got[4][0], got[5][0]) == ("de", "en") and 0 < got[4][1] <= 1
    assert language.learn_profiles(labelled.limit(0)) == {}
    assert language.identify_language(odd, {}).where("lang_pred = 'und'").count() == 5


def test_base_figures_and_verdicts(spark, docs, texts):
    def figures(text):
        words = regex.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        return len(words), sum(map(len, words)), len(again)
    rows = quality.judge(docs).collect()
    assert Counter((r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in rows) == Counter(map(figures, texts))
    assert not any(r["kept"] and r["base_failed"] for r in rows)
    # every word follows every other, so the probabilities after each sum to one
    pairs, counts = np.unique(quality.word_pairs(b"a a b a c b b c c a b a b".split())[1:], return_counts=True)
    model = quality.pair_model(spark.createDataFrame(list(zip(pairs.tolist(), counts.tolist())), "pair long, count long"))
    sums = model.groupBy(F.shiftright("pair", 32)).agg(F.sum(F.exp("seen"))).collect()
    assert len(sums) == 3 and all(abs(r[1] - 1) < 1e-9 for r in sums)


def test_shuffled_words_are_not_kept(spark):
    # made-up prose of set phrases, and the same words out of order
    rng = random.Random(3)
    names = iter([f"w{i}" for i in range(2000)])
    phrases = [[next(names) for _ in range(8)] for _ in range(200)]
    prose = [[w for p in rng.sample(phrases, 12) for w in p] for _ in range(400)]
    senseless = [rng.sample(words, len(words)) for words in prose[:20]]
    rows = [(i, "en", " ".join(words)) for i, words in enumerate(prose + senseless)]
    got = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert all(got[i] for i in range(400)) and not any(got[i] for i in range(400, 420))


def test_mix_follows_weights_and_limits(spark, docs):
    rows = [(i, f"s{i % 3}", "w " * (50 + i % 7)) for i in range(3000)] + [(9000, None, "w " * 90), (9001, "s0", None)]
    rows = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.taken_words(rows).collect()
    assert got and sorted(got) == sorted(mixing.taken_words(rows).collect())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    sums = {r["target"]: 0 for r in got}
    for r in got:
        sums[r["target"]] += r["taken"]
    assert all(abs(taken - target) <= max(400, target / 50) for target, taken in sums.items())
    assert abs(sum(sums) - 1.5 * sum(r["size"] for r in got)) < 1
    assert mixing.mixture(docs).columns == docs.columns
    assert mixing.taken_words(rows.limit(0)).count() == 0


def test_top_k(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)).round(1)
    vectors[50:120] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [1.0, None] * 3), (920, [float("nan")] * 6), (930, [float("inf")] * 6), (940, []), (950, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [int(j) for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        expected += [(q, i + 1, j, int(scores[j])) for i, j in enumerate(best)]
    got = [tuple(r) for r in search.top_k(frame, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == expected


def test_vectors_are_not_broadcast(spark, capsys):
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    search.top_k(frame, F.col("vec_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_quotes_link_replies(spark):
    # made-up mails
    rows = [("c", 0, "a", "Shall we meet?\nOn Monday."), ("c", 1, "b", "> Shall we meet?\n> On Monday.\nYes."),
            ("c", 2, "a", "> > shall we  meet?\n> Yes.\nGood."), ("c", 3, "b", "> On Monday.\nor Tuesday"), ("c", 4, None, None),
            (None, 5, "a", "> Yes.")]
    got = quotes.link_replies(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert {r["turn"]: (r["reply_to"], r["text"]) for r in got} == {
        0: (None, "Shall we meet?\nOn Monday."), 1: (0, "Yes."), 2: (1, "Good."), 3: (0, "or Tuesday"), 4: (None, ""), 5: (None, "")}


def test_partial_quotes_link_replies(spark):
    # made-up mails
    rows = [("c", 0, "Hello all.\nThe room is booked.\nBring the plans.\n\nLunch is at\nnoon in the hall."), ("c", 1, "Fine."),
            ("c", 2, "> The room is booked.\n> Bring the plans.\nWhich ones?"), ("c", 3, "> Lunch is at noon\n> in the hall.\nGood."),
            ("c", 4, "> Which ones?\n> Not written by anyone.\nAll."), ("c", 5, "> Not written either.\nNo.")]
    mails = spark.createDataFrame(rows, "conv_id string, turn int, text string").withColumn("role", F.lit("a"))
    got = {r["turn"]: (r["reply_to"], r["n_quotes"]) for r in quotes.link_replies(mails).collect()}
    assert got == {0: (None, 0), 1: (None, 0), 2: (0, 1), 3: (0, 1), 4: (2, 1), 5: (None, 0)}


def test_licence_notices(spark):
    rows = [(1, "Hello.\nReleased under the MIT License.\nBye"), (2, "licensed under the apache license version 2.0"), (3, None),
            (4, ""), (5, "The licence of this work is unclear."), (6, "Released under  the **MIT** License")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"], round(r["dice"], 2)) for r in got) == [(1, "MIT", 1.0), (2, "Apache-2.0", 1.0), (6, "MIT", 1.0)]


def test_full_licence_texts_and_headers(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details."""
    full = {f.stem: f.read_text(encoding="utf-8") for f in licences.TEXTS.glob("*.txt")}
    rows = [("GPL-3.0-or-later", gpl + "\nimport os")] + [(k, f"Copyright 2021 Jane Doe\n\n{t}\nThe end.") for k, t in full.items()]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only"} <= set(full)
    longest = {r["doc_id"]: r["licence"] for r in sorted(got, key=lambda r: len(r["passage"]))}
    assert longest == {k: k for k, _ in rows}


def test_notices_within_longer_lines(spark):
    # made-up texts
    rows = [(1, "(c) 2021 Jane Doe. All code released under the MIT License."),
            (2, "word " * 3000 + "Licensed under CC BY 4.0. " + "more " * 3000 + "Released under the MIT License. Released under the MIT License.")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"], r["passage"]) for r in got) == [
        (1, "MIT", "released under the MIT License."), (2, "CC-BY-4.0", "Licensed under CC BY 4.0."),
        (2, "MIT", "Released under the MIT License."), (2, "MIT", "Released under the MIT License.")]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == simhash.near_duplicates(none).count() == quality.judge(none).count() == 0


def test_common_split_finds_the_same_pieces():
    rng, full = random.Random(1), regex.compile(bpe.SPLIT)
    common = [chr(c) for c in range(256) if not bpe.UNCOMMON.search(chr(c))]
    texts = ["".join(rng.choices([*common, *" '_  strevmd\n" * 9], k=30)) for _ in range(5000)] + [a + b for a in common for b in common]
    assert all(full.findall(t) == bpe.COMMON_SPLIT.findall(t) for t in texts)
    assert all(bpe.UNCOMMON.search(c) for c in "²½\x1f日Ā")
