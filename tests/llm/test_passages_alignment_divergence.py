"""Repeated passages, aligned tokenizers and diverging sources against brute force on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers

from carestar.llm import alignment, divergence, passages

SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string, spans string, name string"


def _phrase(rng, n, letters="abé"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, shared passages in changing surroundings, odd ids and odd texts."""
    rng = random.Random(3)
    shared = [_phrase(rng, 40) for _ in range(4)]
    texts = [None, "", " \n\t", "x", "a " * 300, "a " * 90 + "b", "A\u0085b c\x0bd"]
    texts += [_phrase(rng, rng.randint(0, 25)) + " " + shared[i % 4][rng.randint(0, 40):] + "\n" + _phrase(rng, 9) for i in range(40)]
    texts += [shared[0], shared[0], shared[1] + "  " + shared[2], shared[2] + " " + shared[1], _phrase(rng, 30_000)]
    ids = rng.sample(range(1000), len(texts))
    ids[9], ids[12], ids[13] = None, None, ids[14]
    out = [(i, t, [None, "en", "de"][k % 3], [None, "", "s1", "s2", "é"][k % 5], "r", None, "s", "n") for k, (i, t) in enumerate(zip(ids, texts))]
    return out + out[20:24]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _without_earlier(rows, window):
    order = [(1 << 63) if r[0] is None else r[0] for r in rows]
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    first = {}
    for at, ws in zip(order, words):
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i:i + window])
            first[key] = min(at, first.get(key, at))
    for row, at, ws in zip(rows, order, words):
        gone = {j for i in range(len(ws) - window + 1) if first[tuple(ws[i:i + window])] < at for j in range(i, i + window)}
        yield row[0], len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone)


@pytest.mark.parametrize("crowded", [1, 3, 5000])
def test_words_of_earlier_documents_are_removed(docs, rows, crowded):
    got = passages.remove_earlier_passages(docs, window=12, crowded=crowded)
    found = Counter((r["doc_id"], r["n_words"], sum(s["stop"] - s["start"] for s in r["removed"]), r["kept"]) for r in got.collect())
    assert found == Counter(_without_earlier(rows, 12))
    assert set(docs.columns) <= set(got.columns)


def test_automaton_measures_the_longest_match(rows):
    rng = random.Random(5)
    automaton, added = passages.SuffixAutomaton(), []
    for _ in range(30):
        words = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 12))
        expected = [max(n for n in range(i + 2) if n == 0 or any(words[i + 1 - n:i + 1] == a[j:j + n] for a in added for j in range(len(a))))
                    for i in range(len(words))]
        assert list(automaton.matches(words)) == expected
        automaton.add(words)
        added.append(words)


def test_no_documents(docs):
    assert passages.remove_earlier_passages(docs.limit(0)).count() == 0
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_files():
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


ODD = ["<|endoftext|> and <s>", "a b \x00 ▁ c", "▁", "don't  stop\n\n\n now", "日本語のテキスト 😀😀", " ", "ﬁ é é", "x" * 5000]


def _groups(a_bytes, a_ids, b_bytes, b_ids):
    """The groups and the overlapping pairs of two token lists, byte by byte."""
    def owner(tokens):
        return [i for i, t in enumerate(tokens) for _ in t]
    of_a, of_b = owner(a_bytes), owner(b_bytes)
    links = sorted({(i, j) for i, j in zip(of_a, of_b)})
    groups, a, b = [], [], []
    for k, (i, j) in enumerate(zip(of_a, of_b)):
        a += [a_ids[i]] * (k == 0 or of_a[k - 1] != i)
        b += [b_ids[j]] * (k == 0 or of_b[k - 1] != j)
        if k + 1 == len(of_a) or of_a[k + 1] != i and of_b[k + 1] != j:
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            a, b = [], []
    return groups, [(a_ids[i], b_ids[j]) for i, j in links]


def test_aligned_tokens(spark, rows, tokenizer_files, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", 64)
    texts = [(r[0], r[1]) for r in rows] + list(enumerate(ODD, 2000))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    one = tokenizers.Tokenizer.from_buffer(tokenizer_files[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_files[1])
    as_byte = alignment.byte_of_character()
    expected, held = [], Counter()
    for doc_id, text in texts:
        found = one.encode(" " + text, add_special_tokens=False) if text else None
        a = [bytes(as_byte[c] for c in t) for t in found.tokens] if text else []
        b_ids = two.encode(text) if text else []
        b = [bytes([int(t[3:5], 16)]) if re.fullmatch("<0x..>", t) else t.replace("▁", " ").encode() for t in map(two.id_to_piece, b_ids)]
        whole = b"".join(a) == b"".join(b) == b" " + (text or "").encode()
        groups, links = _groups(a, found.ids, b, b_ids) if text and whole else ([], [])
        expected.append((doc_id, len(a) * whole, len(b) * whole, groups, links))
        held.update(set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    got = Counter(map(tuple, alignment.link_figures(docs, *tokenizer_files).collect()))
    assert got == Counter((i, n_a, n_b, len(g), len(k), sha256(";".join(g).encode()).hexdigest() if g else "",
                           sum(held[x] == best[x[0]] for x in k), sum(held[x] for x in k)) for i, n_a, n_b, g, k in expected)
    assert Counter(map(tuple, alignment.align_tokens(docs, *tokenizer_files).collect())) == Counter((i, ";".join(g)) for i, _, _, g, _ in expected)


def test_blocks_are_passed_on_in_small_rows(monkeypatch):
    monkeypatch.setattr(alignment, "ROW_PAIRS", 3)
    links = [np.array(x, np.int64) for x in ([1, 4, 7], [], [4, 8, 9])]
    batches = list(alignment._block(5, [{"doc_id": i, "groups_sha256": ""} for i in range(3)], links, [np.ones_like(x) for x in links]))
    rows = [r for b in batches for r in b.to_pylist()]
    assert [(r["doc"]["doc_id"], r["links"]) for r in rows if r["doc"]] == [(0, [0, 1, 2]), (1, []), (2, [1, 3, 4])]
    assert [(r["place"], r["pairs"], r["held"]) for r in rows if not r["doc"]] == [(0, [1, 4, 7], [1, 2, 1]), (3, [8, 9], [1, 1])]


def test_no_text_to_align(spark, tokenizer_files):
    assert alignment.link_figures(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files).count() == 0
    got = alignment.link_figures(spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string"), *tokenizer_files).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(0, 0, 0, 0, "", 0, 0)] * 2


def _divergence(rows, min_docs, top):
    texts = [(r[2] or "", r[3] or "", [t.translate({c: c + 32 for c in range(65, 91)}) for t in
                                       re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r[1] or "")]) for r in rows]
    out = []
    for lang in {x[0] for x in texts}:
        documents = Counter(t for x in texts if x[0] == lang for t in set(x[2]))
        kept = [t for t, n in documents.items() if n >= min_docs]
        def shares(chosen):
            counts = Counter(t for x in chosen for t in x[2] if t in kept)
            total = sum(counts.values())
            return counts, {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        _, of_lang = shares([x for x in texts if x[0] == lang])
        sources = {s: shares([x for x in texts if x[:2] == (lang, s)]) for s in {x[1] for x in texts if x[0] == lang}}
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for source, (counts, p) in sources.items():
            pair = [(o, sum(differ(p[t], q[t]) for t in kept)) for o, (_, q) in sources.items() if o != source]
            term = [(t, differ(p[t], of_lang[t])) for t in kept if counts[t] and p[t] > of_lang[t]]
            for part, items in (("pair", pair), ("term", term)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, i, v, n) for n, (i, v) in enumerate(ranked, 1) if part == "pair" or n <= top]
    return Counter(out)


@pytest.mark.parametrize("min_docs, block", [(3, 500_000), (3, 20), (1000, 20)])
def test_divergence_of_sources(docs, rows, monkeypatch, min_docs, block):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    got = divergence.source_divergence(docs, min_docs=min_docs, top=4)
    assert Counter(map(tuple, got.collect())) == _divergence(rows, min_docs, 4)
