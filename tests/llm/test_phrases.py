"""Phrase mining against a plain version that counts with dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from loadcast.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def plain(docs, least=10, top=2000):
    """Rows as tuples: lang, rank, phrase, a, l, r, n, score."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = [b for q, b in f.items() if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and b >= least]
            if not any(100 * b >= 50 * a for b in inside):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (s, a, p, l, r) in enumerate(sorted(found)[:top]):
            out.append((lang, i + 1, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(out)


def made_documents():
    # Words made up for the test, some in fixed phrases.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["é", "naïve", "日本", "x y", "0"]
    docs = []
    for i in range(500):
        text = []
        for _ in range(rng.randrange(60)):
            text += rng.choice([["New", "york", "city"], ["new", "york"], ["in", "the", "end"], ["ha"] * 4, [rng.choice(words)], [rng.choice(words)]])
        docs.append(("".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", "."]) for w in text), rng.choice(["en", "en", "en", None, "und", "de"])))
    return [*docs, (None, "en"), ("", None), (" \t.", "fr"), ("the same again. " * 60_000, "en")]


def test_phrases_equal_a_plain_version(spark, monkeypatch):
    docs = made_documents()
    table = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(docs)], DOCS)
    assert sorted(tuple(r) for r in phrases.collocations(table).collect()) == plain(docs)
    assert sorted(tuple(r) for r in phrases.collocations(table.repartition(7), top=5).collect()) == plain(docs, top=5)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_pairs_are_counted_in_dense_and_sparse_tiles():
    rng = np.random.default_rng(9)
    left = np.concatenate([rng.integers(0, 50, 200_000), rng.integers(0, 9000, 3000), rng.integers(1024, 1030, 70_000)])
    right = np.concatenate([rng.integers(0, 50, 200_000), rng.integers(0, 5000, 3000), rng.integers(2048, 2060, 70_000)])
    found = phrases.counted_pairs(left, right)
    assert dict(zip(zip(*(x.tolist() for x in found[:2])), found[2].tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_of_huge_counts_are_exact(spark):
    big = 3 * 10**13 + 7
    found = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big - 2), ("en", "a b", 2, big - 5)], "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", 9 * big)], "lang string, n long")
    got = phrases.ranked(found, totals).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", big - 5, big, big - 2, 9 * big, 10**6 * (big - 5) ** 2 // (big * (big - 2)))]


def test_bitmap_reaches_the_driver_in_few_blocks(spark):
    words = spark.range(60_000).selectExpr("concat('word', id) AS phrase")
    assert phrases.bitmap_blocks(words, 1 << 20).count() == 2
    frequent = phrases._Frequent(phrases._bitmap(words))
    assert all(frequent.has(b"word%d" % i) for i in range(60_000))
    assert sum(frequent.has(b"other%d" % i) for i in range(10_000)) < 1_000
