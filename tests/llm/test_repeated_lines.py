"""Removal of repeated lines against a plain version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from loadcast.llm import repeated_lines

DOCS = "doc_id long, text string, id string, keep int"
SPACE = " \t\n\x0b\x0c\r"


def plain(docs):
    """(id, lines, dropped, hash of the rest) per row, by looking at all documents at once."""

    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    def order(i):
        return -(2**70) if i is None else i

    holders = defaultdict(set)
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    out = []
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == order(i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def made_documents():
    # Lines made up for the test: one in every document, some in a few, many in one.
    rng = random.Random(5)
    shared = [f"{w} line that several documents share" for w in "abcdefghijklmnopqrst"]
    docs = []
    for i in range(400):
        lines = ["This line is everywhere, again and again."] * rng.choice([1, 1, 3]) + rng.sample(shared, 3)
        lines += [f"only document {i} holds this line", "short", "", "é" * 19, "É" * 20]
        lines += ["  THIS line is everywhere, again and again.\t\r"] * (i % 7 == 0)
        rng.shuffle(lines)
        docs.append((i, "\n".join(lines), "x", 1))
    long = "\n".join(["A very long text says this."] * 20_000)
    return [*docs, (900, long, None, None), (901, long, None, None), (902, long, None, None), (950, None, "x", 1), (951, "", "x", 1),
            docs[3], (3, "This line is everywhere, again and again.\nand another text", "y", 2), (None, docs[5][1], "x", 1), (None, None, None, None)]


def test_report_equals_a_plain_version(spark):
    docs = made_documents()
    table = spark.createDataFrame(docs, DOCS)
    for partitions in ("3", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == "3")
        try:
            got = sorted((tuple(r) for r in repeated_lines.line_report(table).collect()), key=str)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert got == plain(docs)


def test_texts_lose_the_reported_lines(spark):
    docs = made_documents()
    table = spark.createDataFrame(docs, DOCS)
    left = repeated_lines.without_repeated_lines(table)
    assert left.columns == table.columns
    got = sorted((r["doc_id"], hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in left.collect() if r["doc_id"] is not None)
    assert got == sorted((i, digest) for i, _, _, digest in plain(docs) if i is not None)
    assert repeated_lines.line_report(table.limit(0)).count() == 0


def test_streams_decide_alike_however_batches_are_cut():
    import pandas as pd

    rng = random.Random(6)
    rows = sorted((h, 0, -i, 7, line) for h in range(30) for i in range(rng.choice([1, 2, 3, 9])) for line in range(rng.choice([1, 2])))
    rows = pd.DataFrame(rows, columns=["high", "low", "id", "text_hash", "line"]).astype({"line": "int32"})
    rows["id"] *= -1

    def read(size):
        parts = [rows.iloc[i : i + size] for i in range(0, len(rows), size)]
        found = pd.concat(repeated_lines._streamed(3)(iter(parts)))
        return sorted(map(tuple, found.astype("int64").to_numpy()))

    assert read(1) == read(2) == read(5) == read(len(rows))
