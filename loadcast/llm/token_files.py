"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

Documents are encoded with a tokenizer file, each ends with an end id, and the ids
are counted over the whole corpus. Codes are at most ``MAX_BITS`` long (package-merge
gives the best such lengths) and canonical, so that the lengths alone describe
them. Files are in order of the documents' keys. Each row of a file is a block
of whole documents: keys, lengths, the coded bits, and the bit offset of every
128th id. A block is decoded by itself, from all its offsets at once, with one
table look-up per id.

Defined results: a NULL text counts as empty and has the end id only; a NULL key
comes first; repeated rows are documents of their own; an empty table gives a
folder without blocks.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import new_folder, stored

MAX_BITS = 18
BLOCK_IDS = 1 << 18
OFFSET_EVERY = 128
FILE_IDS = 1 << 22
_COUNTED_TOGETHER = 64
_CACHED_WORDS = 600_000
_CACHED_RUNS = 1_200_000
_BLOCKS = "part int, start long, keys array<long>, lengths array<int>, bits binary, offsets binary"
#: A space before anything but white space always begins a word of its own for a byte-level tokenizer.
_WORD_START = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" \s")
#: Within a word, letters and other signs are apart, but for apostrophes and white space of several signs.
_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
_JOINED = re.compile(r"['\s]\s|'")
#: Most words that aren't letters only end with one of these.
_MARKS = frozenset(".,;:!?)")


class _Kept(dict):
    """Remembers what ``make`` gave for a word; starts anew when it is full."""

    def __init__(self, make, most: int):
        self.make, self.most = make, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.make(word)
        return ids


class Encoder:
    """Encodes texts with a tokenizer file; words and runs of letters seen before come from bounded caches.

    That needs a tokenizer that treats a word and the space before it alike in every text,
    as byte-level ones do; others encode whole texts. So are texts that hold one of the file's added
    tokens, such as an end mark, which are single ids and may take in the space around them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        self.by_word = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not parts["normalizer"]
        self.by_word = self.by_word and not before.get("add_prefix_space")
        added = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = _Kept(lambda code: spell(chr(code))[0][0], 1 << 21)
        self.model = self.tokenizer.model
        self.runs = _Kept(self._run, _CACHED_RUNS)
        self.words = _Kept(self._word, _CACHED_WORDS)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _run(self, run: str) -> bytes:
        """The ids of a run; letters are one unit to the tokenizer and go straight to its merges."""
        if not run.lstrip(" ").isalpha():
            return self.whole(run)
        return array(self.code, [t.id for t in self.model.tokenize(run.translate(self.spelled))]).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word and the space before it."""
        if word.isalpha():
            return self.runs[" " + word]
        if word[-1:] in _MARKS and word[:-1].isalpha():
            return self.runs[" " + word[:-1]] + self.runs[word[-1]]
        if not word or _JOINED.search(word):
            return self.whole(" " + word)
        first, *more = _RUNS.findall(word)
        return self.runs[" " + first] + b"".join(map(self.runs.__getitem__, more))

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian numbers."""
        if not self.by_word or self.added.search(text):
            return self.whole(text)
        odd = text.endswith(" ") or _ODD_SPACE.search(text)
        first, *more = _WORD_START.split(text) if odd else text.split(" ")
        return self.whole(first) + b"".join(map(self.words.__getitem__, more))


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """The best code length of each symbol, at most ``most``; 0 where the count is 0 (package-merge)."""
    used = np.nonzero(counts)[0]
    used = used[np.argsort(counts[used], kind="stable")]
    lengths, n = np.zeros(len(counts), dtype=np.uint8), len(used)
    if n < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].astype(np.float64)
    row, leaves = weights, [np.ones(n, dtype=bool)]
    for _ in range(max(most, (n - 1).bit_length()) - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        row = both[order]
        leaves.append(order < n)
    take = 2 * n - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


@dataclass
class Codebook:
    """Canonical codes for code lengths, and the table that decodes them."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        self.bits = max(int(self.lengths.max(initial=1)), 1)
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = 1 << (self.bits - self.lengths[order].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), dtype=np.uint64)
        self.codes[order] = starts // spans
        #: For every row of bits the symbol that it begins with, and the length of its code in the highest byte.
        self.symbols = np.zeros(1 << self.bits, dtype=np.uint32)
        self.symbols[: spans.sum()] = np.repeat(order | self.lengths[order].astype(np.int64) << 24, spans)

    def coded(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the offset of every 128th."""
        lengths, codes = self.lengths[ids], self.codes[ids]
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        word, room = starts >> 6, 64 - (starts & 63) - lengths
        out = np.zeros(int(starts[-1] + lengths[-1]) // 64 + 2, dtype=np.uint64)
        over = np.flatnonzero(room < 0)
        beyond = (-room[over]).astype(np.uint64)
        room[over] = 0
        placed = codes << room.view(np.uint64)
        placed[over] >>= beyond
        # Codes are shorter than a word, so a code starts in every word but perhaps the last.
        firsts = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
        out[: len(firsts)] = np.bitwise_or.reduceat(placed, firsts)
        out[word[over] + 1] |= codes[over] << (np.uint64(64) - beyond)
        return out.astype(">u8").tobytes(), starts[::OFFSET_EVERY].astype("<u4")

    def decoded(self, bits: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids, 128 steps for all offsets side by side."""
        b = np.frombuffer(bits, dtype=np.uint8).astype(np.uint32)
        ahead = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
        at, out = offsets.astype(np.int64), np.empty((OFFSET_EVERY, len(offsets)), dtype=np.uint32)
        last = len(ahead) - 1
        for step in range(OFFSET_EVERY):
            window = (ahead[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            out[step] = self.symbols[window]
            at += out[step] >> 24
        return (out.T.reshape(-1)[:n]) & np.uint32(0xFFFFFF)


def _counted(ids: DataFrame, dtype: str, vocabulary: int) -> np.ndarray:
    def count(batches):
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for i in range(0, len(batch), _COUNTED_TOGETHER):
                joined = b"".join(batch["ids"].iloc[i : i + _COUNTED_TOGETHER])
                total += np.bincount(np.frombuffer(joined, dtype=dtype), minlength=vocabulary)
        yield pd.DataFrame({"id": np.nonzero(total)[0], "n": total[total > 0]})

    found = ids.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in found.toLocalIterator():  # a row per id of the vocabulary at most
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode ``docs`` and write blocks and the code lengths under ``folder``, which must be new."""
    spark = docs.sparkSession
    size, dtype = encoder(tokenizer).tokenizer.get_vocab_size(), encoder(tokenizer).dtype.str

    def encode(batches):
        end = np.array([end_id], dtype=dtype).tobytes()
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "ids": [encoder(tokenizer).encode(t) + end for t in batch["text"]]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ids = stored(rows.mapInPandas(encode, "key long, ids binary"), "ids", compression="zstd")
    counts = _counted(ids, dtype, max(size, end_id + 1))
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codes")

    def blocks(batches):
        book, part, done = Codebook(lengths), TaskContext.get().partitionId(), 0
        keys, found, n = [], [], 0

        def block() -> pd.DataFrame:
            bits, offsets = book.coded(np.concatenate(found))
            row = (part, done, keys, [len(x) for x in found], bits, offsets.tobytes())
            return pd.DataFrame([row], columns=["part", "start", "keys", "lengths", "bits", "offsets"])

        for batch in batches:
            for k, x in zip(batch["key"], batch["ids"], strict=True):
                keys.append(None if pd.isna(k) else int(k))
                found.append(np.frombuffer(x, dtype=dtype))
                n += len(found[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    done, keys, found, n = done + n, [], [], 0
        if keys:
            yield block()

    files = max(1, round(int(counts.sum()) / FILE_IDS))
    placed = ids.repartitionByRange(files, "key").sortWithinPartitions("key", "ids")
    placed.mapInPandas(blocks, _BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, n_tokens, ids_crc32, ids) of every document in the files; ids as unsigned 32-bit numbers.

    ``start`` counts the ids of all documents before it.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codes").first()["lengths"], dtype=np.uint8)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")

    def decode(batches):
        book = Codebook(lengths)
        for batch in batches:
            for b in batch.itertuples():
                sizes = np.asarray(b.lengths, dtype=np.int64)
                ids = book.decoded(b.bits, np.frombuffer(b.offsets, dtype="<u4"), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                pieces = [ids[e - s : e].tobytes() for s, e in zip(sizes, ends, strict=True)]
                crcs = [zlib.crc32(p) for p in pieces]
                rows = {"part": b.part, "key": pd.array(list(b.keys), dtype="Int64"), "start": b.start + ends - sizes}
                yield pd.DataFrame(rows | {"n_tokens": sizes, "ids_crc32": crcs, "ids": pieces})

    read = blocks.mapInPandas(decode, "part int, key long, start long, n_tokens long, ids_crc32 long, ids binary")
    # One row per file.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return read.join(sizes, "part").select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")


def document_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents' ids to new files and return what the files say of each document."""
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer)
    return read_token_files(docs.sparkSession, folder).drop("ids").withColumnRenamed("key", "doc_id")
