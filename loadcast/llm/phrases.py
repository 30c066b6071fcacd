"""Phrases of two or three words that stand together more often than their words would by chance.

Each task counts neighbours in blocks of half a million words. It numbers the words
of a block by falling frequency and cuts the table of all pairs of numbers into tiles. A tile with many
pairs is counted by address, in one dense array; the pairs of all others are sorted and
counted as they come. Pairs that are frequent in the whole corpus are then numbered by frequency like
words, and counting them with the word that follows gives phrases of three words.

Only words and pairs that are frequent themselves can be part of a frequent phrase. A bitmap of their hashes
tells tasks which ones are; its size has a bound, and where it fills up, it lets more through, which the exact
counts at the end sort out.

Words are parted by spaces and tabs. No phrase goes across a line's end or any of ``.,;:!?``. A-Z count as lower case.

Defined results: a NULL text counts as empty and a NULL language as ``und``. Repeated rows count as
often as they stand. Without frequent phrases there are no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import send_small_batches, stored

LEAST_COUNT = 10
LONGEST = 3
#: A phrase goes if a longer one that holds it has at least this percentage of its count.
ABSORBED_PERCENT = 50
TOP = 2000
_TILE = 1024
#: A tile with at least one pair for so many cells is counted densely.
_CELLS_A_PAIR = 16
_WORDS_AT_ONCE = 500_000
_KNOWN_AT_ONCE = 200_000
_ROWS_AT_ONCE = 100_000
_MOST_BITS = 1 << 28
#: So many numbers of 64 bits travel as one block of the bitmap.
_BLOCK = 1 << 13
#: No text in UTF-8 has this byte.
_BREAK = b"\xff"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_STOPS = b".,;:!?\n\x0b\x0c\r"
_TRANSLATED = bytes.maketrans(_STOPS + _UPPER, _BREAK * len(_STOPS) + _UPPER.lower())


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, with a break wherever no phrase goes on."""
    return (text or "").encode().translate(_TRANSLATED).replace(_BREAK, b" " + _BREAK + b" ").split()


def _rows(lang: str, phrases: list[bytes], counts: list[int]) -> Iterator[pd.DataFrame]:
    for i in range(0, len(phrases), _ROWS_AT_ONCE):
        part = [p.decode() for p in phrases[i : i + _ROWS_AT_ONCE]]
        yield pd.DataFrame({"lang": lang, "phrase": part, "n": counts[i : i + _ROWS_AT_ONCE]})


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = defaultdict(Counter)

    def all_rows():
        for lang, found in counts.items():
            found.pop(_BREAK, None)
            yield from _rows(lang, list(found), list(found.values()))
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts[lang].update(split_words(text))
        if sum(map(len, counts.values())) > _KNOWN_AT_ONCE:
            yield from all_rows()
    yield from all_rows()


def counted_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of numbers, and how often each stands there."""
    if not len(left):
        return left, right, left
    wide = int(right.max()) // _TILE + 1
    tile = left // _TILE * wide + right // _TILE
    sizes = np.bincount(tile)
    out, sparse = [], np.ones(len(left), dtype=bool)
    for t in np.flatnonzero(sizes >= _TILE * _TILE // _CELLS_A_PAIR):
        inside = tile == t
        sparse &= ~inside
        cells = np.bincount(left[inside] % _TILE * _TILE + right[inside] % _TILE)
        full = np.flatnonzero(cells)
        out.append((full // _TILE + t // wide * _TILE, full % _TILE + t % wide * _TILE, cells[full]))
    width = int(right.max()) + 1
    pairs, counts = np.unique(left[sparse] * width + right[sparse], return_counts=True)
    out.append((pairs // width, pairs % width, counts))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _by_frequency(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 by falling frequency (-1 stays), and the old number behind each new one."""
    old = np.argsort(-np.bincount(numbers[numbers >= 0], minlength=1), kind="stable")
    new = np.empty_like(old)
    new[old] = np.arange(len(old))
    return np.where(numbers >= 0, new[numbers], -1), old


class _Frequent:
    """Tells whether a phrase may be frequent: always true if it is."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, len(bits) * 64 - 1

    def has(self, phrase: bytes) -> bool:
        at = xxhash.xxh64_intdigest(phrase, 42) & self.mask
        return bool(int(self.bits[at >> 6]) >> (at & 63) & 1)


class _Numbers(dict):
    """Numbers words as they come; those that are not frequent are -1, like breaks."""

    def __init__(self, frequent: _Frequent):
        self.frequent, self.words = frequent, []
        self[_BREAK] = -1

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words) if self.frequent.has(word) else -1
        if number >= 0:
            self.words.append(word)
        return number


def _phrases_of_block(numbers: np.ndarray, words: list[bytes], size: int, frequent: _Frequent) -> tuple[list[bytes], list[int]]:
    """Phrases of ``size`` frequent words in one block, with their counts."""
    word, old = _by_frequency(numbers)
    words = [words[i] for i in old] if words else []
    names, phrase = words, word
    for n in range(2, size + 1):
        # A phrase goes on if it, and the one that begins a word later, are frequent.
        left, right = phrase[: len(word) - n + 1], word[n - 1 :]
        at = np.flatnonzero((left >= 0) & (phrase[1:] >= 0) & (right >= 0))
        a, b, counts = counted_pairs(left[at], right[at])
        longer = [names[i] + b" " + words[j] for i, j in zip(a.tolist(), b.tolist(), strict=True)]
        if n == size:
            return longer, counts.tolist()
        keep = np.flatnonzero(np.fromiter(map(frequent.has, longer), dtype=bool, count=len(longer)))
        keep = keep[np.argsort(-counts[keep], kind="stable")]
        names = [longer[i] for i in keep]
        keys = a[keep] * len(words) + b[keep]
        order = np.argsort(keys)
        phrase = np.full(len(left), -1)
        if len(keep):
            wanted = left[at] * len(words) + right[at]
            place = order[np.minimum(np.searchsorted(keys, wanted, sorter=order), len(keys) - 1)]
            phrase[at] = np.where(keys[place] == wanted, place, -1)
    return names, []


def _phrase_counts(size: int, bits: np.ndarray):
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = _Frequent(bits)
        numbers, blocks = {}, defaultdict(list)

        def all_rows():
            for lang, parts in blocks.items():
                yield from _rows(lang, *_phrases_of_block(np.concatenate(parts), numbers[lang].words, size, frequent))
            numbers.clear()
            blocks.clear()

        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                number = numbers.setdefault(lang, _Numbers(frequent))
                words = split_words(text)
                words.append(_BREAK)
                blocks[lang].append(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)))
                held += len(words)
            if held > _WORDS_AT_ONCE or sum(map(len, numbers.values())) > _KNOWN_AT_ONCE:
                yield from all_rows()
                held = 0
        yield from all_rows()

    return counts


def bitmap_blocks(phrases: DataFrame, bits: int) -> DataFrame:
    """A bitmap of the phrases' hashes in blocks of 64 KB; blocks without any are left out."""
    at = F.pmod(F.xxhash64("phrase"), F.lit(bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    found = phrases.select(F.floor(at / 64).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))

    def packed(found: pd.DataFrame) -> pd.DataFrame:
        out = np.zeros(_BLOCK, dtype=np.int64)
        out[found["at"] % _BLOCK] = found["bits"]
        return pd.DataFrame({"block": found["block"][:1], "bits": [out.tobytes()]})

    return found.withColumn("block", F.floor(F.col("at") / _BLOCK)).groupBy("block").applyInPandas(packed, "block long, bits binary")


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the phrases' hashes, of at most 32 MB; frequent phrases share bits only by chance.

    It reaches the driver as at most 512 blocks, not as a row for each of up to four million numbers.
    """
    bits = 1 << 12
    while bits < min(16 * phrases.count(), _MOST_BITS):
        bits *= 2
    out = np.zeros(bits // 64, dtype=np.uint64)
    for block, packed in bitmap_blocks(phrases, bits).collect():
        part = out[block * _BLOCK : (block + 1) * _BLOCK]
        part[:] = np.frombuffer(packed, dtype=np.uint64)[: len(part)]
    return out


def frequent_phrases(texts: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n): all phrases of up to three words with their counts; and (lang, n): all words of each language."""
    kind = "lang string, phrase string, n long"

    def summed(counts: DataFrame, size: int) -> DataFrame:
        return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("size", F.lit(size))

    words = stored(summed(texts.mapInPandas(_word_counts, kind), 1), "words")
    often = F.col("n") >= least_count
    found = words.where(often)
    for size in range(2, LONGEST + 1):
        longer = summed(texts.mapInPandas(_phrase_counts(size, _bitmap(found)), kind), size)
        found = found.unionByName(stored(longer.where(often), "phrases"))
    return found, words.groupBy("lang").agg(F.sum("n").alias("n"))


def _between(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least_count: int = LEAST_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts, ``n`` all words of the language. The score is
    1,000,000 * a * a / (l * r), rounded down, for the cut into two parts where it is least.
    """
    send_small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    return ranked(*frequent_phrases(texts, least_count), absorbed_percent, top)


def ranked(found: DataFrame, totals: DataFrame, absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """Score and rank what :func:`frequent_phrases` returns."""
    longer = found.where("size > 1").withColumn("words", F.split("phrase", " "))

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = longer.withColumn("k", cut).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _between(F.lit(1), F.col("k")).alias("first"),
        _between(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    scored = cuts.withColumns({"_above": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "_below": l * r})
    scored = scored.withColumn("score", F.expr("_above div _below"))
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Every shorter phrase inside a longer one, with the largest count of these.
    inside = longer.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inside = inside.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inside = inside.select("lang", _between(F.col("start"), F.col("length")).alias("phrase"), "n")
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {absorbed_percent} * a")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
