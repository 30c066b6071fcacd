"""Document fingerprints: one-permutation MinHash with packed low-order bits.

A text becomes the set of its shingles of five words (words are separated by
ASCII white space; a shorter text is one shingle). Each shingle is hashed
once. The top bits of the hash choose one of 256 bins, and a bin keeps its
smallest hash. An empty bin borrows from a filled one that it finds by its own
fixed order of the bins, the same for every document, so two fingerprints
agree in a bin with a probability equal to the likeness of their shingle sets
(optimal densification). Only four low-order bits of each bin are stored,
sixteen bins to a 64-bit word; :func:`likeness` corrects for the bits that
agree by chance.

Everything is built-in expressions over one row, so nothing is shuffled.

Defined results: a NULL text counts as empty; a text without words has one
shingle, the empty one; equal texts have equal fingerprints, wherever they
are and however often; a text of any length is read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import free_name
from loadcast.llm.words import words

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
_SHIFT = 64 - BIN_BITS
#: The part of a hash below the bin number; all ones marks an empty bin.
_LOW = (1 << _SHIFT) - 1
#: Bins an empty bin tries, before it ranks all filled ones.
_PROBES = 16


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row even where lambdas repeat it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(word_hashes: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(word_hashes) - length + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(word_hashes, i, length)))


def _filled_from_others(minima: Column, filled: Column) -> Column:
    """Give each empty bin the value of the filled bin that comes first in its order.

    The order begins with bins drawn by a hash of the bin and the attempt, and
    goes on with all bins by another hash. Hashing the borrowed value with the
    bin keeps bins apart that borrowed the same one.
    """

    def value(kept: Column, bin_: Column) -> Column:
        tried = [F.get(minima, F.pmod(F.xxhash64(bin_, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_PROBES)]
        ranked = F.array_min(
            F.transform(filled, lambda f: F.struct(F.xxhash64(bin_, f["bin"]).alias("rank"), f["value"].alias("value")))
        )["value"]
        return F.xxhash64(F.coalesce(kept, *tried, ranked), bin_)

    return F.transform(minima, value)


def _packed(values: Column) -> Column:
    per_word = 64 // KEPT_BITS
    low = F.lit((1 << KEPT_BITS) - 1)

    def word(start: Column) -> Column:
        return F.aggregate(
            F.slice(values, start, per_word),
            F.lit(0).cast("long"),
            lambda packed, v: F.shiftleft(packed, KEPT_BITS).bitwiseOR(v.bitwiseAND(low)),
        )

    return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(per_word)), word)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the packed fingerprint (array of 16 longs) of column ``text`` as ``name``.

    All other columns stay as they are.
    """
    step = free_name(df, "_minhash")
    kept = [F.col(f"`{c}`") for c in df.columns]
    # One marker per bin, larger than any hash in it, makes every bin present.
    markers = F.array(*[F.lit((b << _SHIFT) | _LOW) for b in range(-(BINS // 2), BINS // 2)])
    s = F.col(step)
    out = df.select(*kept, F.transform(words(F.col(f"`{text}`")), lambda w: F.xxhash64(w)).alias(step))
    out = out.select(*kept, F.sort_array(F.concat(_shingle_hashes(s, SHINGLE_WORDS), markers)).alias(step))
    smallest = F.filter(
        s, lambda h, i: (i == 0) | (F.shiftright(h, _SHIFT) != F.shiftright(F.get(s, i - 1), _SHIFT))
    )
    minima = F.transform(smallest, lambda h: F.when(h.bitwiseAND(F.lit(_LOW)) != F.lit(_LOW), h))
    out = out.select(*kept, minima.alias(step))
    filled = F.filter(
        F.transform(s, lambda h, i: F.struct(i.alias("bin"), h.alias("value"))), lambda f: f["value"].isNotNull()
    )
    values = _once(filled, lambda others: _filled_from_others(s, others))
    return out.select(*kept, _once(values, _packed).alias(name))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as lower-case hexadecimal, one digit per bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 64 // KEPT_BITS, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two fingerprints."""
    ones = F.lit(int("1" * (64 // KEPT_BITS), 16))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(ones))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    agree = 1 - differ / F.lit(float(BINS))
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest((agree - chance) / (1 - chance), F.lit(0.0))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the fingerprint of every document, as packed words and as text."""
    out = with_fingerprint(docs.select(key, text), text, "packed")
    return out.select(key, "packed", as_text(F.col("packed")).alias("fingerprint"))
