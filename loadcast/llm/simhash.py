"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its shingles of three words (A-Z lower-cased, words separated by ASCII white
space, repeats count; fewer words are one shingle; no words give zero). Two
fingerprints link when at most three bits differ.

If at most three of 64 bits differ, at most one differs in one of the two
halves. Within a half, the anchors are the words of a covering code: a
Hamming code on 31 bits beside one free bit, so every half lies within one bit
of an anchor, its home. A half that differs from another in one bit lies
within two bits of the other's home. So each distinct fingerprint is sent
once to its home and to all anchors within two bits (17 at most), and only
fingerprints that meet at an anchor are compared. No link is lost.

Equal fingerprints are compared once, however many documents share them.

Defined results: a NULL text counts as empty, and empty texts link to each other like any
equal texts. A NULL id can't name a component unless the component has no other
id. Repeated rows are repeated in the result. No documents give no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadcast.llm.components import components
from loadcast.llm.storage import free_name, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HALF = 32
_CODE_BITS = 31
#: For each byte, its eight bits spread over the eight bytes of a word, to add up many at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def simhash(text: str | None) -> int:
    """The fingerprint of one text as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(SHINGLE_WORDS, len(words))
    starts = [0, *(ends[: len(words) - span] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], 42) for s, e in zip(starts, ends[span - 1 :].tolist(), strict=True)]
    spread = _SPREAD[np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)]
    # A byte holds counts up to 255.
    sums = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def simhash_of(texts: pd.Series) -> pd.Series:
    """The fingerprints as signed longs."""
    return pd.Series(np.array([simhash(t) for t in texts], dtype=np.uint64).view(np.int64))


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)


def _anchors(fingerprints: DataFrame) -> DataFrame:
    """(fingerprint, half, word, syndrome): the two halves and where their 31 code bits err."""
    low = (1 << _HALF) - 1
    halves = F.array(F.col("fingerprint").bitwiseAND(F.lit(low)), F.shiftrightunsigned("fingerprint", _HALF))
    df = fingerprints.select("fingerprint", F.posexplode(halves).alias("half", "word"))
    checks = [sum(1 << (p - 1) for p in range(1, _CODE_BITS + 1) if p >> k & 1) for k in range(5)]
    syndrome = sum(
        (F.bit_count(F.col("word").bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(checks)), F.lit(0)
    )
    df = df.withColumn("syndrome", syndrome.cast("int"))
    wrong = F.when(F.col("syndrome") > 0, _bit(F.col("syndrome"))).otherwise(F.lit(0).cast("long"))
    return df.withColumn("home", F.col("word").bitwiseXOR(wrong))


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in one to three bits.

    ``fingerprints`` has one column, ``fingerprint``, without repeats. A pair may come twice.
    """
    placed = _anchors(fingerprints)
    homes = placed.select(F.col("fingerprint").alias("a"), "half", F.col("home").alias("anchor"))
    s, word, home = F.col("syndrome"), F.col("word"), F.col("home")
    two_off = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(_CODE_BITS)), lambda i: (s > 0) & (i < i.bitwiseXOR(s))),
        lambda i: word.bitwiseXOR(_bit(i)).bitwiseXOR(_bit(i.bitwiseXOR(s))),
    )
    near = F.concat(F.array(home, home.bitwiseXOR(F.lit(1 << _CODE_BITS))), two_off)
    visits = placed.select(F.col("fingerprint").alias("b"), "half", F.explode(near).alias("anchor"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return homes.join(visits, ["half", "anchor"]).where((F.col("a") < F.col("b")) & (differ <= MAX_DISTANCE)).select("a", "b")


def near_duplicate_classes(marked: DataFrame, key: str, fingerprint: str) -> DataFrame:
    """(fingerprint, component_id, root): the smallest ``key`` that links of ``marked``'s fingerprints reach,
    and one fingerprint that stands for all of them, as two groups may share a key."""
    nodes = marked.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(key).alias("first"))
    nodes = stored(nodes, "fingerprints")
    linked = components(links(nodes.select("fingerprint")))
    rooted = nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = stored(rooted, "rooted")
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("first").alias("smallest"))
    smallest = stored(smallest, "smallest")
    found = rooted.join(smallest, "root", "left")
    return stored(found.select("fingerprint", F.coalesce("smallest", "first").alias("component_id"), F.coalesce("root", "fingerprint").alias("root")), "classes")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its fingerprint in hexadecimal and its component_id."""
    marked = stored(docs.select(F.col(key).alias("key"), simhash_of(F.col(text)).alias("fingerprint")), "marked")
    classes = near_duplicate_classes(marked, "key", "fingerprint")
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(classes, "fingerprint").select(
        F.col("key").alias(key), shown.alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, one of each component: the row whose ``key`` is the component's smallest.

    Where several rows have that key, one of them stays.
    """
    mark, component, rows = (free_name(docs, n) for n in ("_fingerprint", "_component", "_rows"))
    marked = docs.withColumn(mark, simhash_of(F.col(f"`{text}`")))
    slim = stored(marked.select(F.col(f"`{key}`").alias("key"), F.col(mark).alias("fingerprint")), "marked")
    classes = near_duplicate_classes(slim, "key", "fingerprint")
    kept = slim.join(classes, "fingerprint").where("key <=> component_id")
    copies = kept.groupBy("root", "fingerprint", "component_id").agg(F.count("*").alias("n"))
    chosen = copies.groupBy("root").agg(F.min(F.struct("fingerprint", "component_id", "n")).alias("c"))
    chosen = chosen.select(F.col("c.fingerprint").alias(mark), F.col("c.component_id").alias(component), F.col("c.n").alias(rows))
    chosen = stored(chosen, "chosen")
    found = marked.join(chosen, mark).where(F.col(f"`{key}`").eqNullSafe(F.col(component)))
    if not chosen.where(F.col(rows) > 1).isEmpty():
        repeated = found.where(F.col(rows) > 1).dropDuplicates([mark, component])
        found = found.where(F.col(rows) == 1).unionByName(repeated)
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])
