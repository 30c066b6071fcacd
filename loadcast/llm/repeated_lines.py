"""Remove lines that many documents repeat, but keep them in one document.

A line's key is the line without white space at its ends and with A-Z in lower case. Keys
that are long enough and stand in enough documents lose all their lines, except
in the document with the largest id.

Hashes of the keys are put in order over all partitions, and within a hash by falling document
and by position. Each task reads its range once as a stream: the first document of a hash keeps its
lines, those of later documents go. One line may fill many ranges. So tasks leave the hash that
may have begun before their range, or go on after it, to a last step: it adds up the documents of these
few hashes. What comes back isn't text but, for each document that loses lines, a compressed
bitmap of the lines that stay.

Defined results: a NULL or empty text is one empty line; NULL ids are one document, before all
others. Rows that repeat an id are parts of one document, each with its own bitmap; rows
that repeat the text as well lose the same lines. No documents give no rows.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from loadcast.llm.storage import free_name, send_small_batches, stored

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
_NO_ID = -(1 << 63)
_DROPPED, _OPEN, _EDGE = 0, 1, 2


def _identified(docs: DataFrame, key: str, text: str, id_: str = "id", hash_: str = "text_hash") -> DataFrame:
    """``docs`` with a number for each id and a hash of each text, which together tell rows apart."""
    text = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumns({id_: F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(_NO_ID)), hash_: F.xxhash64(text)})


def _long_lines(text: str | None, least_chars: int) -> tuple[list[int], list[bytes]]:
    """The positions and hashes of the lines whose keys are long enough."""
    at, hashes = [], []
    for i, line in enumerate((text or "").encode().split(b"\n")):
        key = line.strip().lower()
        if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars):
            at.append(i)
            hashes.append(xxhash.xxh3_128_digest(key))
    return at, hashes


def _hashed(least_chars: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_long_lines(text, least_chars) for text in batch["text"]]
            counts = [len(at) for at, _ in found]
            halves = np.frombuffer(b"".join(h for _, hashes in found for h in hashes), dtype="<i8").reshape(-1, 2)
            yield pd.DataFrame({
                "high": halves[:, 0], "low": halves[:, 1],
                "id": np.repeat(batch["id"].to_numpy(), counts),
                "text_hash": np.repeat(batch["text_hash"].to_numpy(), counts),
                "line": np.fromiter((i for at, _ in found for i in at), dtype=np.int32, count=sum(counts)),
            })

    return hashed


@dataclass
class _Reading:
    """The hash a stream is at: its last id, its first (largest) one, and how many documents so far."""

    hash: tuple[int, int]
    id: int
    largest: int
    documents: int
    begins_range: bool

    def edge(self) -> pd.DataFrame:
        row = {"high": [self.hash[0]], "low": [self.hash[1]], "id": [self.largest], "text_hash": [0]}
        return pd.DataFrame(row | {"line": np.array([self.documents], dtype=np.int32), "kind": np.int32(_EDGE)})


def _streamed(least_documents: int):
    """Read lines in order of hash and falling id; return those that go, and what other ranges help to decide."""

    def streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, waiting = None, []
        for batch in batches:
            if batch.empty:
                continue
            hashes, ids = batch[["high", "low"]].to_numpy(), batch["id"].to_numpy()
            new_hash = np.concatenate([[True], (hashes[1:] != hashes[:-1]).any(axis=1)])
            new_id = new_hash | np.concatenate([[True], ids[1:] != ids[:-1]])
            starts, group = np.flatnonzero(new_hash), np.cumsum(new_hash) - 1
            # Which document of its hash, from 1, each row is in.
            nth = np.cumsum(new_id)
            nth -= (nth[starts] - 1)[group]
            head, largest = group == 0, int(ids[0])
            goes_on = now is not None and now.hash == tuple(hashes[0].tolist())
            if goes_on:
                nth[head] += now.documents - int(ids[0] == now.id)
                largest = now.largest
            elif now is not None and now.begins_range:
                yield now.edge()
            begins_range = now is None or (goes_on and now.begins_range)
            total = nth[np.append(starts[1:], len(ids)) - 1][group]

            if goes_on and total[0] >= least_documents:
                yield from (w.assign(kind=np.int32(_DROPPED)) for w in waiting)
                waiting = []
            if not goes_on or len(starts) > 1:
                waiting = []
            later = (nth > 1) & ~(head & begins_range)
            enough = total >= least_documents
            yield batch[head & begins_range].assign(kind=np.int32(_OPEN))
            yield batch[later & enough].assign(kind=np.int32(_DROPPED))
            waiting.append(batch[later & ~enough & (group == group[-1])])
            if begins_range and len(starts) > 1:
                yield _Reading(tuple(hashes[0].tolist()), 0, largest, int(total[0]), True).edge()
            if len(starts) > 1:
                largest, begins_range = int(ids[starts[-1]]), False
            now = _Reading(tuple(hashes[-1].tolist()), int(ids[-1]), largest, int(nth[-1]), begins_range)
        if now is not None:
            yield now.edge()
            yield from (w.assign(kind=np.int32(_OPEN)) for w in waiting)

    return streamed


def dropped_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """(id, text_hash, line): the lines that go, by position from 0. ``least_documents`` is at least 2."""
    send_small_batches(docs.sparkSession)
    texts = _identified(docs, key, text).select("id", "text_hash", F.col(f"`{text}`").alias("text"))
    lines = stored(texts.mapInPandas(_hashed(least_chars), "high long, low long, id long, text_hash long, line int"), "lines")
    order = ["high", "low", F.desc("id")]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "line")
    found = stored(ranges.mapInPandas(_streamed(least_documents), f"{_fields(lines)}, kind int"), "repeated_lines")
    # At most two rows for each range.
    edges = found.where(F.col("kind") == _EDGE).groupBy("high", "low").agg(F.sum("line").alias("documents"), F.max("id").alias("largest"))
    edges = edges.where(F.col("documents") >= least_documents)
    rest = found.where(F.col("kind") == _OPEN).join(F.broadcast(edges), ["high", "low"]).where("id < largest")
    place = ["id", "text_hash", "line"]
    return found.where(F.col("kind") == _DROPPED).select(*place).unionByName(rest.select(*place))


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones(lines.max() // 8 * 8 + 8, dtype=bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def keep_bitmaps(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """(id, text_hash, keep) for each text that loses lines.

    ``keep`` is a compressed bitmap with a 1 for each line that stays, up to the last one that goes.
    """
    dropped = dropped_lines(docs, key, text, least_chars, least_documents)
    lines = dropped.groupBy("id", "text_hash").agg(F.collect_list("line").alias("lines"))
    return lines.select("id", "text_hash", _bitmap("lines").alias("keep"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of a text that stay (all without a bitmap), and how many there were."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    stays = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).astype(bool)
    gone = set(np.flatnonzero(~stays).tolist())
    return [line for i, line in enumerate(lines) if i not in gone], len(lines)


@F.pandas_udf(StringType())
def _kept_text(texts: pd.Series, keep: pd.Series) -> pd.Series:
    return pd.Series([t if k is None else "\n".join(kept_lines(t, k)[0]) for t, k in zip(texts, keep)], dtype=object)


@F.pandas_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("kept_sha256", StringType()))
def _outcome(texts: pd.Series, keep: pd.Series) -> pd.DataFrame:
    rows = []
    for text, bitmap in zip(texts, keep, strict=True):
        stay, n = kept_lines(text, bitmap)
        rows.append((n, n - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_sha256"])


def _with_bitmaps(docs: DataFrame, key: str, text: str, options: dict[str, int]) -> tuple[DataFrame, Column]:
    id_, hash_, keep = (free_name(docs, n) for n in ("_id", "_text_hash", "_keep"))
    bitmaps = keep_bitmaps(docs, key, text, **options)
    bitmaps = bitmaps.select(F.col("id").alias(id_), F.col("text_hash").alias(hash_), F.col("keep").alias(keep))
    return _identified(docs, key, text, id_, hash_).join(bitmaps, [id_, hash_], "left"), F.col(keep)


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The documents without the lines that go. Takes the options of :func:`dropped_lines`."""
    marked, keep = _with_bitmaps(docs, key, text, options)
    kept = _kept_text(F.col(f"`{text}`"), keep).alias(text)
    return marked.select(*[kept if c == text else F.col(f"`{c}`") for c in docs.columns])


def line_report(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """Per document: ``key``, n_lines before, n_dropped, and the SHA-256 of the text that is left."""
    slim = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marked, keep = _with_bitmaps(slim, "key", "text", options)
    return marked.select(F.col("key").alias(key), _outcome("text", keep).alias("o")).select(key, "o.*")
