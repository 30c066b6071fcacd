"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

For a byte-pair model with byte fallback. The new words of a batch are laid end to end and indexed by a
suffix array. A binary search finds where each piece of the vocabulary occurs; these occurrences are
edges between positions. Sorted by where they end, they are relaxed in turn: an edge
extends the encoding that ends at its start if merging would leave the
border between the two pieces alone. Exactly one edge per position does, and it gives
the same pieces as merging pair by pair, best pair first.

Words begin where a space follows another sign, which no piece crosses, and their ids are
kept for later batches in caches of bounded size. Encoding puts a space before the text, as the model asks;
decoding takes it away again.

Defined results: a NULL or empty text has no ids; signs outside the vocabulary become the ids of their
UTF-8 bytes; every text is encoded whole and comes back unchanged, but for U+2581, which stands for a space.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from loadcast.llm.storage import send_small_batches

SPACE = "▁"
#: A space after another sign begins a word.
_WORD_START = re.compile(r"(?<=[^ ]) ")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_RUNS = re.compile(f"{SPACE}*[{_LATIN}]+|(?:[^{_LATIN}{SPACE}]|{SPACE}(?!{SPACE}*[{_LATIN}]))+")
_CACHED_WORDS = 60_000
_CACHED_RUNS = 120_000
_CHARS_AT_ONCE = 1_000_000
_INDEXED_AT_ONCE = 15_000
_NEVER = np.iinfo(np.int64).max


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class PieceModel:
    """A vocabulary of pieces and how they arise by merging."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.strings = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        self.byte_ids = {int(s[1:-1], 16): i for i, s in enumerate(self.strings) if model.is_byte(i)}
        order = np.argsort([-model.get_score(i) for i in range(n)], kind="stable")
        self.rank = np.empty(n, dtype=np.int64)
        self.rank[order] = np.arange(n)
        self.ids = {s: i for i, s in enumerate(self.strings) if not special[i]}
        self.bytes = [b"" if x else s.replace(SPACE, " ").encode() for s, x in zip(self.strings, special, strict=True)]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.known: dict[str, bytes] = {}
        self.known_runs: dict[str, bytes] = {}
        self._grow()
        # Words come apart further where Latin letters meet other signs, unless a piece crosses that.
        self.runs = _RUNS if all(len(_RUNS.findall(p)) == 1 for p in self.ids) else re.compile(r"[\s\S]+")
        self.checked = np.zeros(1 << 20, dtype=np.int64) - 1
        self.parted = np.zeros(1 << 20, dtype=bool)

    def _grow(self) -> None:
        """Merge each piece from its letters, to know its last merge and which pieces never come about."""
        halves = {}
        for piece in self.ids:
            parts = list(piece)
            while len(parts) > 1:
                pairs = [(self.rank[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
                if not pairs:
                    break
                i = min(pairs)[1]
                last = parts[i], parts[i + 1]
                parts[i : i + 2] = ["".join(last)]
            if len(parts) == 1:
                halves[piece] = last if len(piece) > 1 else None
        self.ids = {s: i for s, i in self.ids.items() if s in halves}
        n = len(self.strings)
        # Along the edges of a piece: its parts there, and the rank of the merge that ends each part.
        self.edges = []
        for side in (1, 0):
            chains = {}
            for piece, i in self.ids.items():
                chain, end = [], _NEVER
                while piece is not None:
                    chain.append((self.ids[piece], end))
                    end = self.rank[self.ids[piece]]
                    piece = halves[piece][side] if halves[piece] else None
                chains[i] = chain
            width = max(map(len, chains.values()))
            parts, ends = np.full((n + 1, width), -1, dtype=np.int64), np.zeros((n + 1, width), dtype=np.int64)
            for i, chain in chains.items():
                parts[i, : len(chain)], ends[i, : len(chain)] = zip(*chain, strict=True)
            self.edges.append((parts, ends))
        joins = {}
        for piece, i in self.ids.items():
            for at in range(1, len(piece)):
                a, b = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if a is not None and b is not None:
                    joins[a << 32 | b] = self.rank[i]
        self.join_keys = np.array(sorted(joins), dtype=np.int64)
        self.join_ranks = np.array([joins[k] for k in self.join_keys.tolist()], dtype=np.int64)

    @cached_property
    def by_length(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, lengths and letters of the pieces, the longest first."""
        pieces = sorted(self.ids, key=len, reverse=True)
        lengths = np.array([len(p) for p in pieces])
        letters = np.zeros((len(pieces), lengths[0]), dtype=np.int64)
        for row, piece in zip(letters, pieces, strict=True):
            row[: len(piece)] = [ord(c) + 1 for c in piece]
        return np.array([self.ids[p] for p in pieces]), lengths, letters

    def stays_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between two pieces alone."""
        keys = left << 32 | right
        slot = (keys * 0x9E3779B97F4A7C1 >> 40) & (len(self.checked) - 1)
        new = np.nonzero(self.checked[slot] != keys)[0]
        out = self.parted[slot]
        if len(new):
            unique, back = np.unique(keys[new], return_inverse=True)
            apart = self._apart(unique >> 32, unique & 0xFFFFFFFF)
            out[new] = apart[back]
            self.checked[slot[new]], self.parted[slot[new]] = -1, False
            # Where two pairs share a place, the last one stays, with its own answer.
            place = (unique * 0x9E3779B97F4A7C1 >> 40) & (len(self.checked) - 1)
            _, last = np.unique(place[::-1], return_index=True)
            last = len(place) - 1 - last
            self.checked[place[last]], self.parted[place[last]] = unique[last], apart[last]
        return out

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        (left_parts, left_ends), (right_parts, right_ends) = self.edges
        apart = np.ones(len(left), dtype=bool)
        for i in range(left_parts.shape[1]):
            for j in range(right_parts.shape[1]):
                a, b = left_parts[left, i], right_parts[right, j]
                at = np.nonzero(apart & (a >= 0) & (b >= 0))[0]
                if not len(at):
                    break
                keys = a[at] << 32 | b[at]
                found = np.minimum(np.searchsorted(self.join_keys, keys), len(self.join_keys) - 1)
                rank = np.where(self.join_keys[found] == keys, self.join_ranks[found], _NEVER)
                # Of equal merges the left one comes first.
                apart[at] = ~((rank < left_ends[left[at], i]) & (rank <= right_ends[right[at], j]) & (rank < _NEVER))
        return apart

    def _occurrences(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, id) of every piece wherever it occurs, by a suffix array over ``letters``."""
        ids, lengths, wanted = self.by_length
        _, rank = np.unique(letters, return_inverse=True)
        span = 1
        while True:
            ahead = np.concatenate([rank[span:] + 1, np.zeros(min(span, len(rank)), dtype=rank.dtype)])
            keys = rank * (len(letters) + 2) + ahead
            suffixes = np.argsort(keys)
            ordered = keys[suffixes]
            rank = np.empty_like(rank)
            rank[suffixes] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            span *= 2
            if span >= lengths[0]:
                break
        padded = np.concatenate([letters, np.zeros(lengths[0], dtype=letters.dtype)])
        low, high = np.zeros(len(ids), dtype=np.int64), np.full(len(ids), len(letters), dtype=np.int64)
        for at in range(lengths[0]):
            live = np.nonzero((lengths > at) & (low < high))[0]
            letter, bounds = wanted[live, at], []
            for after in (0, 1):
                a, b = low[live], high[live]
                while (a < b).any():
                    middle = (a + b) >> 1
                    before = padded[suffixes[np.minimum(middle, len(letters) - 1)] + at] < letter + after
                    open_ = a < b
                    a, b = np.where(open_ & before, middle + 1, a), np.where(open_ & ~before, middle, b)
                bounds.append(a)
            low[live], high[live] = bounds
        counts = high - low
        return suffixes[_ranges(low, counts)], np.repeat(lengths, counts), np.repeat(ids, counts)

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        unknown, nothing, begins = len(self.strings), -1, -2
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64) + 1
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        firsts = np.cumsum(sizes + 1) - sizes - 1
        letters[firsts + sizes] = 0
        starts, lengths, ids = self._occurrences(letters)
        covered = np.zeros(len(letters), dtype=bool)
        covered[starts[lengths == 1]] = True
        covered[firsts + sizes] = True
        bare = np.nonzero(~covered)[0]
        starts, lengths = np.concatenate([starts, bare]), np.concatenate([lengths, np.ones(len(bare), dtype=np.int64)])
        ids = np.concatenate([ids, np.full(len(bare), unknown)])
        first_of = np.repeat(firsts, sizes + 1)
        ends = starts + lengths
        order = np.argsort(ends - first_of[starts], kind="stable")
        starts, ends, ids = starts[order], ends[order], ids[order]
        steps = np.nonzero(np.diff(ends - first_of[starts], prepend=-1, append=-1))[0]
        last = np.full(len(letters) + 1, nothing)
        last[firsts] = begins
        for a, b in zip(steps, steps[1:]):
            before, piece = last[starts[a:b]], ids[a:b]
            fits = before == begins
            rest = np.nonzero(~fits & (before != nothing))[0]
            fits[rest] = self.stays_apart(before[rest], piece[rest])
            last[ends[a:b][fits]] = piece[fits]
        size_of = np.array([*map(len, self.strings), 1])
        at, row, found = firsts + sizes, np.arange(len(words)), []
        while len(row):
            piece = last[at]
            found.append((row, piece))
            at = at - size_of[piece]
            more = at > firsts[row]
            at, row = at[more], row[more]
        rows, pieces = (np.concatenate(x)[::-1] for x in zip(*found, strict=True))
        order = np.argsort(rows, kind="stable")
        cuts = np.cumsum(np.bincount(rows, minlength=len(words)))
        flat = pieces[order].astype(np.int32)
        whole = flat.tobytes()
        out = [whole[4 * a : 4 * b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]
        for i in np.unique(rows[pieces == unknown]):
            spelled, at = [], 0
            for piece in np.frombuffer(out[i], dtype=np.int32).tolist():
                n = 1 if piece == unknown else len(self.strings[piece])
                spelled += [self.byte_ids[b] for b in words[i][at].encode()] if piece == unknown else [piece]
                at += n
            out[i] = np.array(spelled, dtype=np.int32).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # The first word also has a space before it, which the model asks for.
        texts = [t.replace(SPACE, " ") for t in texts]
        split = [(_WORD_START.split(t) if t[0] == " " or "  " in t else t.split(" ")) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > _CACHED_WORDS:
            self.known.clear()
            new = set().union(*split)
        parts = {word: self.runs.findall(SPACE + word.replace(" ", SPACE)) for word in new}
        runs = set().union(*parts.values())
        if len(self.known_runs) + len(runs) > _CACHED_RUNS:
            self.known_runs.clear()
        runs = sorted(runs.difference(self.known_runs))
        for i in range(0, len(runs), _INDEXED_AT_ONCE):
            part = runs[i : i + _INDEXED_AT_ONCE]
            self.known_runs.update(zip(part, self._words(part), strict=True))
        self.known.update((word, b"".join(map(self.known_runs.__getitem__, p))) for word, p in parts.items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]

    def forget(self) -> None:
        """Empty the caches, which a worker would otherwise hold while it does other work."""
        self.known.clear()
        self.known_runs.clear()

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _in_parts(texts: list[str]):
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= _CHARS_AT_ONCE:
            yield part
            part, chars = [], 0
    if part:
        yield part


def encoded(text: Column, model: str) -> Column:
    """The ids of each text for the model file at path ``model``."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else "" for t in texts]
        return pd.Series([ids for part in _in_parts(texts) for ids in piece_model(model).encode(part)], dtype=object)

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """The text behind each array of ids."""

    @F.pandas_udf(StringType())
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else piece_model(model).decode(np.asarray(r)) for r in rows], dtype=object)

    return decode(ids)


def document_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ids, their number, and the SHA-256 of the text that they decode to."""
    schema = f"{key} {dict(docs.dtypes)[key]}, piece_ids array<int>, n_pieces int, decoded_sha256 string"

    def both(batches):
        use = piece_model(model)
        for batch in batches:
            at = 0
            for part in _in_parts(batch[text].tolist()):
                ids = use.encode(part)
                digests = [hashlib.sha256(use.decode(i).encode()).hexdigest() for i in ids]
                keys = batch[key].iloc[at : at + len(part)]
                at += len(part)
                ids = pd.Series(ids, dtype=object)
                yield pd.DataFrame({key: keys.array, "piece_ids": ids, "n_pieces": [len(i) for i in ids], "decoded_sha256": digests})
        use.forget()

    send_small_batches(docs.sparkSession)
    return docs.select(key, F.coalesce(text, F.lit("")).alias(text)).mapInPandas(both, schema)
