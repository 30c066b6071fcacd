"""Language identification by the nearest of several centroids per language.

A text is lower-cased, everything but letters becomes one space, and pairs and
triples of characters are counted in hashed bins over the whole text. The
counts are damped, weighted by how few training texts hold a bin, and scaled
to length one. Each language has a few centroids, found by clustering its
training texts, and a text gets the language of the centroid with the largest
cosine. A text is rejected if it is clearly less alike than the training texts of
that language are, each compared with centroids that it has no part in. Short texts
are less alike to anything, so less is asked of them. A text without letters is rejected too.

The model is fitted on a sample: the ``SAMPLE_PER_LANGUAGE`` different texts of each
language with the smallest hashes, or all if it has fewer. Copies count once. Prediction
reads every text whole.

Defined results: a NULL text and one without a letter get ``und`` with score 0
and are rejected, and so is every text if no text has a language. Equal texts
get equal predictions. Ties go to the language first in order of code points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from loadcast.llm.storage import free_name, send_small_batches

SAMPLE_PER_LANGUAGE = 600
BINS = 4096
CENTROIDS = 4
#: A text less alike than this to every centroid is in none of the languages, whatever their own texts are like.
LEAST_SCORE = 0.05
#: Of a language's own texts, all but this share are more alike than what its limit is taken from.
_ODD_SHARE = 0.01
#: The limit is this part of it, as new texts differ more than those of a sample.
_MARGIN = 0.7
#: Likeness grows with the root of the number of different n-grams, up to about so many.
_FULL_NGRAMS = 256
#: Languages with fewer sampled texts take the lowest limit of the others.
_LEAST_TEXTS = 20
UNDETERMINED = "und"
_PREDICTION = StructType(
    [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
)
_CHARS_AT_ONCE = 250_000


def _letters() -> np.ndarray:
    """For each code point of the basic plane its lower case if it's a letter, else a space."""
    table = np.full(0x10000, 32, dtype=np.uint32)
    for i in range(0x10000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()) if len(c.lower()) == 1 else i
    return table


LETTERS = _letters()


def ngram_counts(texts: list[str]) -> np.ndarray:
    """One row of binned n-gram counts per text."""
    joined = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "replace"), dtype="<u4")
    chars = LETTERS[np.minimum(joined, 0xFFFF)]
    for code in np.unique(joined[joined > 0xFFFF]):
        chars[joined == code] = code if chr(code).isalpha() else 32
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keep = (chars != 32) | np.concatenate([[True], chars[:-1] != 32]) | np.concatenate([[True], row[1:] != row[:-1]])
    chars, row = chars[keep].astype(np.uint32), row[keep]
    counts = np.zeros(len(texts) * BINS)
    shift = 32 - (BINS.bit_length() - 1)
    pair = chars[:-1] * np.uint32(2654435761) + chars[1:] * np.uint32(2246822519)
    triple = pair[:-1] * np.uint32(3266489917) + chars[2:] * np.uint32(668265263)
    for codes, n, first, last in ((pair, 2, chars[:-1], chars[1:]), (triple, 3, chars[1:-1], chars[1:-1])):
        # Pairs need a letter, triples one in the middle; none crosses into another text.
        ok = ((first != 32) | (last != 32)) & (row[: len(codes)] == row[n - 1 :])
        counts += np.bincount(row[: len(codes)][ok].astype(np.int64) * BINS + (codes[ok] >> shift), minlength=len(counts))
    return counts.reshape(len(texts), BINS)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    #: For each language, the likeness that a text of full length needs.
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.rarity
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        out, start = [], 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and end - start < 64 and (chars < _CHARS_AT_ONCE or end == start):
                chars += len(texts[end] or "")
                end += 1
            counts = ngram_counts([t or "" for t in texts[start:end]])
            scores = self.vectors(counts) @ self.centroids.T if self.languages else np.zeros((end - start, 1))
            best = scores.argmax(axis=1)
            lettered = counts.any(axis=1) & bool(self.languages)
            score = np.where(lettered, np.clip(scores[np.arange(len(best)), best], 0, 1), 0.0)
            limit = self.limits[self.language_of[best]] * _fullness(counts) if self.languages else 0.0
            names = np.array([*self.languages, UNDETERMINED], dtype=object)
            lang = names[np.where(lettered, self.language_of[best] if self.languages else 0, len(self.languages))]
            out.append(pd.DataFrame({"lang": lang, "score": score, "rejected": ~lettered | (score < np.maximum(limit, LEAST_SCORE))}))
            start = end
        return pd.concat(out) if out else pd.DataFrame({"lang": [], "score": [], "rejected": []})


def _fullness(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum((counts > 0).sum(axis=1) / _FULL_NGRAMS, 1))


def _likeness_of_others(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The largest cosine of each vector with the centroids, its own cluster's taken without it."""
    scores = vectors @ centroids.T
    own, row = scores.argmax(axis=1), np.arange(len(vectors))
    sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centroids))])
    rest = sums[own] - vectors
    scores[row, own] = (rest * vectors).sum(axis=1) / np.maximum(np.linalg.norm(rest, axis=1), 1e-6)
    return scores.max(axis=1)


def _clustered(vectors: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Unit centroids of up to ``k`` clusters by cosine."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(12):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on a sample of the rows whose text and language are not NULL."""
    send_small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    rows = rows.withColumn("draw", F.xxhash64("text", F.lit("language sample")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    last = {r["lang"]: r["last"] for r in drawn.groupBy("lang").agg(F.max("draw").alias("last")).collect()}
    languages = sorted(last)
    if not languages:
        return LanguageModel([], np.zeros(BINS), np.zeros((1, BINS)), np.zeros(1, dtype=int), np.zeros(0))
    until = F.element_at(F.create_map(*[F.lit(x) for pair in last.items() for x in pair]), F.col("lang"))
    texts = rows.where(F.col("draw") <= until).groupBy("lang", "draw").agg(F.min("text").alias("text")).select("lang", "text")

    def counted(batches):
        for b in batches:
            for i in range(0, len(b), 64):
                part = b.iloc[i : i + 64]
                counts = np.minimum(ngram_counts(part["text"].tolist()), 65535).astype("<u2")
                yield pd.DataFrame({"lang": part["lang"], "counts": [c.tobytes() for c in counts]})

    sample = texts.mapInPandas(counted, "lang string, counts binary").toPandas()
    sample = sample.sort_values(["lang", "counts"])
    counts = np.frombuffer(b"".join(sample["counts"]), dtype="<u2").reshape(-1, BINS).astype(np.float32)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(languages, rarity, np.zeros((0, BINS), np.float32), np.zeros(0, dtype=int), np.full(len(languages), np.inf))
    vectors, of = model.vectors(counts), sample["lang"].to_numpy()
    for i, name in enumerate(languages):
        if (of == name).any():
            found = _clustered(vectors[of == name], CENTROIDS, i)
            model.centroids = np.concatenate([model.centroids, found])
            model.language_of = np.concatenate([model.language_of, np.full(len(found), i)])
            lettered = (of == name) & counts.any(axis=1)
            if lettered.sum() >= _LEAST_TEXTS:
                alike = _likeness_of_others(vectors[lettered], found) / _fullness(counts[lettered])
                model.limits[i] = _MARGIN * np.quantile(alike, _ODD_SHARE)
    lowest = model.limits.min()
    model.limits[np.isinf(model.limits)] = lowest if np.isfinite(lowest) else 0.0
    return model


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score (0 to 1) and rejected for each text."""

    @F.pandas_udf(_PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict([t if isinstance(t, str) else None for t in texts])

    return predict(text)


def with_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents that ``model`` does not reject, unchanged."""
    send_small_batches(docs.sparkSession)
    found = free_name(docs, "_language")
    kept = docs.withColumn(found, predicted(F.col(f"`{text}`"), model)).where(~F.col(f"{found}.rejected"))
    return kept.drop(found)


def document_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict every document's language with a model that has not seen a third of them.

    The third, ``held_out``, has crc32(key) mod 3 = 1 and serves to measure accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out), text, lang)
    found = docs.select(key, held_out.alias("held_out"), predicted(F.col(text), model).alias("p"))
    return found.select(
        key, "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.rejected").alias("rejected")
    )
