"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors go to posting lists by their nearest centroids. The centroids come from a
sample of the vectors, which is halved again and again at the median between
two of its means, so that lists are about equally long. A vector near a border is also
kept in the lists of centroids almost as near. A graph over the centroids, small enough
for every task's memory, finds the nearest ones for a vector without comparing all. A query reads
all lists whose centroids are not much further than its nearest one, however many these are: few where
vectors lie in small groups, most where they are one large cloud. (Only a query that has more such lists than
a search of the graph returns is compared with all centroids.) Short lists that lie side by side
are read together, so that a query is not sent out once for each.

A query first reads the lists around it. Its last neighbour there sets the score that vectors of further lists
have to reach, so these return few candidates.

One more coordinate gives all vectors the same length, which turns the largest inner
product into the smallest distance. Every vector is indexed; equal vectors are indexed once, with
their smallest ids, and all of these come back. Long lists, and lists
with many queries, are cut into pieces that are compared apart.

Defined results: vectors that are NULL, zero, or hold a NULL or a non-finite number take no part, nor
do those of another length than most. Rows that repeat an id and its vector count once.
A query without any other vector has no neighbours; ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import stored

SAMPLE = 20_000
LIST_ROWS = 400
#: At least so many sampled vectors make a centroid.
_LEAST_SAMPLED = 8
BORDER_RATIO = 1.06
BORDER_LISTS = 4
QUERY_RATIO = 1.35
#: Lists that a query reads however far their centroids are.
LEAST_LISTS = 4
_LINKS = 16
_BEAM = 48
#: Lists that a search of the graph returns for a query.
_SEARCHED = 32
_PIECE = 8192
#: Pairs whose scores are summed at once.
_PAIRS = 100_000
#: Neighbouring lists are read together up to about so many vectors.
_TOGETHER = _PIECE // 2


@dataclass
class Centroids:
    """Centroids and, for each, the others that a search goes on to."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, lists: int) -> Centroids:
        parts = [sample]
        while len(parts) < lists:
            parts = [half for part in parts for half in _halves(part)]
        points = np.stack([p.mean(axis=0) for p in parts if len(p)])
        order = np.argsort(_distances(points, points), axis=1, kind="stable")
        # Some far ones keep the graph in one piece.
        far = np.random.default_rng(0).integers(0, len(points), (len(points), _LINKS // 4))
        return cls(points, np.concatenate([order[:, 1 : _LINKS + 1], far], axis=1))

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``k`` nearest centroids of each vector, nearest first, and their distances."""
        n, width = len(vectors), min(len(self.points), max(2 * k, _BEAM))
        rows = np.arange(n)[:, None]
        entries = np.linspace(0, len(self.points) - 1, width).astype(int)
        beam = np.tile(entries, (n, 1))
        far = _distances(vectors, self.points[entries])
        seen = np.zeros((n, len(self.points)), dtype=bool)
        seen[:, entries] = True
        done = np.zeros((n, len(self.points)), dtype=bool)
        while True:
            # Each search goes on from its nearest centroid that it hasn't left yet.
            left = np.where(done[rows, beam], np.inf, far)
            best = left.argmin(axis=1)
            if np.isinf(left[rows[:, 0], best]).all():
                break
            at = beam[rows[:, 0], best]
            done[rows[:, 0], at] = True
            new = self.links[at]
            gap = np.sqrt(np.maximum(((self.points[new] - vectors[:, None]) ** 2).sum(axis=2), 0))
            gap[seen[rows, new]] = np.inf
            repeated = np.sort(new, axis=1)
            if (repeated[:, 1:] == repeated[:, :-1]).any():
                same = (new[:, :, None] == new[:, None, :]) & np.tri(new.shape[1], k=-1, dtype=bool)
                gap[same.any(axis=2)] = np.inf
            seen[rows, new] = True
            beam, far = np.concatenate([beam, new], axis=1), np.concatenate([far, gap], axis=1)
            keep = np.argsort(far, axis=1, kind="stable")[:, :width]
            beam, far = beam[rows, keep], far[rows, keep]
        return beam[:, :k], far[:, :k]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _halves(part: np.ndarray) -> list[np.ndarray]:
    """Two equal halves, cut across the line between two means."""
    if len(part) < 2:
        return [part]
    a, b = part[0], part[((part - part[0]) ** 2).sum(axis=1).argmax()]
    for _ in range(4):
        near_a = (part @ (a - b)) > np.median(part @ (a - b))
        if near_a.all() or not near_a.any():
            break
        a, b = part[near_a].mean(axis=0), part[~near_a].mean(axis=0)
    order = np.argsort(part @ (a - b), kind="stable")
    return [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]


def _usable(vector: Column) -> Column:
    infinite = float("inf")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def _in_lists(vectors: DataFrame, centroids: Centroids, longest: float, together: int, asking: bool) -> DataFrame:
    """Rows of ``vectors`` (with ``vector``), once for each ``together`` lists they are kept in or, if ``asking``, have to read."""
    n = len(centroids.points)

    def read(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, far = centroids.nearest(x, min(_SEARCHED, n))
        least = min(LEAST_LISTS, n) - 1
        reach = np.maximum(far[:, 0] * QUERY_RATIO, far[:, least])
        row, place = np.nonzero(far <= reach[:, None])
        lists = lists[row, place]
        more = np.flatnonzero(far[:, -1] <= reach) if n > _SEARCHED else []
        if len(more):
            inner = ~np.isin(row, more)
            all_row, all_lists = np.nonzero(_distances(x[more], centroids.points) <= reach[more, None])
            row, lists = np.concatenate([row[inner], more[all_row]]), np.concatenate([lists[inner], all_lists])
        return row, lists

    def kept(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, far = centroids.nearest(x, min(BORDER_LISTS, n))
        row, place = np.nonzero(far <= far[:, :1] * BORDER_RATIO)
        return row, lists[row, place]

    def place(batches):
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.iloc[i : i + 512]
                x = np.stack(part["vector"].to_numpy()).astype(np.float64)
                if asking:
                    # Only a query's direction counts.
                    x = np.column_stack([x * (longest / np.linalg.norm(x, axis=1, keepdims=True)), np.zeros(len(x))])
                else:
                    x = np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))])
                row, lists = read(x) if asking else kept(x)
                row, lists = np.divmod(np.unique(row * n + lists // together), n)
                home = centroids.nearest(x, 1)[0][:, 0] // together
                yield part.iloc[row].assign(list=lists, home=lists == home[row])

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInPandas(place, f"{schema}, list int, home boolean")


def _best(q: np.ndarray, x: np.ndarray, first_ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the ``k`` best vectors for each query that reach its ``least`` score, ties by id."""
    rough = q @ x.T
    # Room for what sums differ in when they are added up in another order.
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    last = np.maximum(-np.partition(-rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1], least) - slack
    row, col = np.nonzero(rough >= last[:, None])
    # Summed anew in one fixed order, so that a pair has one score wherever it is compared.
    scores = np.concatenate([(q[row[i : i + _PAIRS]] * x[col[i : i + _PAIRS]]).sum(axis=1) for i in range(0, len(row), _PAIRS)] or [np.zeros(0)])
    order = np.lexsort((first_ids[col], -scores, row))
    row, col, scores = row[order], col[order], scores[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = (place < k) & (scores >= least[row])
    return row[keep], col[keep], scores[keep]


def _compared(k: int):
    """The ``k`` best vectors of a piece for each of its queries."""

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            x = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
            ids = vectors["ids"].to_numpy()
            first_ids = np.array([i[0] for i in ids])
            for i in range(0, len(queries), 256):
                part = queries.iloc[i : i + 256]
                q = np.stack(part["vector"].to_numpy()).astype(np.float64)
                row, col, scores = _best(q, x, first_ids, part["least"].to_numpy(), k)
                out.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[row], "score": scores, "ids": ids[col]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "score": [], "ids": []})

    return compare


def _met(asked: DataFrame, listed: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best vectors that each query finds in each of its lists."""
    # One row per list; both sides of a long list are cut into pieces, and each piece meets all of the other side.
    pieces = listed.groupBy("list").agg(F.ceil(F.count("*") / _PIECE).alias("pieces"))
    rounds = asked.groupBy("list").agg(F.ceil(F.count("*") / _PIECE).alias("rounds"))
    cut = stored(pieces.join(rounds, "list"), "cuts")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def own(c: str, n: str) -> Column:
        return F.pmod(F.xxhash64(c), F.col(n))

    asked = asked.join(cut, "list").withColumn("round", own("query_id", "rounds")).withColumn("piece", every("pieces")).drop("pieces", "rounds")
    listed = listed.join(cut, "list").withColumn("piece", own("ids", "pieces")).withColumn("round", every("rounds")).drop("pieces", "rounds")
    by = ["list", "piece", "round"]
    found = asked.groupBy(*by).cogroup(listed.groupBy(*by)).applyInPandas(_compared(k + 1), "query_id long, score double, ids array<long>")
    # A vector in several lists is found several times.
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id").distinct()
    return stored(found, "found")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for each query row."""
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where(_usable(F.col("vector")) & F.col("id").isNotNull())
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    shape = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    shape = shape.orderBy(F.desc("rows"), "n").first()
    if shape is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, longest = rows.where(F.size("vector") == shape["n"]), shape["longest"]

    # Equal vectors are one, with the k + 1 smallest ids: one of them may be the query itself.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    unique = rows.select("id", "vector").withColumn("place", first).where(F.col("place") <= k + 1)
    unique = stored(unique.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
    count = unique.count()
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / float(1 << 30)
    sample = unique.where(draw < SAMPLE / count).select("ids", "vector").toPandas()
    sample = sample.iloc[np.argsort([ids[0] for ids in sample["ids"]], kind="stable")]
    x = np.stack(sample["vector"].to_numpy()).astype(np.float64) if len(sample) else np.zeros((1, shape["n"]))
    x = np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))])
    centroids = Centroids.fitted(x, max(1, min(count // LIST_ROWS, len(x) // _LEAST_SAMPLED)))
    together = max(1, _TOGETHER * len(centroids.points) // max(count, 1))

    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    asked = stored(_in_lists(queries, centroids, longest, together, asking=True), "asked")
    listed = stored(_in_lists(unique, centroids, longest, together, asking=False), "lists")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = _met(asked.where("home").withColumn("least", F.lit(float("-inf"))), listed, k)
    least = near.withColumn("rank", rank).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    further = asked.where("NOT home").join(least, "query_id", "left").fillna(float("-inf"), ["least"])
    found = near.unionByName(_met(further, listed, k)).distinct()
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
