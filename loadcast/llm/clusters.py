"""Centroid clustering of vectors whose columns are dealt out over tasks.

Vectors become whole numbers, so that all sums are exact and no order of adding changes
a result. They are stored in chunks of some thousand vectors, and each chunk in blocks of a few columns.
In a round, each block's task adds up squared differences to its columns of the centroids. These partial
distances are summed for each chunk and the smallest sum picks a vector's centroid. The
picks go back to the blocks, where each group of columns adds up its members and
updates its own part of the centroids. Blocks keep their place from round to round: only partial distances and picks move.
The driver holds no more than the centroids.

Defined results: vectors of another length, or with a component that is NULL, not finite, or of 2**17 or
more in size (whose distances may not fit in 64 bits), take no part. A NULL id counts as an empty one when
starting centroids are drawn. Repeated rows count as often as they stand. With fewer vectors than centroids, there are
as many centroids as vectors. Ties go to the smaller centroid, and a centroid without vectors
stays where it was.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import send_small_batches, stored

#: Components are multiplied by this and cut to whole numbers.
SCALE = 1024
_LARGEST = float(1 << 17)
_BLOCK = 16


def whole_vectors(embeddings: DataFrame, width: int, key: str, vector: str) -> DataFrame:
    """(id, vector): vectors that take part, as whole numbers."""
    rows = embeddings.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x) < _LARGEST, F.lit(False)))
    rows = rows.where((F.size("vector") == width) & fits)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(SCALE * x.cast("double"))))


def _cut(width: int):
    """One row per chunk and block; the first block of a chunk also has the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            if not len(batch):
                continue
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype("<i4")
            blocks = range(-(-width // _BLOCK))
            ids = batch.column("id")
            ids = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * len(blocks), pa.int32()), ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(TaskContext.get().partitionId() << 32) + n] * len(blocks), pa.int64()),
                    pa.array(blocks, pa.int32()),
                    ids,
                    pa.array([x[:, b * _BLOCK : (b + 1) * _BLOCK].tobytes() for b in blocks], pa.binary()),
                ],
                ["chunk", "block", "ids", "part"],
            )

    return cut


def _columns(part: bytes, centroids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's numbers, and the same columns of the centroids."""
    own = centroids[:, block * _BLOCK : (block + 1) * _BLOCK]
    return np.frombuffer(part, dtype="<i4").reshape(-1, own.shape[1]).astype(np.int64), own


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(chunk, cluster, distance): for each chunk the picks and squared distances of its vectors, packed."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for block, part in zip(batch["block"], batch["part"], strict=True):
                x, own = _columns(part, centroids, block)
                sums.append(np.stack([((x - c) ** 2).sum(axis=1) for c in own]).tobytes())
            yield pd.DataFrame({"chunk": batch["chunk"], "sums": sums})

    def picked(rows: pd.DataFrame) -> pd.DataFrame:
        whole = sum(np.frombuffer(s, dtype=np.int64) for s in rows["sums"]).reshape(len(centroids), -1)
        cluster = whole.argmin(axis=0)
        best = np.take_along_axis(whole, cluster[None], axis=0)
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "cluster": [cluster.astype("<i4").tobytes()], "distance": [best.tobytes()]})

    parts = blocks.select("chunk", "block", "part").mapInPandas(partial, "chunk long, sums binary")
    return parts.groupBy("chunk").applyInPandas(picked, "chunk long, cluster binary, distance binary")


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids at the whole-number means of the vectors nearest to them."""
    k = len(centroids)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = defaultdict(int), defaultdict(int)
        for batch in batches:
            for block, part, cluster in zip(batch["block"], batch["part"], batch["cluster"], strict=True):
                x, own = _columns(part, centroids, block)
                members = np.frombuffer(cluster, dtype="<i4") == np.arange(k)[:, None]
                sums[block] = sums[block] + members.astype(np.int64) @ x
                counts[block] = counts[block] + members.sum(axis=1)
        yield pd.DataFrame({"block": list(sums), "sums": [s.tobytes() for s in sums.values()], "counts": [c.tobytes() for c in counts.values()]})

    def updated(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["block"].iloc[0])
        own = centroids[:, block * _BLOCK : (block + 1) * _BLOCK]
        # Python's numbers, which don't overflow.
        sums = sum(np.frombuffer(s, dtype=np.int64).astype(object) for s in rows["sums"]).reshape(own.shape)
        counts = sum(np.frombuffer(c, dtype=np.int64) for c in rows["counts"]).tolist()
        new = [[int(s) // n for s in row] if n else old.tolist() for row, n, old in zip(sums, counts, own, strict=True)]
        return pd.DataFrame({"block": [block], "centroids": [new]})

    picks = _nearest(blocks, centroids).select("chunk", "cluster", F.explode(F.sequence(F.lit(0), F.lit(-(-centroids.shape[1] // _BLOCK) - 1))).alias("block"))
    members = blocks.select("chunk", "block", "part").join(picks, ["block", "chunk"])
    sums = members.select("block", "part", "cluster").mapInPandas(summed, "block int, sums binary, counts binary")
    new = sums.groupBy("block").applyInPandas(updated, "block int, centroids array<array<long>>").collect()
    return np.concatenate([np.array(r["centroids"], dtype=np.int64) for r in sorted(new, key=lambda r: r["block"])], axis=1)


def clustered(
    embeddings: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector: ``key``, cluster, its squared distance, the sums of distances over its cluster
    (cluster_inertia) and over all (inertia), and the SHA-256 of its centroid's numbers, joined by commas.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``.
    """
    send_small_batches(embeddings.sparkSession)
    vectors = whole_vectors(embeddings, width, key, vector)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(draw, "vector").limit(k).collect()
    columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    kind = dict(vectors.dtypes)["id"]
    if not first:
        return embeddings.sparkSession.createDataFrame([], f"`{key}` {kind}, {columns}")
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)

    blocks = stored(vectors.mapInArrow(_cut(width), f"chunk long, block int, ids array<{kind}>, part binary"), "blocks")
    tasks = int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = blocks.repartition(tasks, "block", "chunk").persist(StorageLevel.DISK_ONLY)
    try:
        for _ in range(rounds):
            centroids = _moved(placed, centroids)
        picks = stored(_nearest(placed, centroids), "picks")
    finally:
        placed.unpersist()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cluster, distance in zip(*(batch.column(c) for c in ("ids", "cluster", "distance")), strict=True):
                numbers = np.frombuffer(cluster.as_py(), dtype="<i4"), np.frombuffer(distance.as_py(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([ids.values, *map(pa.array, numbers)], ["id", "cluster", "distance"])

    listed = blocks.where("block = 0").select("chunk", "ids").join(picks, "chunk").select("ids", "cluster", "distance")
    members = stored(listed.mapInArrow(rows, f"id {kind}, cluster int, distance long"), "members")
    # One row per centroid.
    sums = dict(members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, int(n), int(sum(sums.values())), digests[c]) for c, n in sums.items()]
    about = embeddings.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = members.join(F.broadcast(about), "cluster")
    return found.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
