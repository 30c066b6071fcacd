"""Mixing sources to target weights by Sainte-Lague apportionment.

Each word of the mix goes to the source with the highest quotient target / (2k - 1), k being the
source's next word. That gives whole numbers that follow the targets without bias, however small a
source is. The same rule splits a source's quota over its shards, by the shards'
sizes. A shard lays its documents end to end in a seeded order. The mix takes as many whole passes over it
as the quota holds, and the rest as a seeded choice of blocks of equally many words, the last of them in part.

A shard holds about as many documents as its source has shards, so neither
the documents of a shard nor the shards of a source pile up as sources grow. Sources may be many: no
task sees them all.

Defined results: documents without words take part with size 0 and nothing is
taken from them; NULL is a source of its own, the last one; repeated rows count
as documents of their own; the same rows and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.storage import free_name, stored
from loadcast.llm.words import words
from loadcast.operators.sequence import numbered

BLOCK_WORDS = 64
MOST_PASSES = 3
_LEAST_SHARD = 500
#: A prime above any number of blocks in a shard; multiples of it visit all blocks.
_STRIDE = (1 << 31) - 1


def _contested(claims: DataFrame, claim: str, seats: Column, n: Column, total: Column) -> DataFrame:
    """Add ``_sure``, the seats that each row wins in any case, and ``_most``, those it may win."""
    share = F.when(total > 0, F.col(claim) / total).otherwise(0.0)
    sure = F.floor(share * F.greatest(seats - n / 2, F.lit(0)) + 0.5)
    return claims.withColumns({"_sure": sure, "_most": F.floor(share * (seats + n / 2) + 0.5) + 1})


def _quotient(claim: str) -> Column:
    return F.col(claim) / (2 * F.col("_seat") - 1)


def _open_seats() -> Column:
    return F.explode(F.sequence(F.col("_sure") + 1, F.col("_most")))


def apportioned(claims: DataFrame, claim: str, seats: int, key: str) -> DataFrame:
    """Add ``quota``: ``seats`` split over all rows by ``claim`` with Sainte-Lague's divisors, ties by ``key``.

    A seat count just below the proportional one is sure; only the few seats left are ranked by quotient.
    """
    n, total = claims.agg(F.count("*"), F.coalesce(F.sum(claim), F.lit(0))).first()
    rows = stored(_contested(claims, claim, F.lit(seats), F.lit(n), F.lit(total)), "claims")
    left = seats - (rows.agg(F.sum("_sure")).first()[0] or 0) if total else 0
    ranked = numbered(rows.withColumn("_seat", _open_seats()), [F.desc(_quotient(claim)), F.asc_nulls_last(key), "_seat"], "_place")
    won = (F.col("_place") < left).cast("long")
    return ranked.groupBy(*claims.columns).agg((F.first("_sure") + F.sum(won)).alias("quota"))


def apportioned_within(claims: DataFrame, group: str, claim: str, seats: str, key: str) -> DataFrame:
    """Like :func:`apportioned`, but for each ``group`` by itself, whose rows all hold its ``seats``."""
    window = Window.partitionBy(group)
    rows = claims.withColumns({"_n": F.count("*").over(window), "_total": F.sum(claim).over(window)})
    rows = _contested(rows, claim, F.col(seats), F.col("_n"), F.col("_total"))
    rows = rows.withColumn("_left", F.col(seats) - F.sum("_sure").over(window)).withColumn("_seat", _open_seats())
    first = window.orderBy(F.desc(_quotient(claim)), F.asc_nulls_last(key), "_seat")
    won = (F.row_number().over(first) <= F.col("_left")) & (F.col("_total") > 0)
    out = rows.withColumn("_won", won.cast("long")).groupBy(*claims.columns)
    return out.agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def source_targets(sources: DataFrame, share: float = 1.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    ``share`` of all sizes is split by weight; no source gets more than three
    times its size, and what it can't take goes to the others by weight.
    """
    most = F.col("source_size") * MOST_PASSES
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    # Targets are level * weight. What full sources leave raises the level, which may fill more of them.
    level, full = 0.0, -1
    while True:
        fills = most <= level * F.col("weight")
        taken, n, weight = sources.agg(
            F.coalesce(F.sum(F.when(fills, most)), F.lit(0)), F.count_if(fills), F.coalesce(F.sum(F.when(~fills, F.col("weight"))), F.lit(0))
        ).first()
        if n == full or not weight:
            break
        level, full = (wanted - taken) / weight, n
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(float(level)) * F.col("weight")))


def repeating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3 ... for the sources in order of code points, NULL last."""
    placed = numbered(sources, [F.asc_nulls_last("source")], "weight")
    return placed.withColumn("weight", F.col("weight") % 3 + 1)


def _words_taken() -> Column:
    """Words taken from a document at ``start`` of its shard's ``shard_size`` words, for a ``quota`` of words."""
    size, start, seed = F.col("size"), F.col("start"), F.col("seed")
    shard = F.greatest("shard_size", F.lit(1))
    quota = F.least(F.col("quota"), shard * MOST_PASSES)
    passes = F.floor(quota / shard)
    rest, whole = quota - passes * shard, F.floor(shard / BLOCK_WORDS)

    def from_block(block: Column) -> Column:
        # The short block at the end comes last.
        turn = F.when(block < whole, F.pmod(block * _STRIDE + seed, F.greatest(whole, F.lit(1)))).otherwise(whole)
        length = F.greatest(F.least(rest - turn * BLOCK_WORDS, F.lit(BLOCK_WORDS)), F.lit(0))
        begin = block * BLOCK_WORDS
        return F.greatest(F.least(begin + length, start + size) - F.greatest(begin, start), F.lit(0)).cast("long")

    blocks = F.sequence(F.floor(start / BLOCK_WORDS), F.floor((start + size - 1) / BLOCK_WORDS))
    partly = F.aggregate(blocks, F.lit(0).cast("long"), lambda sum_, b: sum_ + from_block(b))
    return F.when(size > 0, passes * size + F.when(rest > 0, partly).otherwise(0)).otherwise(0).cast("long")


def mix(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add source_size, target and taken (words) to rows of ``key``, ``source`` and ``size``.

    ``targets`` has one row per source, as :func:`source_targets` gives it, with its number of ``docs``.
    """
    seats = round(targets.agg(F.sum("target")).first()[0] or 0)
    quotas = apportioned(targets, "target", seats, "source")
    quotas = stored(quotas.withColumnRenamed("quota", "source_quota").drop("weight"), "quotas")
    shards = F.ceil(F.col("docs") / F.greatest(F.sqrt("docs"), F.lit(float(_LEAST_SHARD))))
    order = F.xxhash64("key", F.lit(seed))
    placed = sized.join(quotas.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("key", F.lit(seed), F.lit("shard")), shards))
    by_shard = placed.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    by_shard = apportioned_within(by_shard, "source", "shard_size", "source_quota", "shard")
    by_shard = by_shard.select(
        F.col("source").alias("of"), F.col("shard").alias("part"), "quota", "shard_size",
        F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.lit(_STRIDE)).alias("seed"),
    )
    along = Window.partitionBy("source", "shard").orderBy(order, "key", "size")
    placed = placed.withColumn("start", F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))
    return placed.join(by_shard, same).select("key", "source", "size", "source_size", "target", _words_taken().alias("taken"))


def mixed_words(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """For each document its size in words, its source's size and target, and the words taken."""
    sized = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), F.size(words(F.col(f"`{text}`"))).cast("long").alias("size")
    )
    sized = stored(sized, "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    taken = mix(sized, source_targets(repeating_weights(sources)), seed)
    return taken.withColumnRenamed("key", key)


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in whole copies.

    A fraction of a copy is rounded up or down by a seeded draw, so that sources keep their shares.
    """
    taken = mixed_words(docs, key, text, source, seed)
    # Rows with the same key, source and size share what they were given.
    k, s, z, n = (free_name(docs, c) for c in ("_key", "_source", "_words", "_copies"))
    taken = taken.groupBy(F.col(key).alias(k), F.col("source").alias(s), F.col("size").alias(z)).agg(F.avg("taken").alias("taken"))
    draw = F.pmod(F.xxhash64(k, s, z, F.lit(seed), F.lit("copy")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("taken") / F.col(z) + draw).cast("int")
    taken = stored(taken.where(F.col(z) > 0).select(k, s, z, copies.alias(n)).where(F.col(n) > 0), "copies")
    size, copy = free_name(docs, "_size"), free_name(docs, "_copy")
    sized = docs.withColumn(size, F.size(words(F.col(f"`{text}`"))).cast("long"))
    same = F.col(f"`{key}`").eqNullSafe(F.col(k)) & F.col(f"`{source}`").eqNullSafe(F.col(s)) & (F.col(size) == F.col(z))
    # Both sides grow with the corpus, so neither is sent whole to every executor.
    found = sized.join(taken.hint("merge"), same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(n))))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])
