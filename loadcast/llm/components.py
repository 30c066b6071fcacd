"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long; any direction, repeats allowed).

    Each round joins every node to its first neighbour in a hashed order and
    carries the links over to the joined nodes; a component of n nodes is one
    node after about log n rounds. Only links between different joined nodes go
    on, and each round's tables are written to the shared folder. No links give
    no rows; links from a node to itself are ignored.
    """

    def order(c: str):
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))

    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = links.where("a <> b").select(both.alias("link")).select("link.*").distinct()
    links = stored(links, "links")
    roots = None
    while not links.isEmpty():
        first = F.least(F.min(order("b")), order("a"))["node"]
        joined = stored(links.groupBy("a").agg(first.alias("root")), "joined")
        if roots is None:
            roots = joined.select(F.col("a").alias("node"), "root")
        else:
            moved = joined.select(F.col("a").alias("root"), F.col("root").alias("moved"))
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("moved", "root").alias("root"))
            roots = stored(roots, "roots")
        to_a = joined.select("a", F.col("root").alias("root_a"))
        to_b = joined.select(F.col("a").alias("b"), F.col("root").alias("root_b"))
        links = links.join(to_a, "a").join(to_b, "b").where("root_a <> root_b")
        links = stored(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
