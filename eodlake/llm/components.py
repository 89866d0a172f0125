"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import checkpoint_root


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    The large star moves the neighbours greater than the node, the small star the node and
    its smaller neighbours. The minimum is aggregated before the exchange; the links of a node
    with very many neighbours are joined to it by id, and adaptive execution splits such a join.
    """
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        ends = F.explode(F.array(F.col("a"), F.col("b")))
        moved = moved.select(ends.alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` holds node pairs ``a``, ``b`` of one type in any order; pairs with a null or of
    a node with itself say nothing. Large-star and small-star passes alternate until the
    links no longer change; each pass is checkpointed, so its plan does not grow and lost
    executors cost one pass at most. No links give an empty result.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        row = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == tuple(row) or not row[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = tuple(row)
        links = _star(_star(links, large=True), large=False).checkpoint()
