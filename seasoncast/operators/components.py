"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasoncast.session import ensure_checkpoint_dir


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """Replace the right side of each pair (a, b) by the least b that its a has; keep b linked to it."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    hung = pairs.join(least, "a")
    return hung.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("p")).select("p.*")


def least_reachable(links: DataFrame) -> DataFrame:
    """Give every linked node the least node it can reach.

    ``links`` has two columns of comparable ids, in any order. The result has
    ``node`` and ``root``, and no row for nodes that are their own root. Each
    round hangs nodes on their least neighbour, first from above and then from
    below, which takes a number of rounds that grows with the logarithm of the
    longest chain. Rounds aggregate and join on node ids, so a node with very
    many neighbours is never gathered in one task, and each round is stored in
    the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    left, right = links.columns
    pairs = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # From every node's view: neighbours above it move to its least neighbour, or to itself.
        ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        pairs = _hang_on_least(above).where("a > b").distinct().checkpoint()
