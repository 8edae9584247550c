"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    return both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``edges`` has two columns of one ordered type; direction, repeats, loops
    and rows with a null don't matter. ``component`` is the smallest node that
    can be reached. Alternating large and small stars shorten paths of n nodes
    in about log(n) rounds, each over no more rows than there are links. The
    rounds end when a round changes nothing; each is checkpointed, so a lost
    executor costs that round's tasks only.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = _small_star(_large_star(now)).checkpoint()
    roots = now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
