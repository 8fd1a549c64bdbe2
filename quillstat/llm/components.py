"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.session import cut_lineage


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest node among them and itself.

    ``upward`` moves the larger neighbours, otherwise the smaller ones and the node.
    The minimum is aggregated before it meets the links again, so a node with very
    many links costs one small record per task and a join that Spark may split.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = both.join(least, "a")
    if upward:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b long): root is the smallest node it reaches.

    Alternates large-star and small-star steps until the links no longer change, which
    takes a number of steps logarithmic in the longest chain. Every step is written to the
    checkpoint folder, so a lost executor costs one step. No link, no rows.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = _state(links)
    while state[0]:
        links = cut_lineage(_stars(_stars(links, upward=True), upward=False))
        before, state = state, _state(links)
        if before == state:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
