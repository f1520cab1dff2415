"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matrika.llm.storage import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node of ``links`` with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, root.

    ``links`` has two columns of integers, a and b, in any direction and
    number; root is the smallest node of the component. Nodes are moved under
    their smallest neighbour, first the larger ones and then the smaller ones,
    until every component is a star around its root. Each turn writes its
    links to the shared folder; the number of turns follows the logarithm of
    the longest path. Nulls and links of a node to itself are left out.
    """
    turn = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = None
    while True:
        now = turn.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = turn.unionByName(turn.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_nearest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        low = _nearest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
        turn = stored(small.where("a != b").distinct(), "components")
    return turn.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        turn.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
