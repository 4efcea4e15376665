"""Connected components of a graph too large for one machine.

Each round replaces the links by shorter ones that keep the components: a
node's larger neighbours are tied to the smallest node it knows (large star),
then its smaller neighbours are (small star). The rounds end when every
component is a star around its smallest node, after about the logarithm of
the longest path. Links are joined and aggregated by node, never gathered in
one task, so a node may have any number of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsight.llm.staging import BROADCAST_ROWS, stage


def _with_lowest(links: DataFrame, few: bool) -> DataFrame:
    """Links (node, other) with ``low``, the smallest of the node's others."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(F.broadcast(lowest) if few else lowest, "node")


def _round(links: DataFrame, few: bool) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (
        _with_lowest(both, few)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
    )
    small = _with_lowest(large, few)
    return small.select(F.explode(F.array(
        F.struct(F.col("node"), F.col("low").alias("other")),
        F.struct(F.col("other").alias("node"), F.col("low").alias("other")),
    )).alias("link")).select("link.*").where(F.col("node") != F.col("other")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link, to a node that has none itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("up")), F.struct(F.col("other").alias("id"), F.lit(0).alias("up"))
    )).alias("end")).select("end.*")
    counts = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("links"))
    return counts.where((F.col("up") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node that has a link; component is its smallest reachable node.

    ``links`` has two columns of the same ordered type. Direction, repeats,
    links of a node to itself and links with NULL don't matter.
    """
    a, b = links.columns
    links = stage(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "links",
    )
    while not _are_stars(links):
        # A round looks up one row for each node, at most two for each link.
        links = stage(_round(links, 2 * links.count() <= BROADCAST_ROWS), "links")
    return links.select("node", F.col("other").alias("component")).union(
        links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    )
