"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al. ("Connected
components in MapReduce and beyond"): each turns every node's links into links
to its smallest neighbour, so a hub is never gathered in one task, and the
links shrink to one star per component in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import written


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    low = links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    joined = links.join(low, "node")
    if larger_only:
        joined = joined.where(F.col("other") > F.col("node"))
        return joined.select(F.col("other").alias("node"), F.col("low").alias("other"))
    moved = joined.select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.unionByName(low.select("node", F.col("low").alias("other")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``node``, ``other``: two long ids a row).

    The component is the smallest id that can be reached.  Links may repeat,
    point either way; a link with a NULL end is ignored, and a node linked only
    to itself has no row.  No links give no rows.
    """
    ends = links.where(F.col("node").isNotNull() & F.col("other").isNotNull())
    stars = written(
        ends.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links"
    )
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = written(_to_smallest(both, larger_only=True).distinct(), "large-star")
        stars = written(
            _to_smallest(large, larger_only=False).where(F.col("node") >= F.col("other")).distinct(), "small-star"
        )
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.groupBy("node").agg(F.min("other").alias("component"))
