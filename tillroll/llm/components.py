"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that can be reached.

    Each round every node takes the smallest root among its neighbours, then
    that root's own root, so long chains shrink quickly.  Rounds are stored, and
    end when nothing changes.  Nodes with many links are spread by partial sums
    and by adaptive skew joins.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = (both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        step = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        step = stored(step, "roots")
        jump = step.select(F.col("node").alias("next"), F.col("next").alias("far"))
        step = stored(step.join(jump, "next").select("node", "root", F.least("next", "far").alias("next")), "roots")
        roots = step.select("node", F.col("next").alias("root"))
        if step.where("next < root").isEmpty():
            return roots
