"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triage.llm.tables import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (long); null ends and self-links say
    nothing.  Returns ``id``, ``label`` for nodes with a link to another.
    Each step points nodes at ever smaller neighbours (alternating large-star
    and small-star steps), so long chains fold in a logarithmic number of steps.
    Only minima are aggregated; no node's neighbours are ever gathered in one place.
    """
    edges = cut(links.where("a != b")
                .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, F.col("v") > F.col("u"), own=False)
        folded = cut(_star(large, F.lit(True), own=True))
        # A fixed point is a set of stars: every node points once, at a root that points nowhere.
        same = (folded.select("u", "v", F.lit(1).alias("n")).union(edges.select("u", "v", F.lit(-1).alias("n")))
                .groupBy("u", "v").agg(F.sum("n").alias("n")).where("n != 0").isEmpty())
        edges = folded
        if same:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("label"))


def _star(edges: DataFrame, moved, own: bool) -> DataFrame:
    """Join each node's ``moved`` neighbours, and with ``own`` the node itself, to its smallest one."""
    roots = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("root"))
    linked = edges.where(moved).join(roots, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    if own:
        linked = linked.union(roots.select("u", F.col("root").alias("v")))
    return linked.where("u != v").distinct()
