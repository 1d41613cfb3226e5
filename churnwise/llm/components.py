"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of each node of links(a, b); a component is named by its smallest node.

    In each pass a node takes the smallest name among its own and its
    neighbours', then the name that this name's node holds, so that names travel
    twice as far with each pass.  Each pass is stored, so a lost executor costs
    no more than that pass.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("component")))
    while True:
        of_b = names.select(F.col("node").alias("b"), F.col("component").alias("offered"))
        offers = stored(both.join(of_b, "b").groupBy(F.col("a").alias("node")).agg(F.min("offered").alias("offered"))
                        .join(names, "node").select("node", "component", F.least("component", "offered").alias("better")))
        onward = offers.select(F.col("node").alias("better"), F.col("better").alias("further"))
        after = stored(offers.join(onward, "better").select("node", "component", F.least("better", "further").alias("next")))
        names = after.select("node", F.col("next").alias("component"))
        if after.where("next != component").isEmpty():
            return names
