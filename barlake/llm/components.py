"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Every round a node takes the smallest name among its neighbours, then the
    name that this one has itself, so names travel twice as far each time.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    named = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("name")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(named, F.col("b") == F.col("node")).groupBy("a").agg(F.min("name").alias("near"))
        heard = named.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("name").alias("old"), F.least("name", "near").alias("name"))
        far = named.select(F.col("node").alias("name"), F.col("name").alias("far"))
        named = saved(heard.join(far, "name", "left").select(
            "node", "old", F.least("name", F.coalesce("far", "name")).alias("name")))
        if named.filter("name <> old").isEmpty():
            return named.select("node", F.col("name").alias("component"))
        named = named.select("node", "name")
