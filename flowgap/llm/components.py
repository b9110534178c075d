"""Connected components of a link table, by repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgap.llm.storage import store


def _star(links: DataFrame) -> DataFrame:
    """Links (a, b), b the smaller, turned towards the smallest neighbour of each node in two steps."""
    # Each node passes its smallest neighbour (or itself) on to its larger neighbours.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = links.select(ways.alias("way")).select("way.a", "way.b")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = store(large.distinct(), "component-links")
    # Each node links itself and its smaller neighbours to the smallest of them.
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    ends = F.explode(F.array("a", "b"))
    return large.join(least, "a").select(ends.alias("a"), F.col("least").alias("b")).filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): node and component, the smallest node that it reaches.

    Links may repeat, run either way or join a node to itself; nodes without a link to
    another node are not in the result. The number of rounds grows with the logarithm of the
    longest chain. A node with very many links is no bottleneck: minima are combined before the
    shuffle, and its rows in a join can be split. Only a count and a checksum reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state, before = store(links, "component-links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        state, before = store(_star(state), "component-links"), now
    node = F.explode(F.array("a", "b")).alias("node")
    return state.select(node, F.col("b").alias("component")).distinct()
