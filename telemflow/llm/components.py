"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemflow.llm.tables import written


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (a, b: bigint).

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of links never grows, and the
    rounds grow with the logarithm of the number of nodes. Each round is written to the
    shared folder.
    """
    links = written(links.filter("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.filter("b > a").join(least, "a").selectExpr("b a", "low b")
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").selectExpr("b a", "low b").filter("a <> b").unionByName(low.selectExpr("a", "low b"))
        links = written(smaller.distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.selectExpr("a node", "b component").unionByName(links.selectExpr("b node", "b component").distinct())
        state = now
