"""Connected components of a large graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    links has two columns, a and b. Every pass points each node's neighbours at
    the smallest of them, first the larger neighbours, then the smaller ones,
    until every group is a star around its smallest node. A group's diameter
    shrinks by half or more in a pass. Returns (node, component); nodes without
    a link to another node are left out.
    """
    # Stored first: a pass reads its edges several times, and the links may be costly to find.
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(lowest, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = (larger.join(lowest, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                             F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
                   .select("e.*").where("node <> to").distinct())
        edges = stored(smaller, "components")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component"))
