"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.llm.tables import discard, kept


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is one node of each class.

    Each round sends every node to its smallest neighbour and renames the edges
    accordingly, until none joins two names. Node ids have to be in random
    order (hashes): then a round shrinks even long chains by a constant factor.
    The smallest neighbour is an aggregate, so a hub with any number of edges
    is combined before the shuffle.
    """
    edges = kept(edges.where("a <> b").distinct(), "components")
    names = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        step = kept(step, "components")
        if names is None:
            names = kept(step.select(F.col("a").alias("node"), F.col("to").alias("component")), "components")
        else:
            renamed = names.join(step, names["component"] == step["a"], "left")
            renamed = kept(renamed.select("node", F.coalesce("to", "component").alias("component")), "components")
            discard(names)
            names = renamed
        to_a = step.select("a", F.col("to").alias("new_a"))
        to_b = step.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        left = edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        left = kept(left.where("a <> b").distinct(), "components")
        discard(edges, step)
        edges = left
        if edges.isEmpty():
            discard(edges)
            return names
