"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of steps.

    ``links`` has two columns of one orderable type; their order doesn't
    matter.  Nodes that only link to themselves, and roots, are left out.

    Every node hands its larger neighbours, then its smaller ones, to the
    smallest of them, until each component is a star around its root.  This
    takes about as many passes as the logarithm of the longest path.  Each pass
    is written to shared storage; the smallest neighbour of a node with very
    many links is an aggregate, not a group held by one task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = staged(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while state != (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()):
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = staged(edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
