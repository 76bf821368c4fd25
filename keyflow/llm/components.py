"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.columns import written


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of the links (``a``, ``b``): the smallest id it reaches.

    Each round gives every id the smallest label around it and then that
    label's own label, so distances shrink by half.  Labels are written after
    each round.  All steps aggregate before they shuffle rows of one id.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    edges = written(both, "edges")
    labels = written(edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = edges.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy("a").agg(
            F.min("component").alias("near"))
        lower = labels.join(near.withColumnRenamed("a", "id"), "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jumps = labels.select(F.col("id").alias("step"), F.col("component").alias("jump"))
        moved = written(lower.join(jumps, "step").select(
            "id", "old", F.least("step", "jump").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("old <> component").isEmpty():
            return labels
