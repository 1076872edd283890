"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cirrus.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node with a link.

    In each round every node points to its smallest neighbour, pointers are
    followed once more, and the links are redrawn between the nodes pointed to.
    Links inside a group vanish, so the rounds grow with the logarithm of the
    longest chain. Links and pointers stay distributed throughout.
    """
    low, high = F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    left = materialize(links.select(low, high).filter("a < b").distinct(), "component-links")
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("label", F.col("node"))
    while not left.isEmpty():
        ends = left.union(left.select("b", "a"))
        nearest = ends.groupBy(F.col("a").alias("from")).agg(F.least(F.col("from"), F.min("b")).alias("to"))
        nearest = materialize(nearest, "component-pointers")
        further = nearest.select(F.col("from").alias("to"), F.col("to").alias("next"))
        pointers = materialize(nearest.join(further, "to").select("from", F.col("next").alias("to")), "component-pointers")

        def moved(table: DataFrame, column: str) -> DataFrame:
            """``table`` with ``column`` replaced by what its node points to."""
            at = pointers.select(F.col("from").alias(column), "to")
            return table.join(at, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")

        labels = materialize(moved(labels, "label"), "component-labels")
        redrawn = moved(moved(left, "a"), "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        left = materialize(redrawn.filter("a < b").distinct(), "component-links")
    return labels.select("node", "label")
