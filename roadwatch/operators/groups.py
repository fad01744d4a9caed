"""Groups of rows that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """Label every node with the smallest node that links lead to.

    ``links`` has the columns ``a`` and ``b``; a node linked with itself is a group of
    its own. Returns ``node`` and ``label``. In each round a node takes the
    smallest label around it, then the label of that node, so the number of
    rounds grows slowly with the length of a chain. Rounds are stored: a lost
    executor repeats one at most.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.select(ends.alias("link")).select("link.*").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = stored(moved.join(ahead, "label").select("node", "old", F.least("label", "next").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
