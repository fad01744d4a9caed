"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node with the smallest node that can be reached from it.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and ``label``
    for each node that has a link. In each round a node takes the smallest
    label among its neighbours, then the label of the node that it is labelled
    with, which halves the way that is left. Rounds are stored, so a lost
    executor costs one round.

    Both directions of a link come from one row. Computing ``links`` once for
    each direction could give two different sets, as the order of rows may
    decide which of several equivalent links are returned.
    """
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.where("a <> b").select(ends.alias("link")).select("link.*").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearest = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = nearest.join(ahead, "label").select("node", "old", F.least("label", "next").alias("label"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
