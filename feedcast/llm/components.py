"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.llm.shared import stored


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node connected with each node that has an edge: ``node``, ``label``.

    Each round takes the smallest label among a node's neighbours and then that label's own label, so that
    the number of rounds grows with the logarithm of a component's diameter. Rounds are
    written to shared storage; nothing but a count reaches the driver.
    """
    both = stored(edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
                  .union(edges.select(F.col(b), F.col(a))).distinct(), "edges")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("least"))
                    .select("node", F.least("node", "least").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("via"), F.col("label").alias("old"))
        after = stored(lower.join(labels.select(F.col("node").alias("via"), "label"), "via")
                       .select("node", F.least("via", "label").alias("label"), "old"), "labels")
        labels = after.drop("old")
        if after.where(F.col("label") != F.col("old")).isEmpty():
            return labels
