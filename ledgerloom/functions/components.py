"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for links ``a``, ``b``.

    Each step gives every node the smallest label around it and then that
    label's own label, so long chains shrink by half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("n"))
                    .select("id", F.least("id", "n").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        new = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("new"))
        jump = new.select(F.col("id").alias("new"), F.col("new").alias("jump"))
        new = stored(new.join(jump, "new").select("id", F.least("new", "jump").alias("new"), "component"))
        changed = new.where("new <> component").limit(1).count()
        labels = new.select("id", F.col("new").alias("component"))
        if not changed:
            return labels
