"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b): the smallest node it is linked with.

    Each round a node takes the smallest label among its neighbours, then that label's own label,
    so paths shorten by half.  All steps are aggregates and joins; no component meets in one task.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
    both = written(both.distinct(), "edges")
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component"))
    labels = written(labels, "labels")
    while True:
        near = both.join(labels.toDF("other", "theirs"), "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        lower = labels.join(near, "node").select(
            "node", F.least("component", "theirs").alias("component"), (F.col("theirs") < F.col("component")).alias("moved")
        )
        jump = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = lower.join(jump, "component", "left").select("node", F.coalesce("next", "component").alias("component"), "moved")
        after = written(after, "labels")
        labels = after.drop("moved")
        if after.filter("moved").isEmpty():
            return labels
