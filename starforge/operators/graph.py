"""Connected components of a bipartite graph by distributed min-label propagation.

Nodes of one side (here security codes) start labelled by themselves. Each
round, every node of the other side (ID numbers) takes the smallest label of
its neighbours and hands it back; a node keeps the smallest label it has
seen, and then the label of its label (pointer jumping, so long chains shrink
by half each round). Rounds repeat until no label changes, so each component
ends up labelled by its smallest member however long its chains are. Each
round is three joins (a big component's label is a hot join key, split by
adaptive skew-join handling) and two map-side-combined ``min`` aggregations;
its result is materialized so lineage never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def bipartite_components(nodes: DataFrame, edges: DataFrame, node: str, via: str) -> DataFrame:
    """``node, component``: the smallest ``node`` value reachable through shared ``via`` values.

    ``nodes`` holds every node once (isolated ones too); ``edges`` holds
    distinct ``(node, via)`` pairs.
    """
    labels = materialize(nodes.select(node, F.col(node).alias("label")))
    while True:
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("label"))
        offered = edges.join(via_label, via).groupBy(node).agg(F.min("label").alias("offered"))
        stepped = labels.join(offered, node, "left").select(
            node,
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
            F.col("label").alias("before"),
        )
        # Pointer jumping: a node also takes the label of its label, which halves long chains each round.
        hop = stepped.select(F.col(node).alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(hop, "label", "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"), "before"
        )
        updated = materialize(jumped)
        labels = updated.select(node, "label")
        if updated.where(F.col("label") < F.col("before")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
