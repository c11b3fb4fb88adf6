"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation alternated with pointer jumping: every round each node
takes the smallest label among itself and its neighbours, then jumps to its
label's label.  Labels only decrease, so the loop ends when a round changes
nothing; pointer jumping shortens long chains.  Each round's labels are written
to the shared checkpoint folder, which keeps the plan small and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize


def star_edges(members: DataFrame, group_cols: Sequence[str], node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member.

    A group of k distinct members yields k - 1 edges ``(src, dst)`` instead
    of all k * (k - 1) / 2 pairs.
    """
    distinct = members.select(*group_cols, node).distinct()
    hubs = distinct.groupBy(*group_cols).agg(F.min(node).alias("__hub"))
    return (
        distinct.join(hubs, list(group_cols))
        .filter(F.col(node) != F.col("__hub"))
        .select(F.col("__hub").alias("src"), F.col(node).alias("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node id of its component).

    Only nodes that appear in an edge are returned.  Runs until a round
    changes no label.
    """
    both = materialize(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct(),
        "edges",
    )
    labels = materialize(
        both.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("label")),
        "labels",
    )
    changed = True
    while changed:
        # Propagate: a node takes the smallest label of its neighbours.
        nb = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("nb_label"))
        prop = labels.join(nb, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "nb_label").alias("label")
        )
        # Jump: a node takes its label's label.
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        labels = materialize(
            prop.join(parent, "label", "left").select(
                "node", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
            ),
            "labels",
        )
        changed = not labels.filter(F.col("label") != F.col("old")).isEmpty()
        labels = labels.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))
