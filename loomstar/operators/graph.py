"""Connected components, for resolving identities and grouping near copies.

Every node carries a label, at first itself. In each round a node looks at the
labels two steps up from its neighbours, takes the smallest, and passes it on to
its own old label; then labels are shortened to the labels of their labels. Long
chains so collapse in a number of rounds that grows with the logarithm of their
length. All steps are joins and grouped ``min`` aggregations, which are partly
computed before the shuffle, so a node with very many neighbours is no burden.
The labels are checkpointed every round: the plan stays short, and a lost
executor costs one round at most. Rounds go on until no label moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Group nodes that share a key. ``nodes``: one orderable column ``node``; ``edges``: (``node``, ``key``).

    Returns (``node``, ``label``), the label being the smallest node of its component.
    A key's nodes are all linked to the smallest of them, never to each other.
    """
    hubs = edges.groupBy("key").agg(F.min("node").alias("b"))
    pairs = edges.join(hubs, "key").select(F.col("node").alias("a"), "b")
    linked = linked_components(pairs)
    return nodes.select("node").distinct().join(linked, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def linked_components(pairs: DataFrame) -> DataFrame:
    """Components of the undirected links (``a``, ``b``), as (``node``, ``label``) for every linked node."""
    links = pairs.where("a != b")
    links = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        raised = labels.join(up, "label")
        nearest = (links.join(raised.select(F.col("node").alias("b"), "top"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("top").alias("near")))
        offers = raised.join(nearest, "node").select(
            "node", "label", F.least("top", "near").alias("offer"))
        none = F.lit(None).cast(labels.schema["label"].dataType)
        stepped = materialize(
            offers.select("node", "offer", F.col("label").alias("old"))
            .union(offers.select("label", "offer", none))
            .groupBy("node").agg(F.min("offer").alias("label"), F.min("old").alias("old")))
        moved = stepped.where("label != old").limit(1).count()
        labels = stepped.select("node", "label")
        if not moved:
            return labels


def with_group_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label", "inner")
