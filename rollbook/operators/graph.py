"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has a `node` column, `edges` has `src` and `dst` (direction is
    ignored). Returns (node, label).

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping). A label is
    always a node of the same component, so jumping is safe, and it halves
    the distance labels still have to travel: a path of n nodes settles in
    about log2(n) rounds instead of n. The per-node minimum combines
    map-side, so a node with very many neighbours is not gathered into one
    task. Labels are checkpointed every round, keeping lineage short and
    letting a lost executor re-read the last round instead of replaying all.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:  # labels only ever fall, so they settle
        offers = both.join(labels, both["src"] == labels["node"]).select(
            both["dst"].alias("node"), labels["label"]
        )
        hooked = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = hooked.join(parent, hooked["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        ).checkpoint()
        old = labels.withColumnRenamed("label", "_old")
        moved = jumped.join(old, "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if moved == 0:
            return labels
