"""Graph algorithms over DataFrames of nodes and edges."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tercet.operators.frames import union_all
from tercet.sources.workspace import checkpoint

STEPS_PER_CHECKPOINT = 8
# Fraction of its score that the virtual hub retains per iteration, to damp oscillation between it and the nodes.
HUB_RETENTION_RATE = 0.5


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Compute PageRank as ``(node, score)`` from non-null ``node`` ids and ``(source, target, weight)`` edges.

    Scores sum to 1. Teleport and dangling-node mass goes to a virtual hub, which redistributes it uniformly. This
    preserves the nodes' relative scores and makes each iteration one join and one sum, with no global aggregate.
    Iterations are batched into one plan, and stop once a batch changes the scores by less than ``tolerance``. Both
    inputs are read repeatedly, so checkpoint them if they are expensive to compute.
    """
    node_count = nodes_df.count()
    if not node_count:
        return nodes_df.select("node", F.lit(0.0).alias("score"))
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions_df = edges_df.join(out_weights_df, "source").withColumn(
        "share", damping * F.col("weight") / F.col("total")
    )
    to_hub_df = nodes_df.selectExpr("node AS source").join(
        out_weights_df, "source", "left"
    )
    to_hub_df = to_hub_df.withColumn(
        "share", F.when(F.isnull("total"), 1.0).otherwise(1 - damping)
    )
    from_hub_df = nodes_df.select(
        F.col("node").alias("target"),
        F.lit((1 - HUB_RETENTION_RATE) / node_count).alias("share"),
    )
    hub_self_loop_df = nodes_df.sparkSession.range(1).select(
        F.lit(HUB_RETENTION_RATE).alias("share")
    )
    # The hub's id is null, so wrap ids in a struct to make the join null-safe.
    transitions_df = union_all(
        [edge_transitions_df, to_hub_df, from_hub_df, hub_self_loop_df]
    )
    transitions_df = checkpoint(
        transitions_df.selectExpr(
            "struct(source AS id) AS node", "struct(target AS id) AS target", "share"
        )
    )
    scores_df = nodes_df.select(
        F.expr("struct(node AS id) AS node"), F.lit(1 / node_count).alias("score")
    )
    for _ in range(
        math.ceil(
            math.log(tolerance / 2, max(damping, HUB_RETENTION_RATE))
            / STEPS_PER_CHECKPOINT
        )
    ):
        previous_df = scores_df.toDF("node", "previous")
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = transitions_df.join(
                scores_df.hint("shuffle_hash"), "node"
            ).groupBy(F.col("target").alias("node"))
            scores_df = contributions.agg(F.expr("sum(share * score) AS score"))
        scores_df = checkpoint(scores_df)
        if (
            scores_df.join(previous_df, "node")
            .selectExpr("sum(abs(score - previous))")
            .first()[0]
            < tolerance
        ):
            break
    scores_df = scores_df.selectExpr("node.id AS node", "score").filter(
        "node IS NOT NULL"
    )
    return scores_df.withColumn(
        "score", F.col("score") / scores_df.agg(F.sum("score")).first()[0]
    )


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for ``(node, link)`` rows, with one root per connected component.

    Links must form no cycle longer than two, which holds for nearest neighbours under a symmetric measure.
    Pointer jumping doubles the distance covered on each pass, so a chain of n links takes about log2(n) passes.
    """
    back_links_df = links_df.select(
        F.col("node").alias("link"), F.col("link").alias("back")
    )
    is_root = F.isnull("link") | (
        (F.col("back") == F.col("node")) & (F.col("node") < F.col("link"))
    )
    pointers_df = checkpoint(
        links_df.join(back_links_df, "link", "left").select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("link")).alias("root"),
            is_root.eqNullSafe(True).alias("settled"),
        )
    )
    while not pointers_df.filter("NOT settled").isEmpty():
        next_hop_df = pointers_df.withColumnRenamed("node", "via")
        updated_df = (
            pointers_df.filter("NOT settled")
            .select("node", F.col("root").alias("via"))
            .join(next_hop_df, "via")
        )
        pointers_df = checkpoint(
            pointers_df.filter("settled").unionByName(updated_df.drop("via"))
        )
    return pointers_df.select("node", "root")
