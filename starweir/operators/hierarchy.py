"""Operators for parent-child hierarchies of any depth, including those with cycles.

Both operators take rows with a unique `node` and its `parent`. A node is a root if its parent is null,
unknown or the node itself. Each iteration doubles the distance covered, so a million levels take about
twenty iterations. Each iteration is materialized to shared storage, which truncates the lineage and lets
the job survive executor loss. Ancestors near the root are skewed join keys; those joins use a plain
shuffle on both sides, so adaptive query execution can split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, nullif, struct, when

from starweir.functions.numbers import zero_if_null
from starweir.operators.layout import union_all
from starweir.session import materialize_measured, create_scratch_folder


def ancestors(nodes_df: DataFrame) -> DataFrame:
    """Return the transitive closure without self-pairs: `node`, `ancestor`, shortest `distance` and `is_top`."""
    scratch_dir = create_scratch_folder(nodes_df.sparkSession, "ancestors")
    step_dfs = []
    new_pairs_df = _direct_links(nodes_df)
    depth = 1
    while True:
        is_frontier = (col("distance") == depth) & ~col("is_top")
        step_df, metrics = materialize_measured(
            new_pairs_df, f"{scratch_dir}/{depth}", unfinished=count_if(is_frontier)
        )
        step_dfs.append(step_df)
        closure_df = union_all(step_dfs)
        if not metrics["unfinished"]:
            return closure_df
        # Extend each path of length `depth` with the known ancestors of its endpoint. Only a path
        # that enters a cycle can revisit a node.
        new_pairs_df = (
            step_df.filter(is_frontier)
            .selectExpr("node", "ancestor AS via")
            .join(closure_df.withColumnRenamed("node", "via"), "via")
            .selectExpr("node", "ancestor", f"distance + {depth} AS distance", "is_top")
            .filter("node != ancestor")
            .join(closure_df.filter("NOT is_top"), ["node", "ancestor"], "left_anti")
        )
        depth *= 2


def subtree_totals(nodes_df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Sum columns over each node and its descendants, counting each node once.

    `totals` maps each output column to the non-null source column that it sums. Unlike a sum over
    `ancestors`, this keeps one row per node throughout, however deep the hierarchy is.
    """
    scratch_dir = create_scratch_folder(nodes_df.sparkSession, "subtree-totals")
    state_df = nodes_df.withColumns(
        {
            **{total: col(source) for total, source in totals.items()},
            "jump": nullif("parent", "node"),
            "lowest": col("node"),
        }
    )
    previous_target_count = None
    for step in count():
        state_df, metrics = materialize_measured(
            _pointer_jump(state_df, nodes_df.columns, totals),
            f"{scratch_dir}/{step}",
            targets=count_if("is_target"),
            unsettled=count_if(col("is_target") & col("relabelled")),
        )
        # The set of jump targets shrinks until only nodes on cycles remain.
        if (
            metrics["targets"] in (0, previous_target_count)
            and not metrics["unsettled"]
        ):
            break
        previous_target_count = metrics["targets"]

    # Totals on a cycle are overcounted. Replace them with the sum over the cycle's connected component.
    cycle_totals_df = state_df.groupBy("cycle").agg(
        *(F.sum(source).alias(total) for total, source in totals.items())
    )
    cycle_nodes_df = (
        state_df.filter("is_target").drop(*totals).join(cycle_totals_df, "cycle")
    )
    output_cols = [*nodes_df.columns, *totals]
    return (
        state_df.filter(~col("is_target"))
        .select(output_cols)
        .unionByName(cycle_nodes_df.select(output_cols))
    )


def _direct_links(nodes_df: DataFrame) -> DataFrame:
    """Return child-parent edges. Roots are flagged first so that neither join inherits the other's partitioning."""
    parent_keys_df = nodes_df.selectExpr("node AS parent", "true AS has_parent")
    candidate_parents_df = nodes_df.join(parent_keys_df, "parent", "left").selectExpr(
        "node AS ancestor", "has_parent IS NULL OR parent = node AS is_top"
    )
    edges_df = nodes_df.filter("parent != node").selectExpr(
        "node", "parent AS ancestor"
    )
    return edges_df.join(candidate_parents_df, "ancestor").selectExpr(
        "node", "ancestor", "1 AS distance", "is_top"
    )


def _pointer_jump(
    state_df: DataFrame, input_cols: list[str], totals: Mapping[str, str]
) -> DataFrame:
    """Run one pointer-jumping step, doubling the distance covered from r levels to 2r.

    On input, `jump` is the ancestor r levels up, each total covers the nodes fewer than r levels down, and
    `lowest` is the minimum of the r nodes from this one upward. On a cycle, `lowest` converges to the cycle's
    minimum node, which becomes the `cycle` label for every node that leads into it.
    """
    descendant_totals_df = state_df.groupBy(col("jump").alias("node")).agg(
        struct(*(F.sum(total).alias(total) for total in totals)).alias("below")
    )
    ancestor_state_df = state_df.select(
        col("node").alias("via"), struct("jump", "lowest").alias("above")
    )
    # A node that has jumped past the root joins to itself. Null join keys would skew all those rows into one task.
    return (
        state_df.join(descendant_totals_df, "node", "left")
        .withColumn("via", coalesce("jump", "node"))
        .join(ancestor_state_df, "via", "left")
        .select(
            *input_cols,
            *(
                (col(total) + zero_if_null(f"below.{total}")).alias(total)
                for total in totals
            ),
            "above.jump",
            least("lowest", "above.lowest").alias("lowest"),
            when(col("above.jump").isNotNull(), col("above.lowest")).alias("cycle"),
            col("below").isNotNull().alias("is_target"),
            (col("above.lowest") < col("lowest")).alias("relabelled"),
        )
    )
