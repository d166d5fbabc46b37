"""Iterative graph algorithms.

Connected components materializes each iteration to a scratch table, which truncates the lineage
and survives executor loss. PageRank avoids reshuffling its links; see `operators.products`.
"""

import itertools
import math
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from starforge.operators.frames import explode_variants
from starforge.operators.joins import join_dimension_attributes
from starforge.operators.products import (
    Arrays,
    BlockMatrixIteration,
    compute_block_count,
    assign_node_ids,
)
from starforge.scratch import materialize, materialize_with_count, release

LINKS_PER_PART = 100_000
STEPS_PER_PASS = 8
# Once damping has reduced the error by this factor, only floating-point noise remains.
_NEGLIGIBLE = 1e-30


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component_id` (smallest node) and `component_size`.

    `edges` holds undirected edges `a`, `b`. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges into its neighbour with the lowest hash, which shrinks any
    graph, even a long chain, by a constant factor per iteration.
    """
    edges = materialize(edges.select("a", "b").distinct())
    label_mappings = []
    for seed in itertools.count():
        a, b = col("a"), col("b")
        min_hash_node = when(
            xxhash64(a, lit(seed)) <= xxhash64(b, lit(seed)), a
        ).otherwise(b)
        candidates = edges.select(
            explode(array(a, b)).alias("node"), min_hash_node.alias("label")
        )
        min_hash_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
        label_mappings.append(
            materialize(candidates.groupBy("node").agg(min_hash_label))
        )
        contracted_edges, n_remaining = materialize_with_count(
            _contract_edges(edges, label_mappings[-1])
        )
        release(edges)
        edges = contracted_edges
        if not n_remaining:
            break
    release(edges)

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined_df = mapping.join(labels.toDF("label", "final"), "label", "left")
        resolved_labels = materialize(
            joined_df.select("node", coalesce("final", "label").alias("label"))
        )
        release(labels, mapping)
        labels = resolved_labels
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return labels.join(materialize(components), "label").drop("label")


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    group: str | None = None,
) -> DataFrame:
    """Compute a PageRank `score` per `node` from `source`, `target`, `weight`. Scores sum to 1.

    A zero-weight link only adds its endpoints as nodes. Dangling nodes distribute their score over
    all nodes. This only rescales the solution of `y = 1 + damping * P y`, which is iterated here.
    If the next step changes every y by between `low` and `high`, each score's relative error is at
    most `(high - low) / (1 - high)`. Iteration stops once that bound is within `tolerance`.

    `group` optionally names a column that identifies densely linked nodes, such as a link's site.
    Nodes are co-located by their most frequent group, reducing shuffle without affecting scores.
    """
    grouped_links = links.groupBy(
        "source", "target", (col(group) if group else lit(0)).alias("group")
    )
    weighted_links, n_links = materialize_with_count(
        grouped_links.agg(F.sum("weight").alias("weight"))
    )
    n_blocks = compute_block_count(links.sparkSession, n_links, LINKS_PER_PART)
    nodes = assign_node_ids(_nodes(weighted_links), ["group", "name"], n_blocks, "node")
    transitions = materialize(_transitions(weighted_links, nodes, damping))
    initial_state = nodes.select("node", lit(damping / (1 - damping)).alias("product"))
    with closing(
        BlockMatrixIteration(initial_state, transitions, n_blocks, LINKS_PER_PART)
    ) as iteration:
        total = _iterate_until_converged(iteration, damping, tolerance)
        scores = nodes.join(iteration.table("operand"), "node")
    release(weighted_links, transitions)
    return scores.select(
        col("name").alias("node"), (col("operand") / total).alias("score")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled_edges = join_dimension_attributes(
        edges, {"a": labels.toDF("a", "x"), "b": labels.toDF("b", "y")}
    )
    cross_label_edges = relabelled_edges.filter(col("x") != col("y"))
    return cross_label_edges.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()


def _nodes(weighted_links: DataFrame) -> DataFrame:
    """Return each node's `name`, total outgoing weight (`out`) and most frequent `group`."""
    endpoints = explode_variants(
        {"name": col("source"), "weight": col("weight")},
        {"name": col("target"), "weight": lit(0)},
    )
    most_frequent = F.max(struct("links", "group"))["group"]
    return (
        weighted_links.select("group", endpoints)
        .groupBy("name", "group")
        .agg(F.sum("weight").alias("out"), count("*").alias("links"))
        .groupBy("name")
        .agg(F.sum("out").alias("out"), most_frequent.alias("group"))
    )


def _transitions(
    weighted_links: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability from each source to each target, by node id."""
    node_lookups = {
        "source": nodes.select("name", "node", "out").toDF("source", "sender", "out"),
        "target": nodes.select("name", "node").toDF("target", "receiver"),
    }
    return join_dimension_attributes(
        weighted_links.filter(col("weight") > 0), node_lookups
    ).select(
        col("receiver").alias("target"),
        col("sender").alias("source"),
        (damping * col("weight") / col("out")).alias("value"),
    )


def _iterate_until_converged(
    iteration: BlockMatrixIteration, damping: float, tolerance: float
) -> float:
    """Iterate until y (the `operand`) converges within `tolerance`, and return its sum."""

    def compute_metrics(state: Arrays) -> dict[str, float]:
        deltas = 1 + state["product"] - state["operand"]
        sums = {
            "moved": deltas.sum(),
            "nodes": len(deltas),
            "total": state["operand"].sum(),
        }
        return {"low": deltas.min(), "high": deltas.max(), **sums}

    mean_delta = 0.0
    for _ in range(0, math.ceil(math.log(_NEGLIGIBLE, damping)), STEPS_PER_PASS):
        for step in range(STEPS_PER_PASS):
            iteration.step(_next_scores(1.0 if step else 1 - mean_delta))
        if not (metrics := iteration.figures(compute_metrics)):
            return 1.0
        low = metrics["low"].min()
        high = metrics["high"].max()
        if high - low <= tolerance * (1 - high):
            break
        # The error in the total decays slowest, so estimate it from the mean delta.
        mean_delta = metrics["moved"].sum() / metrics["nodes"].sum()
    return float(metrics["total"].sum())


def _next_scores(divisor: float) -> Callable[[Arrays], Arrays]:
    return lambda state: {"operand": 1 + state["product"] / divisor}
