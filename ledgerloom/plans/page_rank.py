"""PageRank on a graph in which each group links all its senders to all its receivers.

A graph is represented as *layers*: ``(source, target, weight)`` edge tables that are traversed in
sequence. The weights of all paths from one node to another sum to 1 if the first links to the
second, and to 0 otherwise. A plain graph is a single layer. Node IDs are non-negative integers.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.graphs import spread, make_propagator, unroll
from ledgerloom.plans.joins import skew_join, tiled_join, count_rows_per_side
from ledgerloom.plans.scratch import materialize, materialize_counted, release

# A group is wide if its sender and receiver counts both exceed this: too many pairs to enumerate.
WIDE_GROUP_THRESHOLD = 100


def build_link_layers(
    senders: DataFrame, receivers: DataFrame, key: str
) -> list[DataFrame]:
    """Link each distinct ``(key, source)`` to each distinct ``(key, target)``, without self-loops.

    A wide group becomes a relay node, with edges from its senders and to its receivers. A sender's
    primary relay is that of its widest group. Senders with the same set of wide groups form a
    *circle*, whose relay covers the receivers that the primary relay misses. Direct edges go only
    to receivers of narrow groups that neither relay covers, so every link counts exactly once.
    """
    senders = materialize(senders)
    receivers = materialize(receivers)
    wide_groups, wide_group_count = materialize_counted(
        _find_wide_groups(senders, receivers, key).withColumn(
            "relay", -1 - 2 * monotonically_increasing_id()
        )
    )
    if not wide_group_count:
        return [
            materialize(_select_edges(_build_distinct_pairs(senders, receivers, key)))
        ]

    wide_senders = materialize(skew_join(senders, wide_groups, [key]))
    assignments = _assign_primary_relays(wide_senders)
    primary_groups = wide_groups.join(assignments.select("relay").distinct(), "relay")
    primary_targets = materialize(
        skew_join(receivers, primary_groups, [key]).select("relay", "target")
    )
    representatives = assignments.filter(
        col("circle") == _circle_node_id(col("source"))
    )
    secondary_groups = skew_join(
        wide_senders.withColumnRenamed("relay", "other"), representatives, ["source"]
    ).filter(col("other") != col("relay"))
    secondary_targets = tiled_join(
        secondary_groups.select(key, "relay", "circle"), receivers, key
    )
    circle_targets = skew_join(
        secondary_targets, primary_targets, ["relay", "target"], "left_anti"
    )
    circle_targets = circle_targets.select(
        col("circle").alias("relay"), "target"
    ).distinct()
    relay_targets = union_by_name(primary_targets, materialize(circle_targets))

    narrow_pairs = _build_distinct_pairs(
        skew_join(senders, wide_groups, [key], "left_anti"), receivers, key
    )
    direct_pairs = skew_join(narrow_pairs, assignments, ["source"], "left")
    for relay_col in ("relay", "circle"):
        direct_pairs = skew_join(
            direct_pairs,
            relay_targets.toDF(relay_col, "target"),
            [relay_col, "target"],
            "left_anti",
        )
    relays = explode(array_compact(array("relay", "circle"))).alias("relay")
    sender_relays = assignments.select("source", col("source").alias("target"), relays)
    self_loops = sender_relays.join(relay_targets, ["relay", "target"])
    first_layer = materialize(
        union_by_name(
            _select_edges(direct_pairs),
            _select_edges(sender_relays, target="relay"),
            _select_edges(self_loops, weight=-1),
        )
    )
    passthrough_nodes = (
        first_layer.filter(col("target") >= 0).select("target").distinct()
    )
    second_layer = union_by_name(
        _select_edges(relay_targets, source="relay"),
        _select_edges(passthrough_nodes, source="target"),
    )
    return [first_layer, materialize(second_layer)]


def page_rank(
    layers: Sequence[DataFrame], iterations: int, damping: float
) -> DataFrame:
    """Run PageRank from uniform initial scores and return ``(node, score, in_links, out_links)``.

    Dangling nodes (no outgoing links) distribute their score across all nodes.

    Each iteration gives every node the same base score, plus the damped contributions of its
    incoming links. The final score is therefore a weighted sum of the amounts propagated over
    0, 1, 2, ... steps when every node starts at 1. Those steps run as one plan that shuffles the
    links once, and the weights are derived from the total mass remaining after each step.
    """
    nodes = materialize(_count_links(layers))
    first_layer, *other_layers = layers
    normalized_edges = materialize(
        skew_join(
            first_layer, nodes.withColumnRenamed("node", "source"), ["source"]
        ).select("source", "target", (col("weight") / col("out_links")).alias("weight"))
    )
    initial_amounts = nodes.select("node", lit(1.0).alias("amount"))
    steps = range(iterations + 1)
    step_sums = [
        F.sum(when(col("step") == s, col("amount")).otherwise(0.0)) for s in steps
    ]
    propagators = [
        make_propagator(edges) for edges in (normalized_edges, *other_layers)
    ]
    propagated = materialize(
        unroll(initial_amounts, partial(_propagate_amounts, propagators), iterations)
        .groupBy("node")
        .agg(array(*step_sums).alias("amounts"))
    )
    release(normalized_edges)

    amounts = [col("amounts")[s] for s in steps]
    step_totals = propagated.agg(*map(F.sum, amounts)).fillna(0.0).first()
    weights = _compute_step_weights(step_totals, damping)
    score = sum(
        weight * amount for weight, amount in zip(weights, amounts, strict=True)
    )
    return propagated.select("node", score.alias("score")).join(nodes, "node")


def _compute_step_weights(step_totals: Sequence[float], damping: float) -> list[float]:
    """Compute each step's weight in the final score. ``step_totals[0]`` is the node count.

    Each iteration damps the previous weights, shifts them by one step, and sets the new base score
    so that all scores sum to 1.
    """
    weights: list[float] = []
    for _ in step_totals:
        damped = [damping * weight for weight in weights]
        inflow = sum(
            weight * step_totals[step] for step, weight in enumerate(damped, 1)
        )
        weights = [(1 - inflow) / max(step_totals[0], 1), *damped]
    return weights


def _count_links(layers: Sequence[DataFrame]) -> DataFrame:
    def compute_in_degrees(
        first_layer: DataFrame, *other_layers: DataFrame
    ) -> DataFrame:
        counts = first_layer.groupBy(col("target").alias("node")).agg(
            F.sum("weight").alias("amount")
        )
        return _propagate_amounts(
            [partial(spread, edges) for edges in other_layers], counts
        )

    reversed_layers = (
        edges.toDF("target", "source", "weight") for edges in reversed(layers)
    )
    in_degrees = compute_in_degrees(*layers).toDF("node", "in_links")
    out_degrees = compute_in_degrees(*reversed_layers).toDF("node", "out_links")
    return in_degrees.join(out_degrees, "node", "full").fillna(
        0, ["in_links", "out_links"]
    )


def _propagate_amounts(
    steps: Sequence[Callable[[DataFrame], DataFrame]], amounts: DataFrame
) -> DataFrame:
    for step in steps:
        amounts = step(amounts)
    return amounts


def _find_wide_groups(senders: DataFrame, receivers: DataFrame, key: str) -> DataFrame:
    """Return ``count_rows_per_side`` for wide groups.

    An initial count by key hash filters out nearly all other groups.
    """
    is_wide = least("left_rows", "right_rows") > WIDE_GROUP_THRESHOLD
    key_hash = xxhash64(col(key).try_cast(senders.schema[key].dataType))
    hashed_sides = [side.withColumn("_wide", key_hash) for side in (senders, receivers)]
    candidates = materialize(
        count_rows_per_side(*hashed_sides, "_wide").filter(is_wide).select("_wide")
    )
    filtered_sides = (
        skew_join(side, candidates, ["_wide"], "left_semi") for side in hashed_sides
    )
    return count_rows_per_side(*filtered_sides, key).filter(is_wide)


def _assign_primary_relays(wide_senders: DataFrame) -> DataFrame:
    """Assign each sender its widest ``relay`` and, if it has several wide groups, a ``circle``."""
    primary_relays = materialize(
        wide_senders.groupBy("source").agg(
            F.max(struct("right_rows", "relay")).relay.alias("relay"),
            count("*").alias("groups"),
            F.sum(xxhash64("relay").cast("decimal(28)")).alias("signature"),
        )
    )
    circle_keys = ["relay", "groups", "signature"]
    circles = primary_relays.filter(col("groups") > 1).groupBy(*circle_keys)
    circles = circles.agg(_circle_node_id(F.min("source")).alias("circle"))
    assignments = skew_join(primary_relays, circles, circle_keys, "left")
    return materialize(assignments.select("source", "relay", "circle"))


def _circle_node_id(representative: Column) -> Column:
    """Return an even negative node ID for a circle; group relays use the odd negative IDs."""
    return -2 - 2 * representative


def _build_distinct_pairs(
    senders: DataFrame, receivers: DataFrame, key: str
) -> DataFrame:
    pairs = tiled_join(senders, receivers, key).select("source", "target")
    return pairs.filter(col("source") != col("target")).distinct()


def _select_edges(
    df: DataFrame, source: str = "source", target: str = "target", weight: int = 1
) -> DataFrame:
    return df.select(
        col(source).alias("source"),
        col(target).alias("target"),
        lit(weight).alias("weight"),
    )
