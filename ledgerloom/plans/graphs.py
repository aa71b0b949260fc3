"""Graph algorithms implemented with joins and aggregations.

Edge tables have ``source`` and ``target`` columns; results identify vertices by ``node``. No step
collects a node's adjacency list, so high-degree nodes (hubs) are safe. Iterative algorithms run to
convergence and checkpoint their state in the shared scratch directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    xxhash64,
)

from ledgerloom.plans.frames import run_concurrently, union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import (
    materialize,
    materialize_counted,
    release,
    prepare_shuffle_reuse,
)

# Maximum steps that ``unroll`` puts in one query plan. Plan size grows quadratically with steps.
STEPS_PER_PLAN = 10

# Steps per pass in ``shortest_hops``. All steps in a pass reuse one shuffle of the edges.
STEPS_PER_PASS = 6

# A search that exceeds this many passes is traversing long chains, where shortcut edges pay off.
PASSES_BEFORE_SHORTCUTS = 3

# ``make_propagator`` never shards a node with at most this many edges.
MIN_HUB_EDGES = 10_000


def unroll(
    start: DataFrame, advance: Callable[[DataFrame], DataFrame], steps: int
) -> DataFrame:
    """Apply ``advance`` repeatedly and union the results, indexed by ``step`` (0 is ``start``).

    Several steps share one query plan, so Spark computes each once, and a table that they all
    join is shuffled only once.
    """
    results = [prepare_shuffle_reuse(start, ["node"])]
    for _ in range(min(steps, STEPS_PER_PLAN)):
        results.append(prepare_shuffle_reuse(advance(results[-1]), ["node"]))
    numbered = union_by_name(
        *(df.withColumn("step", lit(n)) for n, df in enumerate(results))
    )
    if steps <= STEPS_PER_PLAN:
        return numbered
    materialized = materialize(numbered)
    step = col("step")
    last_result = materialized.filter(step == STEPS_PER_PLAN).drop("step")
    remaining = unroll(last_result, advance, steps - STEPS_PER_PLAN).filter(step > 0)
    return union_by_name(
        materialized, remaining.withColumn("step", step + STEPS_PER_PLAN)
    )


def spread(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Propagate each node's ``amount`` along its edges, scaled by ``weight``; sum per target."""
    return _aggregate_by_target(_join_outgoing_edges(amounts, edges))


def make_propagator(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``spread`` function over materialized edges, with hubs sharded up front.

    AQE detects skew by compressed size, and a hub's edges compress too well to be detected.
    """
    join_edges = split_hubs(edges)
    return lambda amounts: _aggregate_by_target(join_edges(amounts))


def split_hubs(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins nodes to their outgoing edges, salting hubs to avoid skew.

    A hub has more than a quarter of the average edges per task. Its edges are hashed into shards of
    that size, and its node row is replicated to each. There are at most four hubs per task, so the
    hub table is broadcast.
    """
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges_per_shard = max(MIN_HUB_EDGES, edges.count() / (4 * num_partitions))
    shard_counts = edges.groupBy("source").agg(
        ceil(count("*") / edges_per_shard).alias("shards")
    )
    hubs, hub_count = materialize_counted(shard_counts.filter(col("shards") > 1))
    if not hub_count:
        return partial(_join_outgoing_edges, edges=edges)

    def add_shard_column(rows: DataFrame, shard: Column) -> DataFrame:
        with_counts = rows.join(broadcast(hubs), "source", "left").fillna(1, ["shards"])
        return with_counts.withColumn("shard", shard).drop("shards")

    def join_edges(nodes: DataFrame) -> DataFrame:
        salted_edges = add_shard_column(edges, pmod(xxhash64("target"), "shards"))
        all_shards = explode(sequence(lit(0), col("shards") - 1))
        replicated_nodes = add_shard_column(
            nodes.withColumnRenamed("node", "source"), all_shards
        )
        return skew_join(salted_edges, replicated_nodes, ["source", "shard"]).drop(
            "shard"
        )

    return join_edges


def build_jump_tables(links: DataFrame) -> list[DataFrame]:
    """Build tables of paths of 1, 2, 4, 8, ... links by pointer jumping.

    ``links`` must have one target per source. Additional columns are summed along each path.
    Together the tables cover the longest chain, so it can be traversed in a logarithmic number of
    joins. Cycles are safe.
    """
    jump_tables = []
    jumps, path_count = materialize_counted(links)
    while path_count:
        jump_tables.append(jumps)
        previous_count = path_count
        jumps, path_count = materialize_counted(_extend_paths(jumps, jumps, "inner"))
        # Non-terminating paths lead into cycles; doubling beyond their length finds nothing new.
        if path_count == previous_count and 2 ** len(jump_tables) > path_count:
            break
    return jump_tables


def build_full_chains(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Keep the single-node ``paths`` with no incoming link and extend each to its chain's end.

    ``links`` must have one target per source. Additional columns must be the same in both tables
    and are summed along each path.
    """
    jump_tables = build_jump_tables(links)
    if jump_tables:
        paths = paths.join(
            jump_tables[0].select("target").distinct(), "target", "left_anti"
        )
    for jumps in reversed(jump_tables):
        paths = _extend_paths(paths, jumps, "left")
    return paths.select(*links.columns)


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, using a member as the component ID.

    Uses randomised contraction, after Borůvka and Bögeholz et al. (2020): every node merges into
    a nearby node with a low hash, which shrinks the graph by a constant factor for any topology.
    When no edges remain, the merges are replayed in reverse.

    If given, ``small_graph_solver`` computes the components once at most ``max_solver_edges``
    edges remain.
    """
    mappings = []
    edges, edge_count = materialize_counted(_to_undirected(edges))
    while edge_count:
        if small_graph_solver and edge_count <= max_solver_edges:
            mappings.append(materialize(small_graph_solver(edges)))
            break
        mapping = materialize(_merge_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        previous_edges = edges
        contracted = _rename_nodes(
            _rename_nodes(edges, "source", mapping), "target", mapping
        )
        edges, edge_count = materialize_counted(_to_undirected(contracted))
        release(previous_edges)
    if not mappings:
        return edges.toDF("node", "component")

    release(edges)
    *earlier_mappings, components = mappings
    for mapping in reversed(earlier_mappings):
        components = _rename_nodes(mapping, "component", components)
    if earlier_mappings:
        components = materialize(components)
        release(*mappings)
    return components


def shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for every node reachable from a start ``node``, at any depth.

    Each pass expands the frontier by several steps. Distances up to the minimum frontier distance
    are then settled. In a deep search, edges into settled nodes are pruned and shortcut edges are
    built over the rest. This repeats whenever the pass count has tripled; no other pass rewrites
    the edges.
    """
    edges = search_edges = materialize(edges.withColumn("length", lit(1)))
    distances = materialize(start_nodes.distinct().withColumn("hops", lit(0)))
    frontier, settled, shortcuts = distances, [], []
    passes = 0
    next_shortcut_pass = PASSES_BEFORE_SHORTCUTS
    while (min_hops := frontier.agg(F.min("hops")).first()[0]) is not None:
        settled.append(distances.filter(col("hops") <= min_hops))
        if len(settled) > STEPS_PER_PLAN:
            settled = [materialize(union_by_name(*settled))]
        settled_nodes = union_by_name(*settled).select("node")
        if passes == next_shortcut_pass:
            remaining = materialize(
                skew_join(edges, settled_nodes.toDF("target"), ["target"], "left_anti")
            )
            release(edges, *shortcuts)
            edges = remaining
            shortcuts = _build_shortcut_tables(remaining)
            search_edges = union_by_name(edges, *shortcuts)
            next_shortcut_pass = 3 * next_shortcut_pass

        candidates = unroll(
            frontier, partial(_relax_edges, search_edges), STEPS_PER_PASS
        ).filter(col("step") > 0)
        tentative = distances.filter(col("hops") > min_hops).withColumn("step", lit(0))
        updated = materialize(
            union_by_name(tentative, candidates)
            .groupBy("node")
            .agg(F.min(struct("hops", "step")).alias("best"))
            .join(settled_nodes, "node", "left_anti")
            .select("node", "best.*")
        )
        distances = updated.drop("step")
        passes = passes + 1
        frontier = updated.filter(col("step") == STEPS_PER_PASS).drop("step")
    release(edges, *shortcuts)
    return union_by_name(*settled, distances)


def _join_outgoing_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join nodes to their outgoing edges, keeping the node attributes."""
    return skew_join(edges, nodes.withColumnRenamed("node", "source"), ["source"])


def _aggregate_by_target(outgoing_edges: DataFrame) -> DataFrame:
    weighted_sum = F.sum(col("amount") * col("weight")).alias("amount")
    return outgoing_edges.groupBy(col("target").alias("node")).agg(weighted_sum)


def _relax_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each node via one outgoing edge of a ``reached`` node."""
    return (
        _join_outgoing_edges(reached, edges)
        .groupBy(col("target").alias("node"))
        .agg(F.min(col("hops") + col("length")).alias("hops"))
    )


def _extend_paths(paths: DataFrame, jumps: DataFrame, how: str) -> DataFrame:
    """Extend each path by the jump that starts at its target, summing any additional columns."""
    next_jumps = jumps.select(
        col("source").alias("target"), struct("*").alias("onward")
    )
    sums = [
        (col(name) + coalesce(f"onward.{name}", lit(0))).cast(data_type).alias(name)
        for name, data_type in paths.dtypes
        if name not in ("source", "target")
    ]
    new_target = coalesce("onward.target", "target").alias("target")
    return skew_join(paths, next_jumps, ["target"], how).select(
        "source", new_target, *sums
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return (
        edges.filter(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node visited in three hops to the lowest-hash neighbour."""

    def hash_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    bidirectional = stack(lit(2), "source", "target", "target", "source").alias(
        "node", "neighbour"
    )
    min_neighbours = prepare_shuffle_reuse(
        edges.select(bidirectional)
        .groupBy("node")
        .agg(F.min(hash_key("neighbour")).node.alias("first"))
    )
    walks = skew_join(min_neighbours, min_neighbours.toDF("first", "second"), ["first"])
    walks = skew_join(walks, min_neighbours.toDF("second", "third"), ["second"])
    # The third node never hashes higher than the first, which is also a neighbour of the second.
    return walks.select(
        "node", least(hash_key("second"), hash_key("third")).node.alias("component")
    )


def _rename_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with their component IDs, leaving unmapped nodes unchanged."""
    labels = mapping.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    joined = skew_join(rows, labels, [column], "left")
    return joined.withColumn(column, coalesce("_merged", column)).select(*rows.columns)


def _build_shortcut_tables(edges: DataFrame) -> list[DataFrame]:
    """Build forward and backward shortcut tables from existing paths of 2, 4, 8, ... edges.

    The forward table follows one outgoing edge per node, ignoring edges to sinks, which shortcuts
    chains that other paths merge into. The backward table follows one incoming edge per node, which
    shortcuts chains with side branches of any depth.
    """
    non_sinks = edges.select(col("source").alias("target")).distinct()
    non_sink_edges = materialize(
        skew_join(edges, non_sinks, ["target"]).select("source", "target")
    )

    def build_shortcuts(start: str, end: str) -> DataFrame:
        links = (
            non_sink_edges.groupBy(start)
            .agg(F.min(end), lit(1))
            .toDF("source", "target", "length")
        )
        jump_tables = build_jump_tables(links)
        materialized = materialize(
            union_by_name(links.limit(0), *jump_tables[1:]).toDF(start, end, "length")
        )
        release(*jump_tables)
        return materialized

    actions = partial(build_shortcuts, "source", "target"), partial(
        build_shortcuts, "target", "source"
    )
    shortcuts = run_concurrently(edges.sparkSession, *actions)
    release(non_sink_edges)
    return shortcuts
