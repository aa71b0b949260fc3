"""Near-duplicate vector detection using an exact metric range join.

For unit vectors, cosine similarity of at least ``t`` implies a distance of at most
``r = sqrt(2 - 2t)``. Each vector's primary cell is that of its nearest pivot. If a vector ``x``
with pivot ``p`` has a match in the cell of ``q``, the triangle inequality gives
``d(x, q) - d(x, p) <= 2r``; in Euclidean space, ``x`` also lies within ``r`` of the hyperplane
bisecting the pivots. Each vector is replicated to the higher-numbered cells that satisfy both
bounds, so every matching pair is compared exactly once and cells can be joined independently.

Pivot selection affects only the number of comparisons, never the result. When pivots cannot
separate the vectors, as in high-dimensional uniform noise, cells are split into bounded-size tiles.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from ledgerloom.llm.components import find_roots, smallest_reachable
from ledgerloom.llm.corpus import limit_arrow_batch_size, deduplicate_by_id
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize
from ledgerloom.plans.sizing import estimate_num_partitions

SIMILARITY_THRESHOLD = 0.93

# About one in ``CELL_ROWS`` vectors is sampled as a pivot and broadcast, up to ``MAX_PIVOTS``.
CELL_ROWS = 1_000
MAX_PIVOTS = 8_192
TILE_ROWS = 1_500

# Pads the search radius by much more than any floating-point rounding error.
_TOLERANCE = 1e-5
_ROUTING_BATCH_SIZE = 256


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (smallest id in the
    connected component) and ``kept`` (whether the row has that id). Similarity is computed in
    double precision.

    A row has no matches if its label is null, or its vector is null, empty, zero, or contains a
    null or non-finite value. Vectors of different lengths never match; identical vectors always do.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    limit_arrow_batch_size(vectors.sparkSession)
    df = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    df = deduplicate_by_id(df, "vec_id").select(
        "vec_id", "embedding", _blocking_key().alias("group")
    )
    valid = df.filter(isnotnull("group"))
    invalid = df.filter(isnull("group"))

    # Collapse identical vectors into one node before the join; ``copies`` holds their count.
    distinct_vectors = valid.groupBy("group", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    routed = materialize(
        distinct_vectors.withColumn("cells", _assign_cells(valid, cell_rows, radius))
    )

    def match_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    tiles = _replicate_to_tiles(routed, tile_rows).groupBy(
        "group", "cell", "low", "high"
    )
    matches = materialize(
        tiles.applyInArrow(match_tile, "node long, root long, links long")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = smallest_reachable(
        matches.select("node", "root").toDF("source", "target")
    )
    nodes = routed.join(link_counts, "node", "left").join(components, "node", "left")
    clustered = skew_join(valid, nodes, ["group", "embedding"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("smallest", "node").alias("component_id"),
    )
    singletons = invalid.select("vec_id", lit(0).cast("long"), "vec_id").toDF(
        *clustered.columns
    )
    return union_by_name(clustered, singletons).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _blocking_key() -> Column:
    """Build a blocking key from vector length and label; null if the row cannot be compared."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    length = size("embedding").cast("string")
    label = col("label").cast("string")
    return when(is_finite & is_nonzero, concat(length, lit(":"), label))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))


def _assign_cells(vectors: DataFrame, cell_rows: int, reach: float) -> Column:
    """List each vector's primary cell, then its replica cells. Groups without pivots use cell 0."""
    sample_hash = xxhash64("group", "embedding")
    candidates = vectors.filter(pmod(sample_hash, lit(cell_rows)) == 0).select(
        "group", "embedding"
    )
    sampled_pivots = defaultdict(list)
    for group, embedding in (
        candidates.distinct().orderBy(sample_hash).limit(MAX_PIVOTS).collect()
    ):
        sampled_pivots[group].append(embedding)
    pivots_by_group = vectors.sparkSession.sparkContext.broadcast(
        {
            group: _normalize_vectors(pa.array(pivots))
            for group, pivots in sampled_pivots.items()
        }
    )

    @arrow_udf("array<int>")
    def route_to_cells(groups: pa.Array, embeddings: pa.Array) -> pa.Array:
        cells = [[0]] * len(groups)
        rows_by_group = defaultdict(list)
        for row, group in enumerate(groups.to_pylist()):
            rows_by_group[group].append(row)
        for group in rows_by_group.keys() & pivots_by_group.value.keys():
            for start in range(0, len(rows_by_group[group]), _ROUTING_BATCH_SIZE):
                rows = rows_by_group[group][start : start + _ROUTING_BATCH_SIZE]
                points = _normalize_vectors(embeddings.take(rows))
                assignments = _route_points(points, pivots_by_group.value[group], reach)
                for row, cell_ids in zip(rows, assignments, strict=True):
                    cells[row] = cell_ids
        return pa.array(cells, pa.list_(pa.int32()))

    return route_to_cells("group", "embedding")


def _route_points(
    points: np.ndarray, pivots: np.ndarray, reach: float
) -> list[list[int]]:
    distances = _pivot_distances(points, pivots)
    primary_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    inter_pivot_distances = _pivot_distances(pivots[primary_cells], pivots) + _TOLERANCE
    replica_mask = (
        (np.arange(len(pivots)) > primary_cells[:, None])
        & (distances - min_distances <= 2 * reach)
        & (distances**2 - min_distances**2 <= 2 * reach * inter_pivot_distances)
    )
    return [
        [cell, *np.flatnonzero(row).tolist()]
        for cell, row in zip(primary_cells.tolist(), replica_mask)
    ]


def _replicate_to_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell's primary and replica rows into chunks and replicate each chunk to its tiles.

    Tile ``(low, high)`` compares two chunks, of which at least the first contains primary rows.
    """
    exploded = routed.select("*", posexplode("cells").alias("stop", "cell")).drop(
        "cells"
    )
    is_primary = col("stop") == 0
    chunk_counts = exploded.groupBy("group", "cell").agg(
        ceil(count_if(is_primary) / tile_rows).alias("own"),
        ceil(count_if(~is_primary) / tile_rows).alias("visiting"),
    )
    primary_chunks = col("own")
    replica_chunks = col("visiting")
    node_hash = xxhash64("node")
    chunk_id = when(is_primary, pmod(node_hash, primary_chunks)).otherwise(
        primary_chunks + pmod(node_hash, replica_chunks)
    )
    paired_chunk_ids = sequence(
        lit(0),
        when(is_primary, primary_chunks + replica_chunks).otherwise(primary_chunks) - 1,
    )
    replicated = (
        skew_join(exploded, chunk_counts.filter(primary_chunks > 0), ["group", "cell"])
        .withColumn("part", chunk_id)
        .withColumn("partner", explode(paired_chunk_ids))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .select("group", "cell", "low", "high", "part", "node", "copies", "embedding")
    )
    # An explicit partition count stops Spark from coalescing small but compute-heavy tiles.
    parallelism = routed.sparkSession.sparkContext.defaultParallelism
    num_partitions = estimate_num_partitions(
        routed, at_least=parallelism, largest=2**21
    )
    return replicated.repartition(num_partitions, "group", "cell", "low", "high")


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root of each node with a match in the tile."""
    nodes, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    points = _normalize_vectors(tile["embedding"].combine_chunks())
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(chunk_ids == low)
    right = np.flatnonzero(chunk_ids == high)
    is_match = points[left] @ points[right].T >= threshold
    rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    sources, targets = left[rows], right[columns]
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, sources, copies[targets])
    np.add.at(link_counts, targets, copies[sources])
    result = {
        "node": nodes,
        "root": nodes[find_roots(len(tile), sources, targets)],
        "links": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)
