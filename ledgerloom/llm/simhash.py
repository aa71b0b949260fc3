"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled Hamming search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and
the same holds for each segment of the 64 bits. Distinct fingerprints are therefore bucketed into
*cells* by per-segment popcount, and cells are split into tiles of bounded size. Tile pairs whose
popcounts differ by more than the radius in total are pruned; the rest are compared exhaustively by
XOR and popcount. Larger corpora use more segments, pruning more pairs without changing the result.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.components import find_roots, smallest_reachable
from ledgerloom.llm.corpus import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    text_or_empty,
    exclude_doc_ids,
)
from ledgerloom.llm.workers import releasing_memory
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize, materialize_counted, release
from ledgerloom.plans.sizing import estimate_num_partitions

SHINGLE_WORDS = 3
RADIUS = 2
TILE_ROWS = 1_024

_SEED = 42
_MAX_SEGMENTS = 16

# Row ``b`` holds the eight bits of byte ``b``, least significant first.
_BYTE_TO_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 1.0
)


def simhash(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text shorter than
    ``shingle_words`` is a single shingle; a null text or one with no words has fingerprint zero.
    """
    bin_offsets = np.arange(8) * 256

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shifted = (itertools.islice(words, offset, None) for offset in range(width))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + bin_offsets).ravel(), minlength=2048
        )
        bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
        return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), "<i8")
        )

    return compute_fingerprints(text_or_empty(column).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's min id).

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Null and
    empty texts have fingerprint zero and match like any other; long texts are not truncated. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"), "doc_id")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(texts.select("doc_id", fingerprint))
    distinct_fingerprints, num_fingerprints = materialize_counted(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    segments = _choose_segments(num_fingerprints, radius, tile_rows)
    tiles = materialize(_build_tiles(distinct_fingerprints, segments, tile_rows))
    components = smallest_reachable(_find_links(tiles, len(segments), radius))
    release(tiles)
    component_ids = distinct_fingerprints.join(components, "node", "left").select(
        "fingerprint", coalesce("smallest", "node").alias("component_id")
    )
    return skew_join(doc_fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    return exclude_doc_ids(docs, groups.filter(col("doc_id") != col("component_id")))


def _choose_segments(num_fingerprints: int, radius: int, tile_rows: int) -> list[range]:
    """Choose the cheapest bit segmentation: finer cells are smaller, but have more neighbours."""

    def split_bits(count: int) -> list[range]:
        return [range(64 * n // count, 64 * (n + 1) // count) for n in range(count)]

    def estimate_cost(segments: list[range]) -> float:
        count = len(segments)
        num_neighbours = sum(
            2**n * math.comb(count, n) * math.comb(radius, n) for n in range(count + 1)
        )
        collision_prob = math.prod(
            math.comb(2 * n, n) / 4**n for n in map(len, segments)
        )
        # Shuffling a fingerprint to a neighbour costs about as much as comparing it to half a tile.
        return num_neighbours * (num_fingerprints * collision_prob + tile_rows / 2)

    return min(map(split_bits, range(1, _MAX_SEGMENTS + 1)), key=estimate_cost)


def _build_tiles(
    distinct_fingerprints: DataFrame, segments: list[range], tile_rows: int
) -> DataFrame:
    """Return one row per tile: its ``cell``, its index ``part`` of ``parts``, and ``members``."""
    shifted = (
        (shiftleft("fingerprint", 64 - bits.stop), 64 - len(bits)) for bits in segments
    )
    popcounts = (
        bit_count(shiftrightunsigned(value, shift)) for value, shift in shifted
    )
    bucketed = distinct_fingerprints.withColumn("cell", array(*popcounts))
    cells = bucketed.groupBy("cell").agg(ceil(F.count("*") / tile_rows).alias("parts"))
    return (
        skew_join(bucketed, cells, ["cell"])
        .groupBy("cell", "parts", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list(struct("fingerprint", "node")).alias("members"))
    )


def _neighbour_offsets(num_segments: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield every vector of per-segment popcount deltas with an L1 norm of at most ``radius``."""
    if not num_segments:
        yield ()
        return
    for delta in range(-radius, radius + 1):
        for rest in _neighbour_offsets(num_segments - 1, radius - abs(delta)):
            yield (delta, *rest)


def _find_links(tiles: DataFrame, num_segments: int, radius: int) -> DataFrame:
    """Find near-duplicate edges by joining each tile to itself and later tiles within the radius."""
    forward_offsets = [
        offset
        for offset in _neighbour_offsets(num_segments, radius)
        if offset >= (0,) * num_segments
    ]
    offsets_col = from_json(
        lit(str([list(offset) for offset in forward_offsets])), "array<array<int>>"
    )
    replicated = tiles.withColumn("step", explode(offsets_col)).select(
        zip_with("cell", "step", lambda popcount, delta: popcount + delta).alias(
            "cell"
        ),
        when(array_max("step") == 0, col("part")).otherwise(0).alias("first"),
        col("members").alias("visitors"),
    )
    cells = tiles.select("cell", "parts").distinct()
    probe_tiles = skew_join(replicated, cells, ["cell"]).select(
        "cell", explode(sequence("first", col("parts") - 1)).alias("part"), "visitors"
    )
    # An explicit partition count stops Spark from coalescing small but compute-heavy partitions.
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = estimate_num_partitions(
        tiles, at_least=parallelism, largest=2**26 // len(forward_offsets)
    )
    probe_tiles, base_tiles = (
        df.repartition(num_partitions, "cell", "part") for df in (probe_tiles, tiles)
    )
    pairs = probe_tiles.join(base_tiles, ["cell", "part"]).select("members", "visitors")
    return pairs.mapInArrow(partial(_compare_tiles, radius), "source long, target long")


@releasing_memory
def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs and yield a spanning forest of each pair's near-duplicate edges."""
    for batch in batches:
        forests = [np.zeros((2, 0), np.int64)]
        for pair in zip(batch["members"], batch["visitors"], strict=True):
            left, right = (
                t.values.field("fingerprint").to_numpy().view(np.uint64) for t in pair
            )
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            rows, columns = np.divmod(matches, len(right))
            nodes = np.concatenate(
                [tile.values.field("node").to_numpy() for tile in pair]
            )
            forest = np.stack(
                [nodes, nodes[find_roots(len(nodes), rows, len(left) + columns)]]
            )
            forests.append(forest[:, forest[0] != forest[1]])
        source, target = np.ascontiguousarray(np.concatenate(forests, axis=1))
        yield pa.record_batch({"source": source, "target": target})
