"""Remove passages that are exact or near duplicates of text in an earlier document.

1. *Seed.* Every n-gram of ``seed_words`` words is a seed, since edits leave few n-grams intact.
2. *Join.* Each seed is linked to three earlier occurrences: the first, the latest, and the one with
   the most shared seeds nearby. The last two bypass documents that contain only fragments of a
   passage. A passage shared by a million documents yields a few million links, not a quadratic
   number.
3. *Chain.* The links between two documents are chained in order, with a gap penalty (``chaining``).
4. *Align.* The words around each chain are fetched from both documents and aligned.
5. *Exact match.* The seed with the smallest hash in every ``window`` consecutive seeds is a
   *minimizer*. Around shared minimizers that no alignment covers, all n-grams of ``min_words``
   words are matched exactly. No exact repeat of that length is missed.
6. *Fallback.* All three links may miss the source of an edited passage. So every *seed pair* that
   is still uncovered, and spaced so that it could fall within one passage, is compared with all
   earlier occurrences of that pair, however many there are.

Positions are zero-based word offsets, and ``end`` is exclusive.
"""

import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm import chaining, screening
from ledgerloom.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    splitmix64,
    strings_from_buffers,
)
from ledgerloom.llm.corpus import (
    WORD_PATTERN,
    add_lookup_column,
    limit_arrow_batch_size,
    deduplicate_by_id,
    text_or_empty,
)
from ledgerloom.llm.packets import (
    PACKET_SCHEMA,
    changes,
    map_buckets,
    pack_by_bucket,
    argsort_columns,
)
from ledgerloom.llm.workers import releasing_memory
from ledgerloom.plans.frames import union_by_name, unique_column_name
from ledgerloom.plans.joins import skew_join, prefilter_join, tiled_join
from ledgerloom.plans.scratch import materialize, release, short_lived_shuffles
from ledgerloom.plans.sizing import estimate_num_partitions

_CHAINS = "doc_id long, source_id long, number long, matches array<array<long>>"
_PASSAGES = "doc_id long, source_id long, start long, end long"
_SPANS = f"{_PASSAGES}, ends_text boolean"
_SITES = "circle long, doc_id long, position long, is_open boolean"
_CHAIN_KEY = ["doc_id", "source_id", "number"]

# Bytes of input text per bucket when hash-partitioning the seeds.
_BUCKET_BYTES = 4 * 2**20

# Approximate number of seed pairs generated per batch, and of sites per comparison block.
_COUPLES_AT_ONCE = 250_000
_BLOCK_SITES = 2_048

# Smaller blocks are screened together, in batches of roughly this many sites.
_SITES_AT_ONCE = 4_096

# Sentinel position past the end of any text.
_FAR = 2**32 - 1


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds: at least ``min_words`` words and ``min_identity`` identity to the source."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 14

    def __post_init__(self):
        if min(self.seed_words, self.window, self.seed_span) < 1:
            raise ValueError("min_words must leave room for two windows of seeds")

    @property
    def seed_span(self) -> int:
        """Minimum distance between the first and last minimizer of an exact repeat."""
        return self.min_words - self.seed_words - 2 * (self.window - 1)

    @property
    def shortest_chain(self) -> int:
        """Minimum number of words spanned by the intact seeds of a passage."""
        return min(self.seed_span + self.seed_words, 3 * self.seed_words)

    @property
    def reach(self) -> int:
        """Maximum distance a span of ``min_words`` words can extend past one of its seeds."""
        return self.min_words - self.seed_words

    @property
    def drift(self) -> int:
        """Maximum offset that edits can introduce between a ``min_words`` span and its source."""
        max_length = (
            self.min_words / self.min_identity if self.min_identity > 0 else math.inf
        )
        return int(min(max_length - self.min_words, chaining.MARGIN))


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find passages that also occur in a document with a smaller id.

    Returns ``doc_id``, ``start``, ``end`` and ``source_id``. Overlapping or adjacent passages are
    merged and keep the smallest source id. Repetition within a single document is ignored. Null,
    empty and short texts have no passages, and long texts are not truncated. Rows with a null id
    are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = text_or_empty("text").cast("binary").alias("text")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), text), "doc_id")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = 1 + total_bytes // _BUCKET_BYTES
    # Materialize each step so that upstream shuffle files need not stay on disk.
    with short_lived_shuffles(docs.sparkSession):
        shared = _find_shared_seeds(texts, rules, buckets)
        seeds, minimizers = (
            shared.filter(col("of_landmarks") == flag).drop("of_landmarks")
            for flag in (False, True)
        )
        chains = _build_chains(seeds, rules, buckets)
        aligned = materialize(_align_chains(chains, texts, rules))
        exact = _find_exact_repeats(
            _find_ambiguous_seeds(minimizers, aligned, rules, buckets),
            texts,
            rules,
            buckets,
        )
        initial_passages = materialize(
            _merge_adjacent_spans(union_by_name(aligned, exact))
        )
        release(chains, aligned)
        sites = _find_uncovered_sites(seeds, initial_passages, rules, buckets)
        release(shared)
        if sites.isEmpty():
            release(sites)
            return initial_passages
        contexts = materialize(_add_context_words(sites, texts, rules))
        fallback_passages = _compare_candidate_sites(contexts, rules)
        passages = materialize(
            _merge_adjacent_spans(union_by_name(initial_passages, fallback_passages))
        )
        release(initial_passages, sites, contexts, fallback_passages)
    return passages


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules(), report_col: str = "passages"
) -> DataFrame:
    """Remove the spans from ``find_repeated_passages`` from ``text``, listing them in ``report_col``.

    Whitespace after a passage is removed with it. Texts without passages, including nulls, are
    unchanged, and fully duplicated texts become empty. Other columns are preserved.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    sorted_spans = sort_array(collect_list(struct("start", "end", "source_id")))
    spans_by_doc = (
        find_repeated_passages(docs, rules).groupBy("doc_id").agg(sorted_spans)
    )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), passages.to_pylist(), strict=True)
        return pa.array(
            [spans and _remove_spans(text, spans) for text, spans in rows], pa.string()
        )

    # Send only the texts that will change to the Python worker.
    cleaned_text = remove_spans_udf(
        when(isnotnull(report_col), text_or_empty("text")), report_col
    )
    return add_lookup_column(
        docs, report_col, col("doc_id").cast("long"), spans_by_doc, sparse=True
    ).withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            report_col: coalesce(report_col, array()),
        }
    )


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Run ``remove_repeated_passages``, then drop the report column and any documents it emptied."""
    report_col = unique_column_name(docs, "passages")
    cleaned = remove_repeated_passages(docs, rules, report_col)
    # Using this predicate in a filter would make Spark run the UDF twice per text.
    should_keep = (F.size(report_col) == 0) | (col("text") != "")
    return cleaned.withColumn(
        report_col, explode(when(should_keep, array(lit(0))))
    ).drop(report_col)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``rows`` rows, since Python objects use far more memory than Arrow."""
    return (
        batch[offset : offset + rows]
        for batch in batches
        for offset in range(0, len(batch), rows)
    )


def _word_hashes(text: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Return one value per word: its hash within ``[start, end)``, and zero elsewhere."""
    words = text.split()
    word_range = slice(max(start, 0), end)
    hashes = np.zeros(len(words), np.uint64)
    hashes[word_range] = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, words[word_range])), ">u8"
    )
    return hashes


def _ngram_hash_weights(length: int) -> np.ndarray:
    return splitmix64(np.arange(length, dtype=np.uint64)) | np.uint64(1)


def _minimizer_mask(
    hashes: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the minimizers among the concatenated seeds of several texts."""
    min_hashes = hashes
    offsets = np.zeros(len(hashes), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        right_is_smaller = min_hashes[step:] < min_hashes[:-step]
        offsets = np.maximum(
            offsets[:-step], (offsets[step:] + step) * right_is_smaller
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    valid_starts = np.flatnonzero(positions[window - 1 :] >= window - 1)
    mask = np.zeros(len(hashes), bool)
    mask[valid_starts + offsets[valid_starts]] = True
    indices = np.flatnonzero(mask)
    # Repetitive text yields runs of the same seed. The first, the last and one per window suffice.
    is_run_start = changes(hashes[indices], indices - positions[indices])
    mask[indices] = (
        is_run_start | np.roll(is_run_start, -1) | changes(positions[indices] // window)
    )
    return mask


def _minimizer_bucket_count(rules: PassageRules, buckets: int) -> int:
    """Scale the bucket count down by the minimizer density, about ``2 / (window + 1)``."""
    return math.ceil(2 * buckets / (rules.window + 1))


@releasing_memory
def _emit_seed_packets(
    rules: PassageRules, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packets of (hash, doc_id, position, is_minimizer) for every seed."""
    weights = _ngram_hash_weights(rules.seed_words)

    def extract_seeds(batch: pa.RecordBatch) -> np.ndarray:
        words = [*map(_word_hashes, batch["text"].to_pylist())]
        lengths = np.array([*map(len, words)])
        counts = np.maximum(lengths - len(weights) + 1, 0)
        positions = np.arange(counts.sum()) - lengths_to_offsets(counts)[:-1].repeat(
            counts
        )
        ngram_hashes = np.correlate(
            np.concatenate([*words, np.zeros_like(weights)]), weights
        )
        hashes = ngram_hashes.view(np.int64)[
            lengths_to_offsets(lengths)[:-1].repeat(counts) + positions
        ]
        doc_ids = batch["doc_id"].to_numpy().repeat(counts)
        return np.stack(
            [
                hashes,
                doc_ids,
                positions,
                _minimizer_mask(hashes, positions, rules.window),
            ]
        )

    for batch in filter(len, batches):
        yield from pack_by_bucket(
            np.hstack([*map(extract_seeds, _slice_batches([batch], 64))]), buckets
        )


def _filter_multi_doc_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds found in multiple documents, and the smallest document id for each.

    ``seeds`` must be sorted by hash.
    """
    is_group_start = changes(seeds[0])
    seeds = seeds.compress(~(is_group_start & np.roll(is_group_start, -1)), axis=1)
    starts = np.flatnonzero(changes(seeds[0]))
    first_doc_ids = np.minimum.reduceat(seeds[1], starts)
    sizes = np.diff(starts, append=seeds.shape[1])
    is_shared = first_doc_ids < np.maximum.reduceat(seeds[1], starts)
    return seeds.compress(is_shared.repeat(sizes), axis=1), first_doc_ids[
        is_shared
    ].repeat(sizes[is_shared])


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position."""
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def _add_seed_support(rules: PassageRules, seeds: np.ndarray) -> np.ndarray:
    """Map (doc_id, position, hash) to (hash, doc_id, position, support).

    A seed's *support* is the number of shared seeds close enough to be in the same passage.
    """
    doc_ids, positions, hashes = seeds.take(argsort_columns(*seeds[:2]), axis=1)
    global_pos = (changes(doc_ids).cumsum() << 32) + positions
    reach = rules.reach
    support = global_pos.searchsorted(
        global_pos + reach, "right"
    ) - global_pos.searchsorted(global_pos - reach)
    return np.stack([hashes, doc_ids, positions, support])


def _link_seeds(seeds: np.ndarray) -> np.ndarray:
    """Link seeds to earlier occurrences, as (doc_id, source_id, position, source position)."""
    hashes, doc_ids, positions, support = seeds.take(
        argsort_columns(*seeds[:3]), axis=1
    )
    is_group_start = changes(hashes)
    repeats = np.flatnonzero(doc_ids != doc_ids[_last_marked_index(is_group_start)])
    first = _last_marked_index(is_group_start)[repeats]
    previous = _last_marked_index(changes(hashes, doc_ids))[repeats] - 1
    running_max = np.maximum.accumulate((is_group_start.cumsum() << 32) + support)
    best = _last_marked_index(changes(running_max))[previous]
    has_previous = previous != first
    has_best = (best != first) & (best != previous)
    target_idx = np.concatenate([repeats, repeats[has_previous], repeats[has_best]])
    source_idx = np.concatenate([first, previous[has_previous], best[has_best]])
    return np.stack(
        [
            doc_ids[target_idx],
            doc_ids[source_idx],
            positions[target_idx],
            positions[source_idx],
        ]
    )


def _merge_links(rules: PassageRules, links: np.ndarray) -> np.ndarray:
    """Merge links on the same diagonal at most one word apart, and append their length in seeds."""
    links = links.take(
        argsort_columns(*links[:2], links[3] - links[2], links[2]), axis=1
    )
    has_gap = np.diff(links[2], prepend=0) > rules.seed_words + 1
    starts = np.flatnonzero(changes(*links[:2], links[3] - links[2]) | has_gap)
    lengths = np.maximum.reduceat(links[2], starts) - links[2, starts] + 1
    merged = np.vstack([links[:, starts], lengths])
    return merged.take(argsort_columns(*merged[:4]), axis=1)


def _chain_links(rules: PassageRules, links: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the chains long enough to belong to a passage, numbered within each document pair."""
    # Matches on either side of an insertion can cover the same words, so their ends may overlap.
    min_span = rules.shortest_chain
    overlap = rules.seed_words - 1
    links = _merge_links(rules, links)
    starts = np.flatnonzero(changes(*links[:2]))
    ends = np.append(starts[1:], links.shape[1])
    is_long_enough = (
        np.maximum.reduceat(links[2] + links[4], starts) + overlap - links[2, starts]
        >= min_span
    )
    chains = []
    for start, end in zip(starts[is_long_enough], ends[is_long_enough], strict=True):
        doc_pair = {"doc_id": int(links[0, start]), "source_id": int(links[1, start])}
        anchors = [*map(chaining.Match, *links[2:, start:end].tolist())]
        full_chains = chaining.build_collinear_chains(
            anchors, chaining.GAP_COST / rules.seed_words
        )
        full_chains = (
            chain
            for chain in full_chains
            if chain[1:] or chain[0].length + overlap >= min_span
        )
        segments = (
            segment
            for chain in full_chains
            for segment in chaining.split_at_long_gaps(chain)
        )
        for chain_idx, segment in enumerate(segments):
            if (
                segment[-1].target + segment[-1].length + overlap - segment[0].target
                >= min_span
            ):
                extended_matches = [
                    *map(list, chaining.extend_matches(segment, overlap))
                ]
                chains.append(
                    {**doc_pair, "number": chain_idx, "matches": extended_matches}
                )
        if len(chains) >= 256:
            yield pa.RecordBatch.from_pylist(chains)
            chains = []
    if chains:
        yield pa.RecordBatch.from_pylist(chains)


def _find_shared_seeds(
    texts: DataFrame, rules: PassageRules, buckets: int
) -> DataFrame:
    """Return packets of (doc_id, position, hash) for seeds that occur in multiple documents.

    Packets with ``of_landmarks`` set list the shared minimizers again, with an extra flag for
    occurrences in the earliest document.
    """

    def bucket_shared_by_doc(bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
        shared, _ = _filter_multi_doc_seeds(
            bucket.take(argsort_columns(bucket[0]), axis=1)
        )
        (hashes, doc_ids, positions, _), first_doc_ids = _filter_multi_doc_seeds(
            shared.compress(shared[3], axis=1)
        )
        minimizers = np.stack([doc_ids, positions, hashes, doc_ids == first_doc_ids])
        streams = pack_by_bucket(shared[[1, 2, 0]], buckets), pack_by_bucket(
            minimizers, _minimizer_bucket_count(rules, buckets)
        )
        for is_minimizer, batches in zip((False, True), streams, strict=True):
            for batch in batches:
                yield batch.append_column(
                    "of_landmarks", pa.repeat(is_minimizer, len(batch))
                )

    seeds = texts.mapInArrow(partial(_emit_seed_packets, rules, buckets), PACKET_SCHEMA)
    return materialize(
        map_buckets(
            seeds, bucket_shared_by_doc, f"{PACKET_SCHEMA}, of_landmarks boolean"
        )
    )


def _build_chains(seeds: DataFrame, rules: PassageRules, buckets: int) -> DataFrame:
    """Build chains from the seeds that each document shares with earlier documents."""
    scored_seeds = materialize(
        map_buckets(
            seeds,
            lambda bucket: pack_by_bucket(_add_seed_support(rules, bucket), buckets),
        )
    )
    links = materialize(
        map_buckets(
            scored_seeds, lambda bucket: pack_by_bucket(_link_seeds(bucket), buckets)
        )
    )
    release(scored_seeds)
    chains = materialize(map_buckets(links, partial(_chain_links, rules), _CHAINS))
    release(links)
    return chains


def _join_texts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join requests to their texts on ``doc_id``, using a skew join to balance task sizes."""
    texts, requests = prefilter_join(texts, requests, ["doc_id"])
    return skew_join(requests, texts, ["doc_id"])


def _extract_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the hashed ``words`` around each chain in both documents, from position ``first``."""
    sides = (
        struct(
            lit(side).alias("side"),
            col(id_col).alias("holder"),
            greatest(col("matches")[0][side] - chaining.MARGIN, lit(0)).alias("first"),
            expr(f"element_at(matches, -1)[{side}] + element_at(matches, -1)[2]").alias(
                "last"
            ),
        )
        for side, id_col in enumerate(["doc_id", "source_id"])
    )
    ranges = chains.select(struct(*_CHAIN_KEY).alias("chain"), inline(array(*sides)))
    # Salt the requests for heavily copied sources; each salt group gets its own copy of the text.
    requested_words = F.sum(col("last") - col("first") + chaining.MARGIN)
    salt_counts = ranges.groupBy("holder").agg(
        ceil(requested_words / 200_000).alias("portions")
    )
    requests = (
        skew_join(ranges, salt_counts, ["holder"])
        .groupBy(col("holder").alias("doc_id"), pmod(xxhash64("chain"), "portions"))
        .agg(collect_list(struct("chain", "side", "first", "last")).alias("requests"))
        .select("doc_id", "requests")
    )

    @releasing_memory
    def slice_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 32):
            flat_requests = batch["requests"].flatten()
            bounds = zip(
                flat_requests.field("first").to_pylist(),
                flat_requests.field("last").to_pylist(),
            )
            counts = batch["requests"].value_lengths().to_pylist()
            excerpts = []
            for text, count in zip(batch["text"].to_pylist(), counts, strict=True):
                starts, ends = zip(*itertools.islice(bounds, count), strict=True)
                words = _word_hashes(
                    text, min(starts), max(ends) + chaining.MARGIN
                ).astype("<u4")
                for start, end in zip(starts, ends, strict=True):
                    excerpts.append(words[start : end + chaining.MARGIN].tobytes())
            output_batch = pa.RecordBatch.from_struct_array(flat_requests).drop_columns(
                "last"
            )
            yield output_batch.append_column("words", pa.array(excerpts, pa.binary()))

    chain_type = dict(ranges.dtypes)["chain"]
    schema = f"chain {chain_type}, side int, first long, words binary"
    return (
        _join_texts(requests, texts)
        .mapInArrow(slice_excerpts, schema)
        .select("chain.*", "*")
    )


def _align_chains(
    chains: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Align each chain and return the spans that meet the length and identity thresholds."""

    @releasing_memory
    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 256):
            spans = []
            for chain in batch.to_pylist():
                target_side, source_side = sorted(
                    chain.pop("sides"), key=lambda side: side["side"]
                )
                words = [
                    np.frombuffer(side["words"], "<u4")
                    for side in (target_side, source_side)
                ]
                offset = target_side["first"]
                matches = [
                    chaining.Match(
                        target - offset, source - source_side["first"], length
                    )
                    for target, source, length in chain.pop("matches")
                ]
                requested_length = (
                    matches[-1].target + matches[-1].length + chaining.MARGIN
                )
                alignments = chaining.align_chain(
                    *words, matches, rules.min_identity, rules.min_words
                )
                for start, end, identity in alignments:
                    if (
                        end - start >= rules.min_words
                        and identity >= rules.min_identity
                    ):
                        span = {"start": offset + start, "end": offset + end}
                        spans.append(
                            {
                                **chain,
                                **span,
                                "ends_text": end == len(words[0]) < requested_length,
                            }
                        )
            if spans:
                yield pa.RecordBatch.from_pylist(spans)

    excerpts = _extract_excerpts(chains, texts).repartition(
        estimate_num_partitions(texts), *_CHAIN_KEY
    )
    sides = excerpts.groupBy(*_CHAIN_KEY).agg(
        collect_list(struct("side", "first", "words")).alias("sides")
    )
    return (
        sides.join(chains, _CHAIN_KEY).drop("number").mapInArrow(align_batches, _SPANS)
    )


def _to_packets(rows: DataFrame, buckets: int) -> DataFrame:
    """Pack a DataFrame of integer columns into bucketed packets."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_by_bucket(
                np.stack([column.to_numpy() for column in batch.columns]), buckets
            )

    return rows.mapInArrow(pack_batches, PACKET_SCHEMA)


def _find_repeat_starts(rules: PassageRules, rows: np.ndarray) -> np.ndarray:
    """Return (hash, doc_id, position, is_ambiguous) for minimizers that may start a repeat.

    In every document that contains it, a repeat starts within one window of the same shared
    minimizer, and more follow until it ends. A minimizer is ambiguous unless it is in its earliest
    document or well inside a passage. ``rows`` mixes minimizers with passages, which are encoded
    as for ``_flag_uncovered_seeds``.
    """
    positions, window = np.maximum(rows[1], ~rows[1]), rules.window
    order = argsort_columns(rows[0], positions)
    rows, positions = rows.take(order, axis=1), positions[order]
    is_minimizer = rows[1] >= 0
    offsets = changes(rows[0]).cumsum() << 32
    starts, ends = (
        (offsets + bounds)[~is_minimizer] for bounds in (positions, rows[2])
    )
    doc_ids, positions, hashes, is_first = rows.compress(is_minimizer, axis=1)
    global_pos = offsets[is_minimizer] + positions

    def has_successor(min_distance: int, max_distance: int) -> np.ndarray:
        return (
            np.append(global_pos, 2**62)[
                global_pos.searchsorted(global_pos + min_distance)
            ]
            <= global_pos + max_distance
        )

    may_start_repeat = has_successor(1, 2 * window) & has_successor(
        rules.seed_span, rules.min_words + 3 * window
    )
    num_started = starts.searchsorted(
        global_pos - np.minimum(positions, window), "right"
    )
    covered_until = np.append(0, np.maximum.accumulate(ends))[num_started]
    is_ambiguous = (is_first == 0) & (
        covered_until < global_pos + window + rules.min_words
    )
    return np.stack([hashes, doc_ids, positions, is_ambiguous]).compress(
        may_start_repeat, axis=1
    )


def _find_ambiguous_seeds(
    minimizers: DataFrame, aligned: DataFrame, rules: PassageRules, buckets: int
) -> DataFrame:
    """Collect, per document, the positions of ``seeds`` whose hash is ambiguous in any document."""

    def filter_ambiguous(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, doc_ids, positions, is_ambiguous = rows
        mask = np.isin(hashes, hashes[is_ambiguous == 1])
        yield pa.record_batch({"doc_id": doc_ids[mask], "position": positions[mask]})

    buckets = _minimizer_bucket_count(rules, buckets)
    end = when(col("ends_text"), _FAR).otherwise(col("end")).alias("end")
    start = bitwise_not("start").alias("start")
    padding = lit(0).alias("filler")
    combined = union_by_name(
        minimizers, _to_packets(aligned.select("doc_id", start, end, padding), buckets)
    )
    repeat_starts = map_buckets(
        combined,
        lambda bucket: pack_by_bucket(_find_repeat_starts(rules, bucket), buckets),
        most=buckets,
    )
    ambiguous_seeds = map_buckets(
        repeat_starts, filter_ambiguous, "doc_id long, position long", most=buckets
    )
    return ambiguous_seeds.groupBy("doc_id").agg(
        collect_list("position").alias("seeds")
    )


def _find_exact_repeats(
    ambiguous_seeds: DataFrame, texts: DataFrame, rules: PassageRules, buckets: int
) -> DataFrame:
    """Match the n-grams of ``min_words`` words that start within a window of an ambiguous seed."""
    weights = _ngram_hash_weights(rules.min_words)
    window_offsets = np.arange(1 - rules.window, rules.window)

    def hash_ngrams(text: bytes, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(
            np.bincount(np.maximum(seeds[:, None] - window_offsets, 0).ravel())
        )
        words = _word_hashes(text, starts[0], starts[-1] + rules.min_words)
        starts = starts[starts + rules.min_words <= len(words)]
        if not len(starts):
            return starts, starts
        hashes = np.correlate(words[starts[0] : starts[-1] + rules.min_words], weights)
        return hashes.view(np.int64)[starts - starts[0]], starts

    @releasing_memory
    def emit_ngram_packets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seeds"].to_numpy(zero_copy_only=False)
            hashes, starts = zip(
                *map(hash_ngrams, batch["text"].to_pylist(), seeds), strict=True
            )
            doc_ids = batch["doc_id"].to_numpy().repeat([*map(len, starts)])
            yield from pack_by_bucket(
                np.stack([np.hstack(hashes), doc_ids, np.hstack(starts)]), buckets
            )

    def find_duplicate_ngrams(bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
        (_, doc_ids, starts), source_ids = _filter_multi_doc_seeds(
            bucket.take(argsort_columns(bucket[0]), axis=1)
        )
        return pack_by_bucket(
            np.stack([doc_ids, starts, source_ids]).compress(
                doc_ids != source_ids, axis=1
            ),
            buckets,
        )

    def merge_into_spans(bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_ids, starts, source_ids = bucket.take(argsort_columns(*bucket[:2]), axis=1)
        group_starts = np.flatnonzero(
            changes(doc_ids) | (np.diff(starts, prepend=0) > rules.min_words)
        )
        ends = np.maximum.reduceat(starts, group_starts) + rules.min_words
        columns = [
            doc_ids[group_starts],
            np.minimum.reduceat(source_ids, group_starts),
            starts[group_starts],
            ends,
        ]
        yield pa.record_batch(columns, ["doc_id", "source_id", "start", "end"])

    packets = _join_texts(ambiguous_seeds, texts).mapInArrow(
        emit_ngram_packets, PACKET_SCHEMA
    )
    return map_buckets(
        map_buckets(packets, find_duplicate_ngrams), merge_into_spans, _PASSAGES
    )


def _flag_uncovered_seeds(rules: PassageRules, rows: np.ndarray) -> np.ndarray:
    """Return (hash, doc_id, position, is_uncovered), flagging seeds that no passage contains.

    ``rows`` mixes seeds with passages, which are encoded as (doc_id, ~start, end).
    """
    is_seed = rows[1] >= 0
    doc_ids, positions, hashes = rows.compress(is_seed, axis=1)
    span_doc_ids, starts, ends = rows[:, ~is_seed]
    unique_ids = np.unique(rows[0])
    offsets = unique_ids.searchsorted(span_doc_ids) << 32
    global_pos = (unique_ids.searchsorted(doc_ids) << 32) + positions
    num_started = np.sort(offsets + ~starts).searchsorted(global_pos, "right")
    is_uncovered = (
        np.append(0, np.sort(offsets + ends))[num_started]
        < global_pos + rules.seed_words
    )
    return np.stack([hashes, doc_ids, positions, is_uncovered])


def _filter_uncovered_candidates(rows: np.ndarray) -> np.ndarray:
    """Keep uncovered rows whose hash occurs in an earlier document, plus those earlier rows.

    The result is sorted by hash.
    """
    rows = rows.take(argsort_columns(rows[0]), axis=1)
    starts = np.flatnonzero(changes(rows[0]))
    doc_ids = rows[1]
    sizes = np.diff(starts, append=rows.shape[1])
    first_doc_ids = np.minimum.reduceat(doc_ids, starts).repeat(sizes)
    rows[3] &= doc_ids > first_doc_ids
    last_uncovered_ids = np.maximum.reduceat(
        np.where(rows[3], doc_ids, first_doc_ids), starts
    ).repeat(sizes)
    return rows.compress((rows[3] == 1) | (doc_ids < last_uncovered_ids), axis=1)


def _emit_seed_pairs(
    rules: PassageRules, buckets: int, seeds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield packets of seed pairs, as (pair hash, doc_id, first position, both_uncovered)."""
    doc_ids, positions, hashes, is_uncovered = seeds.take(
        argsort_columns(*seeds[:2]), axis=1
    )
    global_pos = (changes(doc_ids).cumsum() << 32) + positions
    nearest = global_pos.searchsorted(
        global_pos + rules.shortest_chain - rules.seed_words
    )
    counts = global_pos.searchsorted(global_pos + rules.reach, "right") - nearest
    mixed_hashes = splitmix64(hashes.view(np.uint64)).view(np.int64)
    split_points = np.flatnonzero(changes(counts.cumsum() // _COUPLES_AT_ONCE))[1:]
    for chunk in np.split(np.arange(len(doc_ids)), split_points):
        first = chunk.repeat(counts[chunk])
        shifts = nearest[chunk] - lengths_to_offsets(counts[chunk])[:-1]
        second = np.arange(len(first)) + shifts.repeat(counts[chunk])
        keys = mixed_hashes[first] + hashes[second]
        both_uncovered = is_uncovered[first] & is_uncovered[second]
        seed_pairs = np.stack([keys, doc_ids[first], positions[first], both_uncovered])
        # Deduplicate, since repetitive text produces the same seed pair many times.
        seed_pairs = seed_pairs.take(argsort_columns(keys), axis=1)
        yield from pack_by_bucket(
            seed_pairs.compress(changes(*seed_pairs), axis=1), buckets
        )


def _emit_candidate_sites(couples: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the sites (document and position) where candidate seed pairs start.

    Pairs that start at the same set of sites form one candidate group, keyed by ``circle``.
    """
    keys, doc_ids, positions, is_uncovered = _filter_uncovered_candidates(couples)
    if len(keys):
        starts = np.flatnonzero(changes(keys))
        site_hashes = splitmix64(
            splitmix64(doc_ids.astype(np.uint64)) + positions.astype(np.uint64)
        )
        group_keys = np.add.reduceat(site_hashes, starts).repeat(
            np.diff(starts, append=len(keys))
        )
        columns = [group_keys.view(np.int64), doc_ids, positions, is_uncovered == 1]
        yield pa.record_batch(columns, ["circle", "doc_id", "position", "is_open"])


def _find_uncovered_sites(
    seeds: DataFrame, passages: DataFrame, rules: PassageRules, buckets: int
) -> DataFrame:
    """Find the sites of shared seed pairs outside ``passages``, and their earlier occurrences."""
    spans = passages.select("doc_id", bitwise_not("start").alias("start"), "end")
    combined = union_by_name(seeds, _to_packets(spans, buckets))
    flagged = map_buckets(
        combined,
        lambda bucket: pack_by_bucket(_flag_uncovered_seeds(rules, bucket), buckets),
    )
    candidates = materialize(
        map_buckets(
            flagged,
            lambda bucket: pack_by_bucket(
                _filter_uncovered_candidates(bucket)[[1, 2, 0, 3]], buckets
            ),
        )
    )
    seed_pairs = map_buckets(candidates, partial(_emit_seed_pairs, rules, buckets))
    sites = materialize(
        map_buckets(seed_pairs, _emit_candidate_sites, _SITES).distinct()
    )
    release(candidates)
    return sites


def _add_context_words(
    sites: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Add the hashed ``words`` around the seed at each site, zero-padded at the text boundaries."""
    margin = rules.reach + rules.drift
    right_extent = rules.seed_words + margin
    context_offsets = np.arange(rules.seed_words + 2 * margin)

    @releasing_memory
    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, 32):
            flat_sites = batch["sites"].flatten()
            contexts = []
            ends = batch["sites"].value_lengths().to_numpy().cumsum()
            positions_by_doc = np.split(
                flat_sites.field("position").to_numpy(), ends[:-1]
            )
            for text, positions in zip(
                batch["text"].to_pylist(), positions_by_doc, strict=True
            ):
                words = _word_hashes(
                    text, positions.min() - margin, positions.max() + right_extent
                )
                padded = np.zeros(len(words) + 2 * margin, "<u4")
                padded[margin:-margin] = np.maximum(words.astype("<u4"), 1)
                contexts.append(padded[positions[:, None] + context_offsets])
            byte_offsets = np.arange(len(flat_sites) + 1) * 4 * len(context_offsets)
            words = strings_from_buffers(
                byte_offsets, np.concatenate(contexts), pa.large_binary()
            )
            output_batch = pa.RecordBatch.from_struct_array(flat_sites)
            yield output_batch.append_column("words", words.cast(pa.binary()))

    requests = sites.groupBy("doc_id").agg(collect_list(struct("*")).alias("sites"))
    return _join_texts(requests, texts).mapInArrow(
        extract_contexts, f"{_SITES}, words binary"
    )


def _build_context_blocks(
    contexts: DataFrame, group_keys: DataFrame, name: str, *salt_cols: Column | str
) -> DataFrame:
    """Materialize each candidate group's contexts as sorted arrays of bounded size.

    ``group_keys`` holds the ``circle`` key of each context and is cheaper to count.
    """
    block_counts = group_keys.groupBy("circle").agg(
        ceil(F.count("*") / _BLOCK_SITES).alias("blocks")
    )
    large_groups = materialize(block_counts.filter(col("blocks") > 1))
    blocks = materialize(
        skew_join(contexts, large_groups, ["circle"], "left")
        .groupBy("circle", pmod(xxhash64(*salt_cols), "blocks"))
        .agg(collect_list(struct(*contexts.drop("circle").columns)).alias(name))
        .select("circle", sort_array(name).alias(name))
    )
    release(large_groups)
    return blocks


def _extract_flanks(
    rules: PassageRules, sites: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each site's context and its left and right flanks, ordered outward from the seed."""
    words = (
        strings_to_buffers(sites.field("words"))[1].view("<u4").reshape(len(sites), -1)
    )
    margin = rules.reach + rules.drift
    return words, np.stack([words[:, :margin][:, ::-1], words[:, -margin:]], axis=1)


def _compare_blocks(rules: PassageRules, block_pairs: pa.RecordBatch) -> Iterator[dict]:
    """For each target that is still uncovered, yield the passage from its earliest matching source.

    Each row pairs a block of ``targets`` with a block of ``sources``. Most blocks are tiny, so all
    rows are screened together.
    """
    targets = block_pairs["targets"].flatten()
    sources = block_pairs["sources"].flatten()
    sizes = tuple(
        block_pairs[name].value_lengths().to_numpy() for name in ("targets", "sources")
    )
    doc_ids, positions = (
        targets.field(name).to_numpy() for name in ("doc_id", "position")
    )
    source_ids = sources.field("doc_id").to_numpy()
    row_indices = np.arange(len(block_pairs)).repeat(sizes[0])
    blocks = (
        np.split(ids, size.cumsum()[:-1])
        for ids, size in zip((source_ids, doc_ids), sizes[::-1])
    )
    num_earlier = np.concatenate([*map(np.ndarray.searchsorted, *blocks)])
    (target_words, target_flanks), (source_words, source_flanks) = _extract_flanks(
        rules, targets
    ), _extract_flanks(rules, sources)
    inner_flanks = target_flanks[:, :, : rules.reach]
    candidates = screening.find_candidate_sources(
        inner_flanks,
        source_flanks,
        num_earlier,
        rules.seed_words,
        rules.min_identity,
        sizes,
    )
    thresholds = (rules.min_identity, rules.min_words)
    covered_until = {}
    for target_idx, source_indices in candidates:
        doc_id = int(doc_ids[target_idx])
        position = int(positions[target_idx])
        if position + rules.seed_words <= covered_until.get(
            (row_indices[target_idx], doc_id), 0
        ):
            continue
        for source_idx in source_indices:
            left_flanks = target_flanks[target_idx, 0], source_flanks[source_idx, 0]
            seed = chaining.Match(
                *np.count_nonzero(left_flanks, axis=1).tolist(), rules.seed_words
            )
            words = (
                side[side > 0]
                for side in (target_words[target_idx], source_words[source_idx])
            )
            [(start, end, identity)] = chaining.align_chain(*words, [seed], *thresholds)
            if end - start >= rules.min_words and identity >= rules.min_identity:
                offset = position - seed.target
                covered_until[row_indices[target_idx], doc_id] = offset + end
                doc_pair = {"doc_id": doc_id, "source_id": int(source_ids[source_idx])}
                yield {**doc_pair, "start": offset + start, "end": offset + end}
                break


def _compare_candidate_sites(contexts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find passages that uncovered sites share with any earlier site in their candidate group."""

    @releasing_memory
    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            site_counts = sum(
                blocks.value_lengths().to_numpy() for blocks in batch.columns
            )
            starts = np.flatnonzero(
                changes(site_counts.cumsum() // _SITES_AT_ONCE)
            ).tolist()
            for start, end in itertools.pairwise([*starts, len(batch)]):
                if spans := [*_compare_blocks(rules, batch[start:end])]:
                    yield pa.RecordBatch.from_pylist(spans)

    targets = contexts.filter("is_open").drop("is_open")
    # Identical contexts give identical alignments, so keep only the earliest.
    sources = contexts.groupBy("circle", "words").agg(F.min("doc_id").alias("doc_id"))
    sources = sources.select("circle", "doc_id", "words")
    context_hashes = contexts.select("circle", xxhash64("words")).distinct()
    # Keep nearby sites in the same block, since one passage covers them all.
    position_bin = floor(col("position") / (2 * chaining.MARGIN))
    blocks = (
        _build_context_blocks(targets, targets, "targets", "doc_id", position_bin),
        _build_context_blocks(sources, context_hashes, "sources", "words"),
    )
    block_pairs = tiled_join(*blocks, "circle", tile_rows=4).drop("circle")
    spans = materialize(block_pairs.mapInArrow(compare_batches, _PASSAGES))
    release(*blocks)
    return spans


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col("start") > prev_max_end)
        .withColumn("passage", count_if("apart").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("passage")
    )


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [len(text)]
    starts[0] = 0
    bounds = [
        0,
        *(starts[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
