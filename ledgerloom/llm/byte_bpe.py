"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Each block of documents is pre-tokenized into its distinct words and a *layout*, which holds
   the word index at each position.
2. Words are hash-partitioned into buckets. Each bucket encodes its words once and joins the token
   ids to every block that requested them.
3. The ids are shuffled back to their block and put in document order using the layout.

Words are deduplicated within each block, so even the most frequent word is not a hot key.
Each block and bucket exchange a compressed packet instead of one row per word, which keeps the
total shuffle size below that of the compressed text.
"""

import base64
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnotnull, isnull
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import (
    strings_to_buffers,
    split_into_chunks,
    lists_from_offsets,
    lengths_to_offsets,
    to_int32_bytes,
    strings_from_buffers,
    expand_sequences,
)
from ledgerloom.llm.corpus import limit_arrow_batch_size, text_or_empty
from ledgerloom.llm.workers import release_memory, releasing_memory
from ledgerloom.plans.frames import unique_column_name
from ledgerloom.plans.scratch import materialize, prepare_shuffle_reuse
from ledgerloom.plans.sizing import estimate_num_partitions

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Layout packets are keyed by block and hold the passthrough columns; word packets by bucket.
_PACKET_SCHEMA = "route long, block long, lengths binary, content binary, kept binary"
_ENCODED_PACKET_SCHEMA = "route long, bucket long, lengths binary, content binary"
_BUCKETS_PER_TASK = 4
_MIN_BUCKETS = 128

# Logical plan nodes that produce the same rows in the same order when recomputed.
_DETERMINISTIC_PLAN_NODES = {"Project", "Filter", "Relation", "LocalRelation"}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a file with one Base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(
    docs: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` without special tokens, returning the ``keep`` columns and token ``ids``.

    Each input row produces one output row, including duplicates and rows with null ``keep``
    columns. Other columns are dropped. Null or empty text yields no ids; text is never truncated.
    """
    return _encode_via_shuffle(docs, ranks, keep, _reassemble_block, "ids array<int>")


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode like ``encode``, adding ``raw_ids`` (little-endian int32) and the ``decoded`` bytes.

    Each block is decoded during reassembly, avoiding the extra Python worker ``decode`` would need.
    """
    token_bytes = _broadcast_token_bytes(docs.sparkSession, ranks)

    def reassemble_and_decode(layouts: pa.Table, answers: pa.Table) -> pa.Table:
        encoded = _reassemble_block(layouts, answers)
        ids = encoded["ids"].chunk(0)
        decoded = _join_token_bytes(ids, token_bytes.value)
        release_memory()
        return encoded.append_column("raw_ids", to_int32_bytes(ids)).append_column(
            "decoded", decoded
        )

    result_ddl = "ids array<int>, raw_ids binary, decoded binary"
    return _encode_via_shuffle(docs, ranks, keep, reassemble_and_decode, result_ddl)


def decode(spark: SparkSession, ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode an array of token ids to bytes; return null if it is null or has an unknown id.

    The id-to-bytes lookup table is bounded by the vocabulary size, so it is broadcast to avoid
    shuffling the ids.
    """
    limit_arrow_batch_size(spark)
    token_bytes = _broadcast_token_bytes(spark, ranks)

    @arrow_udf("binary")
    def decoded(sequences: pa.Array) -> pa.Array:
        return _join_token_bytes(sequences, token_bytes.value)

    return decoded(ids)


def _encode_via_shuffle(
    docs: DataFrame,
    ranks: dict[bytes, int],
    keep: Sequence[str],
    finalize_block: Callable[[pa.Table, pa.Table], pa.Table],
    result_ddl: str,
) -> DataFrame:
    """Encode distinct words, then build the result columns from each block's layout and ids."""
    result_schema = StructType.fromDDL(result_ddl)
    if conflicts := set(keep) & set(result_schema.names):
        raise ValueError(
            f"cannot keep columns named like the results: {sorted(conflicts)}"
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    num_partitions = estimate_num_partitions(docs)
    buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_partitions)
    texts = _ensure_deterministic(
        docs.select(
            *keep, text_or_empty("text").alias(unique_column_name(docs, "text"))
        )
    )

    # A single shuffle partitions words by bucket and co-partitions layouts with the encoded ids.
    packets = texts.mapInArrow(partial(_blocks_to_packets, buckets), _PACKET_SCHEMA)
    packets = prepare_shuffle_reuse(
        packets.repartition(num_partitions, "route"), ["route"]
    )
    layouts = packets.filter(isnotnull("kept"))
    words = packets.filter(isnull("kept"))
    encoded_packets = (
        words.sortWithinPartitions("route")
        .mapInArrow(
            partial(_encode_words, spark.sparkContext.broadcast(ranks)),
            _ENCODED_PACKET_SCHEMA,
        )
        .repartition(num_partitions, "route")
    )
    by_block = layouts.groupBy("route").cogroup(encoded_packets.groupBy("route"))
    return by_block.applyInArrow(
        finalize_block, StructType([*texts.schema.fields[:-1], *result_schema])
    )


def _broadcast_token_bytes(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    """Broadcast the id-to-bytes lookup table. The last entry is a null sentinel for unknown ids."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return spark.sparkContext.broadcast(pa.array(tokens, pa.large_binary()))


def _join_token_bytes(sequences: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = sequences.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    row_offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    offsets, data = strings_to_buffers(tokens)
    is_invalid = sequences.is_null().to_numpy(zero_copy_only=False).copy()
    unknown_positions = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    is_invalid[row_offsets.searchsorted(unknown_positions, side="right") - 1] = True
    texts = strings_from_buffers(offsets[row_offsets], data, pa.large_binary()).cast(
        pa.binary()
    )
    return texts.take(pa.array(np.arange(len(texts)), mask=is_invalid))


def _ensure_deterministic(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a simple scan, so task retries produce the same blocks."""
    plan = df._jdf.queryExecution().optimizedPlan().treeString()
    plan_nodes = set(regex.findall(r"(?m)^\W*(\w+)", plan))
    return df if plan_nodes <= _DETERMINISTIC_PLAN_NODES else materialize(df)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct pre-tokens, and each text as a list of pre-token indices."""
    chunks, sequences = split_into_chunks(texts)
    split = regex.compile(SPLIT_PATTERN).findall
    pre_tokens = pa.array(
        map(split, chunks), pa.list_(pa.large_string()), size=len(chunks)
    )
    words = pre_tokens.flatten().dictionary_encode()
    word_indices = lists_from_offsets(pre_tokens.offsets.to_numpy(), words.indices)
    return words.dictionary, expand_sequences(sequences, word_indices)


@releasing_memory
def _blocks_to_packets(
    buckets: int, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each block to a layout packet and one word packet per non-empty bucket."""
    for batch_index, batch in enumerate(blocks):
        block_id = (TaskContext.get().partitionId() << 32) + batch_index
        words, layout = _pre_tokenize(batch.columns[-1])
        hashes = map(xxhash.xxh32_intdigest, words.cast(pa.large_binary()).to_pylist())
        bucket_ids = np.fromiter(hashes, np.int64, len(words)) % buckets

        # Reindex words by bucket to match the order of their token ids during reassembly.
        order = bucket_ids.argsort(kind="stable")
        words = words.take(order)
        positions = order.argsort()[layout.flatten().to_numpy()]
        passthrough = _serialize_rows(batch.select(range(batch.num_columns - 1)))
        packets = [
            (
                block_id,
                block_id,
                _compress_int32(layout.value_lengths()),
                _compress_int32(positions),
                passthrough,
            )
        ]
        for bucket_id, start, count in zip(
            *_run_length_encode(bucket_ids[order]), strict=True
        ):
            offsets, data = strings_to_buffers(words.slice(start, count))
            packets.append(
                (
                    bucket_id,
                    block_id,
                    _compress_int32(np.diff(offsets)),
                    zstandard.compress(data),
                    None,
                )
            )
        yield _build_packet_batch(
            packets, "route", "block", "lengths", "content", "kept"
        )


@releasing_memory
def _encode_words(
    ranks: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each word packet into a packet of token ids. Input must be sorted by bucket."""
    encoder = None
    packets = (packet for batch in batches for packet in batch.to_pylist())
    for bucket_id, requests in itertools.groupby(
        packets, lambda packet: packet["route"]
    ):
        encoder = encoder or tiktoken.Encoding(
            "whole words",
            pat_str=r"[\s\S]+",
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        cache: dict[str, list[int]] = {}
        while request_batch := list(itertools.islice(requests, 256)):
            responses = []
            for request in request_batch:
                offsets = lengths_to_offsets(_decompress_int32(request["lengths"]))
                words = strings_from_buffers(
                    offsets, zstandard.decompress(request["content"])
                ).to_pylist()
                uncached = [word for word in words if word not in cache]
                cache.update(
                    zip(uncached, map(encoder.encode_ordinary, uncached), strict=True)
                )
                ids = pa.array([*map(cache.get, words)], pa.list_(pa.int32()))
                payload = _compress_int32(ids.value_lengths()), _compress_int32(
                    ids.flatten()
                )
                responses.append((request["block"], bucket_id, *payload))
            yield _build_packet_batch(
                responses, "route", "bucket", "lengths", "content"
            )


def _reassemble_block(layouts: pa.Table, answers: pa.Table) -> pa.Table:
    """Rebuild each document's token ids from the block's layout and encoded word packets."""
    (layout,) = layouts.to_pylist()
    answers = answers.sort_by("bucket")
    lengths, ids = (
        np.concatenate(
            [np.zeros(0, np.int32), *map(_decompress_int32, answers[name].to_pylist())]
        )
        for name in ("lengths", "content")
    )
    word_indices = lists_from_offsets(
        lengths_to_offsets(_decompress_int32(layout["lengths"])),
        _decompress_int32(layout["content"]),
    )
    passthrough = pa.ipc.open_stream(layout["kept"]).read_all()
    encoded = expand_sequences(
        word_indices, lists_from_offsets(lengths_to_offsets(lengths), ids)
    )
    release_memory()
    return pa.table([*passthrough.columns, encoded], [*passthrough.column_names, "ids"])


def _run_length_encode(sorted_values: np.ndarray) -> list[list[int]]:
    """Return the distinct values of a sorted array, their start indices and their counts."""
    return [
        part.tolist()
        for part in np.unique(sorted_values, return_index=True, return_counts=True)
    ]


def _compress_int32(values) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes since most high bytes are zero."""
    planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_int32(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<i4")


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_packet_batch(packets: list[tuple], *column_names: str) -> pa.RecordBatch:
    """Build a record batch from packets of two int64 routing keys followed by binary fields."""
    columns = zip(*packets, strict=True)
    dtypes = itertools.chain([pa.int64()] * 2, itertools.repeat(pa.binary()))
    return pa.record_batch([*map(pa.array, columns, dtypes)], list(column_names))
