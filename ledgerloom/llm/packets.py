"""Shuffle integer tables that have one row per word in a corpus.

A *table* is a NumPy array of shape ``(columns, rows)``. Rows are hash-partitioned into buckets by
their first column and shuffled as compressed packets, at a fraction of the cost of Spark rows.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import splitmix64
from ledgerloom.llm.workers import releasing_memory
from ledgerloom.plans.sizing import estimate_num_partitions

PACKET_SCHEMA = "bucket long, columns long, packet binary"

_TASK_BYTES = 4 * 2**20


def pack_by_bucket(table: np.ndarray, num_buckets: int) -> Iterator[pa.RecordBatch]:
    """Serialize a table into ``PACKET_SCHEMA`` rows, one per non-empty bucket."""
    if not table.size:
        return
    bucket_ids = (splitmix64(table[0].astype(np.uint64)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    starts = np.flatnonzero(changes(bucket_ids[order]))
    # Group bytes of equal significance into planes for better compression. All-zero planes are
    # omitted, except the first, which is needed to recover the row count.
    plane_mask = _to_byte_matrix(np.bitwise_or.reduce(table, axis=1)) > 0
    plane_mask[0, 0] = True
    planes = np.empty((plane_mask.sum(), len(order)), np.uint8)
    byte_matrices = (_to_byte_matrix(column.take(order)) for column in table)
    selected_planes = (
        matrix[:, index]
        for matrix, mask in zip(byte_matrices, plane_mask)
        for index in np.flatnonzero(mask)
    )
    for plane, values in zip(planes, selected_planes, strict=True):
        plane[:] = values
    header = np.packbits(plane_mask).tobytes()
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = itertools.pairwise([*starts.tolist(), len(order)])
    yield pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "columns": np.full(len(starts), len(table)),
            "packet": [
                header + compress(planes[:, start:end].ravel()) for start, end in bounds
            ],
        }
    )


def map_buckets(
    packets: DataFrame,
    func: Callable[[np.ndarray], Iterable[pa.RecordBatch]],
    schema: str = PACKET_SCHEMA,
    most: float = math.inf,
) -> DataFrame:
    """Apply ``func`` to each bucket's table. Row order within a bucket is not guaranteed.

    ``most`` caps the partition count. Set it to the number of buckets when there are only a few.
    """

    @releasing_memory
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (_, num_columns), bucket_rows in itertools.groupby(
            rows, lambda row: row[:2]
        ):
            yield from func(
                _unpack_packets((packet for _, _, packet in bucket_rows), num_columns)
            )

    # Packets are small but compute-heavy, so Spark would otherwise coalesce too many into one task.
    num_partitions = min(estimate_num_partitions(packets, largest=_TASK_BYTES), most)
    partitioned = packets.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return partitioned.mapInArrow(process_partition, schema)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def argsort_columns(*columns: np.ndarray) -> np.ndarray:
    """Return indices that stably sort rows by 64-bit integer columns, most significant first.

    Narrow columns are bit-packed into one sort key, several times faster than ``np.lexsort``.
    """
    if not len(columns[0]):
        return np.arange(0)
    keys, used_bits = [], 0
    for column in reversed(columns):
        values = (column - column.min()).view(np.uint64)
        bit_width = int(values.max()).bit_length()
        if keys and used_bits + bit_width <= 64:
            keys[-1] |= values << used_bits
            used_bits += bit_width
        else:
            keys.append(values)
            used_bits = bit_width
    order = _stable_argsort(keys[0])
    for key in keys[1:]:
        order = order[_stable_argsort(key[order])]
    return order


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing each key's high bits with its index, as NumPy sorts values much faster."""
    index_bits = len(keys).bit_length()
    overflow_bits = max(int(keys.max()).bit_length() + index_bits - 64, 0)
    packed_keys = keys >> overflow_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed_keys.sort()
    order = packed_keys.view(np.int64) & (1 << index_bits) - 1
    return order[keys[order].argsort(kind="stable")] if overflow_bits else order


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)


def _unpack_packets(packets: Iterable[bytes], num_columns: int) -> np.ndarray:
    payloads_by_header, tables = defaultdict(list), []
    for packet in packets:
        payloads_by_header[packet[:num_columns]].append(
            zstandard.decompress(packet[num_columns:])
        )
    while payloads_by_header:
        header, payloads = payloads_by_header.popitem()
        plane_indices = np.flatnonzero(np.unpackbits(np.frombuffer(header, np.uint8)))
        planes = np.hstack(
            [
                np.frombuffer(payload, np.uint8).reshape(len(plane_indices), -1)
                for payload in payloads
            ]
        )
        table_bytes = np.zeros((num_columns, planes.shape[1], 8), np.uint8)
        for index, plane in zip(plane_indices, planes, strict=True):
            table_bytes[index // 8, :, index % 8] = plane
        tables.append(table_bytes.view("<i8")[:, :, 0])
    return np.hstack(tables)
