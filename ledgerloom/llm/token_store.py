"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document.

A store is a directory of the following files, all little-endian:

``shard-N.bin``  raw token ids, 16 or 32 bits each; documents are sorted by id across shards
``index-N.mph``  the key count (64 bits), the pilots, then one ``ENTRY`` per slot
``documents``    Parquet table of document locations, for listing and sequential reads
``store.json``   the token id dtype and the number of index files; written last

A key's fingerprint selects the index file and, via one pilot, the entry. The entry stores the
fingerprint, which is a bijective hash of the key, so lookups have no false positives.

Tasks write through ``pyarrow.fs``, so the directory must be on a file system it supports. Files
are renamed into place only when complete, and a retried task writes identical bytes.
"""

import itertools
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from tokenizers import Tokenizer

from ledgerloom.llm import perfect_hash
from ledgerloom.llm.arrays import (
    dictionary_encode_chunks,
    lists_from_offsets,
    lengths_to_offsets,
    to_int32_bytes,
    expand_sequences,
)
from ledgerloom.llm.corpus import (
    add_lookup_column,
    limit_arrow_batch_size,
    deduplicate_by_id,
    text_or_empty,
)
from ledgerloom.llm.workers import release_memory, releasing_memory
from ledgerloom.plans import files
from ledgerloom.plans.sizing import estimate_num_partitions

# ``offset`` is the token offset within the shard; ``start`` is the global offset across shards.
ENTRY = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
    ]
)

# Compressed input bytes per shard, and the average number of keys per index file.
SHARD_INPUT_BYTES = 128 * 2**20
INDEX_KEYS = 100_000

# Maximum number of text chunks whose token ids a task caches. Only short chunks are cached.
CACHED_CHUNKS = 1_000_000
_LONGEST_CACHED_CHUNK = 32

_HEADER_BYTES = 8
_IDS_PER_BATCH = 2**20
_PLACES = "doc_id long, shard long, offset long, n_tokens long"
_PROBE_TEXT = "It's a probe, with  two spaces.\nAnd déjà 12 more (words) ."


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. ``get`` needs no Spark session, so training loops can use it."""

    path: str
    id_type: str
    index_files: int

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open a store that ``write_token_store`` has finished writing."""
        with _open_file(path, "store.json") as file:
            return cls(path, **json.loads(file.read()))

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return ``doc_id``, ``shard``, ``offset`` and ``n_tokens`` for every stored document."""
        return _read_document_locations(spark, self.path)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four reads at any store size."""
        key = int(doc_id).to_bytes(8, "little", signed=True)
        fingerprint = int.from_bytes(
            xxhash.xxh64_digest(key, seed=42), "big", signed=True
        )
        with _open_file(
            self.path, _index_name(fingerprint % self.index_files)
        ) as index:
            entry = _find_entries(index, np.array([fingerprint], np.int64))[1]
        if not len(entry):
            return None
        with _open_file(self.path, _shard_name(entry["shard"][0])) as shard:
            return self._read_ids(
                shard, int(entry["offset"][0]), int(entry["n_tokens"][0])
            )

    def fetch(self, keys: DataFrame, raw: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each row with a stored key.

        Keys are partitioned by index file, then by shard, and each shard is read in offset order.
        If ``raw`` is set, ids are returned as little-endian int32 bytes instead of an array.
        """
        num_partitions = estimate_num_partitions(keys)
        keys = keys.select(col("doc_id").cast("long")).dropna()
        locations = (
            keys.select("doc_id", *self._address())
            .repartition(num_partitions, "index")
            .sortWithinPartitions("index")
            .mapInArrow(self._locate, f"{_PLACES}, start long")
        )
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if raw else 'array<int>'}"
        offset_bucket = floor(col("offset") / _IDS_PER_BATCH)
        return (
            locations.repartition(num_partitions, "shard", offset_bucket)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(partial(self._read, raw), schema)
        )

    def _address(self) -> list[Column]:
        fingerprint = xxhash64("doc_id")
        index = pmod(fingerprint, lit(self.index_files))
        return [fingerprint.alias("fingerprint"), index.alias("index")]

    @releasing_memory
    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids, starts = np.unique(batch["index"].to_numpy(), return_index=True)
            for file_id, start, end in zip(
                file_ids, starts, [*starts[1:], len(batch)], strict=True
            ):
                keys = batch[start:end]
                with _open_file(self.path, _index_name(file_id)) as index:
                    found, entries = _find_entries(
                        index, keys["fingerprint"].to_numpy()
                    )
                fields = ("shard", "offset", "n_tokens", "start")
                locations = {name: entries[name].astype(np.int64) for name in fields}
                yield pa.record_batch(
                    {"doc_id": keys["doc_id"].filter(found), **locations}
                )

    @releasing_memory
    def _read(
        self, raw: bool, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batch_ids = batch["n_tokens"].to_numpy().cumsum() // _IDS_PER_BATCH
            rows = batch.append_column("portion", pa.array(sub_batch_ids)).to_pylist()
            for (shard_id, _), group in itertools.groupby(
                rows, itemgetter("shard", "portion")
            ):
                locations = list(group)
                with _open_file(self.path, _shard_name(shard_id)) as shard:
                    ids = [
                        self._read_ids(shard, loc["offset"], loc["n_tokens"])
                        for loc in locations
                    ]
                flat_ids = np.concatenate(ids).astype(np.int32)
                metadata = pa.RecordBatch.from_pylist(locations).select(
                    ["doc_id", "start", "n_tokens"]
                )
                id_lists = lists_from_offsets(
                    lengths_to_offsets([*map(len, ids)]), flat_ids
                )
                yield metadata.append_column(
                    "ids", to_int32_bytes(id_lists) if raw else id_lists
                )

    def _read_ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(count * itemsize, offset * itemsize), self.id_type, count
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    index_keys: int = INDEX_KEYS,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``tokenizer_file`` defines a word-based tokenizer for the ``tokenizers`` library. It is applied
    without special tokens, truncation or padding. ``path`` must not exist.

    A null or empty text is stored as just ``end_id``, and long texts are stored in full. Rows with
    a null id are dropped, the rest are deduplicated by id, and other columns are ignored. Empty
    input produces a store in which every lookup misses.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    files.validate_output_path(spark, path, "error")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    path = file_system.makeQualified(hadoop_path).toString()
    definition = Path(tokenizer_file).read_text("utf-8")
    id_type = _ChunkEncoder(definition, end_id).id_type

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    shards = shards or estimate_num_partitions(docs, largest=SHARD_INPUT_BYTES)
    write_shard = partial(
        _write_shard, path, spark.sparkContext.broadcast(definition), end_id
    )
    partitioned = deduplicate_by_id(texts, "doc_id").repartitionByRange(
        shards, "doc_id"
    )
    written_locations = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        write_shard, _PLACES
    )
    written_locations.write.parquet(f"{path}/documents")

    locations = _read_document_locations(spark, path)
    store = TokenStore(path, id_type, locations.count() // index_keys + 1)
    _write_indexes(store, locations)
    with _atomic_write(path, "store.json") as file:
        file.write(
            json.dumps({"id_type": id_type, "index_files": store.index_files}).encode()
        )
    return store


class _ChunkEncoder:
    """Encodes texts chunk by chunk, calling the tokenizer only on cache misses.

    The LRU cache is held in Arrow arrays, which use a fraction of the memory of Python objects.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 2**16 else "<u4"
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._tokenize(self._known)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_ids]:
            raise ValueError(
                "the tokenizer must encode each word regardless of its neighbours"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, sequences = dictionary_encode_chunks(texts)
        positions = pc.index_in(self._known, value_set=chunks)
        cache_hits = positions.drop_null().to_numpy()
        is_unused = positions.is_null()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        new_chunks = chunks.take(cache_misses)
        new_ids = (
            self._tokenize(new_chunks[i : i + 1_000])
            for i in range(0, len(new_chunks), 1_000)
        )
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), *new_ids])
        ids = ids.take(np.concatenate([cache_hits, cache_misses]).argsort())

        is_cacheable = pc.less_equal(pc.utf8_length(chunks), _LONGEST_CACHED_CHUNK)
        self._known, self._known_ids = (
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(is_unused)])[
                :CACHED_CHUNKS
            ]
            for current, cached in ((chunks, self._known), (ids, self._known_ids))
        )
        return expand_sequences(sequences, ids)

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), self.id_type)
        return lists_from_offsets(lengths_to_offsets([*map(len, ids)]), flat_ids)


@releasing_memory
def _write_shard(
    path: str, definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the partition's documents as one shard and yield their locations."""
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _ChunkEncoder(definition.value, end_id)
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    with _atomic_write(path, _shard_name(shard_id)) as shard:
        for batch in itertools.chain([first_batch], batches):
            encoded = encoder.encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            shard.write(
                np.insert(encoded.flatten().to_numpy(), lengths.cumsum(), end_id)
            )
            offsets = tokens_written + lengths_to_offsets(lengths + 1)
            tokens_written = offsets[-1]
            release_memory()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard_id),
                    "offset": offsets[:-1],
                    "n_tokens": lengths + 1,
                }
            )


def _write_indexes(store: TokenStore, locations: DataFrame) -> None:
    """Write all index files, including those with no keys."""
    # The unpartitioned window only processes one row per shard.
    running_total = F.sum("tokens").over(Window.orderBy("shard"))
    shard_totals = locations.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_starts = shard_totals.select("shard", running_total - col("tokens"))
    entries = add_lookup_column(locations, "before", col("shard"), shard_starts).select(
        *store._address(),
        (col("before") + col("offset")).alias("start"),
        "offset",
        "shard",
        "n_tokens",
    )

    def write_index(number: pa.Table, rows: pa.Table) -> pa.Table:
        num_keys = len(rows)
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        pilots = perfect_hash.find_pilots(fingerprints)
        key_pilots = pilots[perfect_hash.compute_buckets(fingerprints, num_keys)]
        slots = perfect_hash.compute_slots(fingerprints, key_pilots, num_keys)
        table = np.zeros(num_keys, ENTRY)
        for name in ENTRY.names:
            table[name][slots] = rows[name].to_numpy()
        with _atomic_write(store.path, _index_name(number["index"][0].as_py())) as file:
            file.write(
                num_keys.to_bytes(_HEADER_BYTES, "little")
                + pilots.tobytes()
                + table.tobytes()
            )
        return number

    file_ids = locations.sparkSession.range(store.index_files).toDF("index")
    by_file = file_ids.groupBy("index").cogroup(entries.groupBy("index"))
    by_file.applyInArrow(write_index, "index long").write.format("noop").mode(
        "append"
    ).save()


def _find_entries(
    index: pa.NativeFile, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the fingerprints in the index file, and their entries. Two reads per key."""

    def read_records(
        base_offset: int, indices: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        positions = (base_offset + indices * dtype.itemsize).tolist()
        return np.frombuffer(
            b"".join(index.read_at(dtype.itemsize, pos) for pos in positions), dtype
        )

    num_keys = int.from_bytes(index.read_at(_HEADER_BYTES, 0), "little")
    if not num_keys:
        return np.zeros(len(fingerprints), bool), np.zeros(0, ENTRY)
    unsigned = fingerprints.view(np.uint64)
    pilots = read_records(
        _HEADER_BYTES,
        perfect_hash.compute_buckets(unsigned, num_keys),
        perfect_hash.PILOT_DTYPE,
    )
    entries_offset = (
        _HEADER_BYTES
        + perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize
    )
    entries = read_records(
        entries_offset, perfect_hash.compute_slots(unsigned, pilots, num_keys), ENTRY
    )
    found = entries["fingerprint"] == fingerprints
    return found, entries[found]


def _read_document_locations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PLACES).parquet(f"{files.escape_glob(path)}/documents")


def _shard_name(number: int) -> str:
    return f"shard-{number:06d}.bin"


def _index_name(number: int) -> str:
    return f"index-{number:06d}.mph"


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    has_scheme = urlsplit(path).scheme
    return fs.FileSystem.from_uri(
        quote(path, safe="/:@") if has_scheme else os.path.abspath(path)
    )


def _open_file(path: str, name: str) -> pa.NativeFile:
    file_system, directory = _resolve_file_system(path)
    return file_system.open_input_file(f"{directory}/{name}")


@contextmanager
def _atomic_write(path: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, directory = _resolve_file_system(path)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{directory}/{name}")
