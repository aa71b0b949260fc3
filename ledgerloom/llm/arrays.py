"""NumPy and Arrow routines that several operators run inside their tasks."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the output function of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the bytes of strings that are not null, without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def strings_from_buffers(
    offsets: np.ndarray, data, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """The inverse of ``bytes_of``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lists_from_offsets(offsets: np.ndarray, values) -> pa.ListArray:
    """The values, cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_int32_bytes(sequences: pa.Array) -> pa.Array:
    """Each list as the bytes of little-endian 32-bit integers."""
    offsets = 4 * lengths_to_offsets(sequences.value_lengths().to_numpy())
    data = sequences.flatten().to_numpy().astype("<i4", copy=False)
    return strings_from_buffers(offsets, data, pa.large_binary()).cast(pa.binary())


def expand_sequences(
    sequences: pa.ListArray, replacements: pa.ListArray
) -> pa.ListArray:
    """Replace every number ``n`` in the sequences by the elements of ``replacements[n]``."""
    replaced = replacements.take(sequences.flatten())
    ends = lengths_to_offsets(sequences.value_lengths().to_numpy())
    return lists_from_offsets(replaced.offsets.to_numpy()[ends], replaced.values)


def split_into_chunks(texts: pa.Array) -> tuple[list[str], pa.ListArray]:
    """``distinct_chunks``, with the chunks as Python strings."""
    chunks, sequences = dictionary_encode_chunks(texts)
    return chunks.to_pylist(), sequences


def dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """The distinct word-sized chunks of the texts, and each text as a list of their numbers.

    Cuts fall only where a word-based tokenizer ends a token anyway: before a space that follows a
    visible character, and between an ASCII letter and a comma or full stop. So the tokenizer needs
    to see each distinct chunk just once.
    """
    offsets, data = strings_to_buffers(texts)
    before, after = data[:-1], data[1:]
    visible = (before > 0x20) & (before < 0x7F)
    # These bytes begin the characters U+00C0 to U+07FF, none of which is white space.
    visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = visible & (after == ord(" "))
    marks = np.flatnonzero((after == ord(",")) | (after == ord(".")))
    lowered = before[marks] | 0x20
    cuts[marks[(lowered >= ord("a")) & (lowered <= ord("z"))] + 1] = True
    cuts[offsets] = True
    starts = np.flatnonzero(cuts)
    chunks = strings_from_buffers(starts, data).dictionary_encode()
    return chunks.dictionary, lists_from_offsets(
        starts.searchsorted(offsets), chunks.indices
    )
