"""Array helpers for the work inside tasks, where the texts of an Arrow batch are one run of bytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets between them, from 0 to the total. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets as a binary array, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several things starts when they are laid end to end, followed by their total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def gather_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of `data` laid end to end, and the offsets between them."""
    view = memoryview(data)
    joined = b"".join(
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    )
    return np.frombuffer(joined, np.uint8), sizes_to_offsets(sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the row that holds each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items, each within `limit` in total but for its last item."""
    cuts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def chunk_texts(texts: pa.Array, limit: int, row_bytes: int = 0) -> Iterator[slice]:
    """Slices of about `limit` bytes of text, in which each row counts for `row_bytes` more than it holds."""
    return chunk_by_size(np.diff(byte_view(texts)[1]) + row_bytes, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int, row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `text` has about `limit` bytes, which bounds a task's working arrays."""
    for batch in batches:
        for rows in chunk_texts(batch["text"], limit, row_bytes):
            yield batch[rows]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that arrive sorted by `key`, in batches that never divide the rows of one key."""
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield batch[:last]
        held = [batch[last:]]
    yield from held


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function: a one-to-one map of 64-bit numbers whose results look independent."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every `width` consecutive 64-bit hashes, built by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * (splitmix64(np.array([covered]))[0] | np.uint64(1))
            + hashes[step:]
        )
        covered += step
    return hashes


class MemoizedFunction:
    """A costly function of byte strings, called only on those it has not seen. It starts afresh when it is full."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity_bytes: int = 32 << 20
    ):
        self._function = function
        self._capacity_bytes = capacity_bytes
        self._keys: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def __call__(self, strings: pa.Array) -> pa.Array:
        if (
            sum(array.nbytes for array in self._keys + self._values)
            > self._capacity_bytes
        ):
            self._keys, self._values = [], []
        known = sum(map(len, self._keys))
        coded = pa.concat_arrays([*self._keys, strings]).dictionary_encode()
        # The hash table was several times the size of the keys, and Arrow would keep its pages.
        pa.default_memory_pool().release_unused()
        values = pa.concat_arrays(
            [*self._values, self._function(coded.dictionary[known:])]
        )
        self._keys, self._values = [coded.dictionary], [values]
        return values.take(coded.indices[known:])
