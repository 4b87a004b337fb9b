"""Word tokenization and hashing.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cordonlens.llm.batches import (
    byte_view,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    rolling_hashes,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into an array of word strings, for exact comparisons that cannot rely on hashes."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD_PATTERN), 0
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word `i` is `data[starts[i]:ends[i]]`; `offsets` delimits texts by word index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, offsets = byte_view(texts)
        translation_table = bytes(
            byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
        ).lower()
        # Insert a zero byte before each text and append eight more, so any word can be read in 8-byte blocks.
        padded = np.insert(data, offsets[:-1], 0).tobytes().translate(
            translation_table
        ) + bytes(8)
        data = np.frombuffer(padded, np.uint8)
        in_word = data != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(
            data, starts, ends, word_offsets, _hash_words(padded, starts, ends - starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, with per-text offsets.

        A text with at least one but fewer than `width` words produces a single shingle.
        """
        word_counts = self.counts
        shingle_counts = np.where(
            word_counts >= width, word_counts - width + 1, word_counts > 0
        )
        hashes_by_start = np.zeros(len(self.hashes), np.uint64)
        window_hashes = rolling_hashes(self.hashes, width)
        hashes_by_start[: len(window_hashes)] = window_hashes
        for count in np.unique(
            word_counts[(word_counts > 0) & (word_counts < width)]
        ).tolist():
            text_starts = self.offsets[:-1][word_counts == count]
            word_hashes = self.hashes[(text_starts[:, None] + np.arange(count)).ravel()]
            hashes_by_start[text_starts] = rolling_hashes(word_hashes, count)[::count]
        return hashes_by_start[
            concat_ranges(self.offsets[:-1], shingle_counts)
        ], sizes_to_offsets(shingle_counts)


def _hash_words(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each word by mixing every 8-byte block with its offset and summing the results."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = splitmix64(blocks[starts] & masks[np.minimum(sizes, 8)])
    long_indices = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[word_indices] + block_offsets]
        & masks[np.minimum(sizes[word_indices] - block_offsets, 8)]
    )
    np.add.at(hashes, word_indices, splitmix64(tail_blocks ^ splitmix64(block_offsets)))
    return splitmix64(hashes)
