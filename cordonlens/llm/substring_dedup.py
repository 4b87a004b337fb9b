"""Exact substring deduplication using suffix sorting with bucket-pointer refinement (Schürmann and Stoye, 2007).

A *window* is the first `min_bytes` bytes of a suffix. It is a duplicate if its suffix still shares a bucket with
another after the buckets are refined to that depth. Sorting every suffix would shuffle many times the corpus size, so
suffixes are partitioned by *anchor*: the window's minimizer, or q-gram with the smallest hash. Equal windows have
equal anchors, and adjacent windows usually share one, so a run of them is shuffled as a single text *segment*.

1. Count the anchors. If an anchor occurs once, its windows are unique and their text needs no suffix sorting.
2. Extract and deduplicate the remaining segments. Split groups that are too large for one task.
3. Sort each group's suffixes by bucket-pointer refinement to find the remaining unique windows.
4. Remove the bytes covered by duplicate windows.

Only unique windows are joined back to their documents, which avoids join skew from frequently repeated passages.
Hashes only determine where bytes are compared, so collisions cannot affect the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.batches import (
    to_binary_array,
    byte_view,
    gather_slices,
    sizes_to_offsets,
    positions_to_rows,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    splitmix64,
    rebatch_by_key,
    rolling_hashes,
)
from cordonlens.llm.frames import (
    Materializer,
    join_lookup,
    hint_shuffle_hash,
    keyed_texts,
    row_keys,
    store,
    temporary_tables,
    text_bytes,
    usually_small,
)
from cordonlens.runtime import union_all

ANCHOR_BYTES = 32
GROUP_BYTES = 1 << 20
# Sized so that the working arrays fit in the CPU cache.
_BLOCK_BYTES = 1 << 16
# A 64-bit sort key packs two bucket pointers and a suffix index. Each must address a block plus one whole group.
_INDEX_BITS = 21
_FIRST_GRAM_BYTES = 5
_RUN_SCHEMA = "doc long, version int, start int, windows int"
_RUN_COLUMNS = ("doc", "version", "start", "windows")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never span documents. Adds the
    columns `removed` (maximal removed byte ranges, as `[start, end)`) and `kept` (the remaining bytes). A range may
    split a multi-byte character; use `decode_kept_bytes` to convert the result to valid text.

    Null or empty texts and those shorter than `min_bytes` have nothing removed. Each row is a separate document
    regardless of its id, so duplicate rows match each other. `group_bytes` limits how much text a task sorts at once
    and does not affect the result.
    """
    if not 1 <= min_bytes <= _BLOCK_BYTES or not 1 <= group_bytes <= GROUP_BYTES:
        raise ValueError(
            f"min_bytes must be from 1 to {_BLOCK_BYTES}, and group_bytes from 1 to {GROUP_BYTES}"
        )
    texts = keyed_texts(docs, id_col, text_col)
    with temporary_tables(docs.sparkSession) as materialize:
        anchor_runs = materialize(
            _collect_runs_by_document(_find_unique_anchor_runs(texts, min_bytes))
        )
        segments = _extract_candidate_segments(
            texts.join(hint_shuffle_hash(anchor_runs), ["doc", "version"], "left"),
            min_bytes,
        )
        suffix_runs = _find_unique_windows(
            _split_oversized_groups(segments, min_bytes, group_bytes, materialize),
            min_bytes,
        )
        all_runs = anchor_runs.unionByName(_collect_runs_by_document(suffix_runs))
        unique_runs = store(
            all_runs.groupBy("doc", "version").agg(
                F.flatten(F.collect_list("unique")).alias("unique")
            )
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        deduplicated = _remove_duplicate_spans(
            text_bytes(text_col), match["unique"], min_bytes
        )
        return {"removed": deduplicated["removed"], "kept": deduplicated["kept"]}

    return join_lookup(
        docs,
        hint_shuffle_hash(unique_runs),
        row_keys(id_col, text_col),
        build_output_columns,
    )


def decode_kept_bytes(kept_col: str = "kept") -> Column:
    """Decode the remaining bytes as UTF-8, replacing incomplete characters with U+FFFD."""
    return F.make_valid_utf8(F.col(kept_col).cast("string"))


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first `depth` bytes.

    Suffixes are first bucketed by q-gram. Each bucket is then sorted by the pointers of the suffixes at a later
    offset and split where those differ. The updated pointers become the next sort keys, so the offset doubles on each
    iteration. Suffixes in singleton buckets need no further refinement.
    """
    offset = min(depth, _FIRST_GRAM_BYTES)
    padded = np.append(data, np.zeros(offset, np.uint8))
    keys = np.zeros(len(data), np.int64)
    for shift in range(offset):
        keys = keys << 8 | padded[shift : shift + len(data)]
    suffixes = np.arange(len(data))
    pointers = np.append(np.ones(len(data), np.int64), np.zeros(depth, np.int64))
    while True:
        sorted_keys = np.sort(keys << _INDEX_BITS | suffixes)
        suffixes, is_start = sorted_keys & ((1 << _INDEX_BITS) - 1), run_start_mask(
            sorted_keys >> _INDEX_BITS
        )
        old_pointers, ranks = pointers[suffixes], np.arange(len(suffixes))
        old_start, new_start = (
            np.maximum.accumulate(ranks * mask)
            for mask in (run_start_mask(old_pointers), is_start)
        )
        pointers[suffixes] = old_pointers + new_start - old_start
        suffixes = suffixes[~(is_start & np.append(is_start[1:], True))]
        if offset == depth or not len(suffixes):
            return pointers[: len(data)] - 1
        step = min(offset, depth - offset)
        keys = pointers[suffixes] << _INDEX_BITS | pointers[suffixes + step]
        offset += step


def _anchor_bytes(window_size: int) -> int:
    return min(ANCHOR_BYTES, (window_size + 1) // 2)


def _iter_anchored_runs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Split the windows starting in `[start, end)` into runs that share an anchor.

    Yields arrays of each run's start position, window count, anchor offset relative to the start position, and
    anchor hash.
    """
    block_counts = -((starts - ends) // _BLOCK_BYTES)
    starts = (
        np.repeat(starts, block_counts) + concat_ranges(0, block_counts) * _BLOCK_BYTES
    )
    sizes = (
        np.minimum(np.repeat(ends, block_counts) - starts, _BLOCK_BYTES)
        + window_size
        - 1
    )
    byte_hashes = splitmix64(np.arange(256))
    grams_per_window = window_size - _anchor_bytes(window_size) + 1
    for chunk in chunk_by_size(sizes, _BLOCK_BYTES):
        block, offsets = gather_slices(data, starts[chunk], sizes[chunk])
        hashes = rolling_hashes(byte_hashes[block], _anchor_bytes(window_size))
        minimizers = hashes >> _INDEX_BITS << _INDEX_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        grams_covered = 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            grams_covered += step
        limits = offsets[1:] - window_size + 1
        boundaries = np.unique(
            np.concatenate(
                (np.flatnonzero(run_start_mask(minimizers)), offsets[:-1], limits)
            )
        )
        slice_indices = positions_to_rows(offsets, boundaries[:-1])
        in_bounds = boundaries[:-1] < limits[slice_indices]
        run_starts = boundaries[:-1][in_bounds]
        slice_indices = slice_indices[in_bounds]
        anchor_starts = (
            minimizers[run_starts] & np.uint64((1 << _INDEX_BITS) - 1)
        ).astype(np.int64)
        positions = starts[chunk][slice_indices] + run_starts - offsets[slice_indices]
        yield positions, np.diff(boundaries)[
            in_bounds
        ], anchor_starts - run_starts, hashes[anchor_starts].view(np.int64)


def _find_remaining_windows(
    offsets: np.ndarray, unique_runs: pa.ListArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative ranges of window start positions not covered by each document's `unique_runs`."""
    runs = unique_runs.flatten()
    run_starts = (
        offsets[unique_runs.value_parent_indices().to_numpy()]
        + runs.field("start").to_numpy()
    )
    starts = np.sort(
        np.append(offsets[:-1], run_starts + runs.field("windows").to_numpy())
    )
    ends = np.sort(
        np.append(run_starts, np.maximum(offsets[:-1], offsets[1:] - window_size + 1))
    )
    return starts[starts < ends], ends[starts < ends]


def _run_columns(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    keys = {name: batch[name].take(rows) for name in ("doc", "version")}
    return keys | {
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _find_unique_anchor_runs(texts: DataFrame, window_size: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            ends = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
            for positions, window_counts, _, anchor_hashes in _iter_anchored_runs(
                data, offsets[:-1], ends, window_size
            ):
                rows = positions_to_rows(offsets, positions)
                runs = _run_columns(
                    batch, rows, positions - offsets[rows], window_counts
                )
                yield pa.record_batch(runs | {"group": anchor_hashes})

    by_anchor = texts.mapInArrow(extract_anchors, f"{_RUN_SCHEMA}, group long").groupBy(
        "group"
    )
    anchor_counts = by_anchor.agg(
        F.count("*").alias("copies"),
        *(F.min(name).alias(name) for name in _RUN_COLUMNS),
    )
    return anchor_counts.where(F.col("copies") == 1).select(*_RUN_COLUMNS)


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    by_document = runs.repartition("doc", "version").groupBy("doc", "version")
    return by_document.agg(F.collect_list(F.struct("start", "windows")).alias("unique"))


def _extract_candidate_segments(texts: DataFrame, window_size: int) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            candidates = _find_remaining_windows(offsets, batch["unique"], window_size)
            for (
                positions,
                window_counts,
                anchor_offsets,
                anchor_hashes,
            ) in _iter_anchored_runs(data, *candidates, window_size):
                for chunk in chunk_by_size(window_counts + window_size, GROUP_BYTES):
                    rows = positions_to_rows(offsets, positions[chunk])
                    runs = _run_columns(
                        batch,
                        rows,
                        positions[chunk] - offsets[rows],
                        window_counts[chunk],
                    )
                    text = to_binary_array(
                        *gather_slices(
                            data,
                            positions[chunk],
                            window_counts[chunk] + window_size - 1,
                        )
                    )
                    anchor_offset = anchor_offsets[chunk].astype(np.int32)
                    yield pa.record_batch(
                        runs
                        | {
                            "group": anchor_hashes[chunk],
                            "lead": anchor_offset,
                            "text": text,
                        }
                    )

    return texts.mapInArrow(
        extract_segments, f"{_RUN_SCHEMA}, group long, lead int, text binary"
    ).withColumn("copies", F.lit(1))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment. The location columns are only valid, and only needed, when `copies` is 1."""
    location_aggs = [F.min(name).alias(name) for name in _RUN_COLUMNS]
    return segments.groupBy("group", "lead", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _split_oversized_groups(
    segments: DataFrame, window_size: int, group_bytes: int, materialize: Materializer
) -> DataFrame:
    """Deduplicate and regroup segments until each group has at most `group_bytes` of text or a single window."""
    bounded_dfs = []
    for band_width in (math.isqrt(window_size), 1):
        segments = materialize(_deduplicate_segments(segments))
        group_sizes = segments.groupBy("group").agg(
            F.sum(F.col("windows") + (window_size - 1)).alias("size")
        )
        oversized_groups = usually_small(
            materialize(group_sizes.where(F.col("size") > group_bytes).select("group"))
        )
        if oversized_groups.isEmpty():
            return union_all([*bounded_dfs, segments])
        bounded_dfs.append(segments.join(oversized_groups, "group", "left_anti"))
        segments = _split_segments(
            segments.join(oversized_groups, "group", "left_semi"),
            window_size,
            band_width,
        )
    return union_all([*bounded_dfs, _deduplicate_segments(segments)])


def _split_segments(
    segments: DataFrame, window_size: int, band_width: int
) -> DataFrame:
    """Split segments into bands of up to `band_width` windows, keyed by the substring common to a band's windows.

    Bands are aligned to the anchor, so equal windows map to the same band regardless of where their segments start.
    """
    anchor_offset = F.col("lead")
    last_anchor_offset = anchor_offset - F.col("windows") + 1
    bands = F.sequence(
        F.floor(last_anchor_offset / band_width), F.floor(anchor_offset / band_width)
    )
    band_min_offset = (F.col("band") * band_width).cast("int")
    new_anchor_offset = F.least(anchor_offset, band_min_offset + (band_width - 1))
    window_count = (
        new_anchor_offset - F.greatest(last_anchor_offset, band_min_offset) + 1
    )
    common_substring = F.substring(
        "text", anchor_offset - band_min_offset + 1, window_size - band_width + 1
    )
    return segments.withColumn("band", F.explode(bands)).select(
        "doc",
        "version",
        (F.col("start") + anchor_offset - new_anchor_offset).alias("start"),
        window_count.alias("windows"),
        F.xxhash64(common_substring, band_min_offset).alias("group"),
        new_anchor_offset.alias("lead"),
        F.substring(
            "text",
            anchor_offset - new_anchor_offset + 1,
            window_count + (window_size - 1),
        ).alias("text"),
        "copies",
    )


def _find_unique_windows(segments: DataFrame, window_size: int) -> DataFrame:
    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            groups = batch["group"].to_numpy()
            batch = batch.filter(
                np.isin(groups, groups[batch["copies"].to_numpy() == 1])
            )
            bounds = np.append(
                np.flatnonzero(run_start_mask(batch["group"].to_numpy())), len(batch)
            )
            group_sizes = np.diff(
                sizes_to_offsets(batch["windows"].to_numpy() + window_size - 1)[bounds]
            )
            for chunk in chunk_by_size(group_sizes, _BLOCK_BYTES):
                yield _find_unique_windows_in_block(
                    batch[bounds[chunk.start] : bounds[chunk.stop]], window_size
                )

    return (
        segments.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(sort_suffixes, _RUN_SCHEMA)
    )


def _find_unique_windows_in_block(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once. `segments` must include all their potential duplicates."""
    data, offsets = byte_view(segments["text"])
    window_counts = segments["windows"].to_numpy()
    rows = np.repeat(np.arange(len(segments)), window_counts)
    window_offsets = concat_ranges(0, window_counts)
    buckets = compute_bucket_pointers(data, window_size)[offsets[rows] + window_offsets]
    is_unique = np.bincount(buckets, segments["copies"].to_numpy()[rows])[buckets] == 1
    run_starts = np.flatnonzero(run_start_mask(is_unique) | (window_offsets == 0))
    sizes = np.diff(run_starts, append=len(is_unique))[is_unique[run_starts]]
    run_starts = run_starts[is_unique[run_starts]]
    starts = segments["start"].to_numpy()[rows[run_starts]] + window_offsets[run_starts]
    return pa.record_batch(_run_columns(segments, rows[run_starts], starts, sizes))


def _remove_duplicate_spans(
    text: Column, unique_runs: Column, window_size: int
) -> Column:
    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        starts, ends = _find_remaining_windows(offsets, runs, window_size)
        rows = positions_to_rows(offsets, starts)
        ends = ends + window_size - 1
        is_span_start = run_start_mask(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_starts = np.append(0, ends)
        kept_bytes, _ = gather_slices(
            data, kept_starts, np.append(starts, len(data)) - kept_starts
        )
        kept_offsets = offsets - sizes_to_offsets(ends - starts)[span_offsets]
        removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        return pa.StructArray.from_arrays(
            [removed, to_binary_array(kept_bytes, kept_offsets)], ["removed", "kept"]
        )

    return remove_spans(text, unique_runs)
