"""Detect benchmark contamination with a prefix-filtered set-containment join (Xiao et al., 2008).

A *window* is a word n-gram of a benchmark item, represented as the set of its word shingles with their offsets.

1. Compute the corpus frequency of each benchmark shingle, and order each window's shingles by ascending frequency.
2. Containment requires every shingle to be present, so a prefix of one shingle, the rarest, is sufficient. Join the
   documents' shingles against these prefixes only.
3. Align the window with the document using the shingle's offset. Drop the candidate if the document is shorter than the
   window (length filter), or has too few words before or after that position (positional filter).
4. Verify each candidate by comparing the aligned document span with the window, word for word.

Hashes and the two Bloom filters only generate candidates and never decide a match. The filters are capped in size, and
benchmark tables are broadcast only if their stored size is small, so benchmarks of any size are supported.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.batches import (
    to_binary_array,
    gather_slices,
    positions_to_rows,
    chunk_by_size,
    split_batches,
    rolling_hashes,
)
from cordonlens.llm.frames import (
    CachedBroadcast,
    Materializer,
    join_lookup,
    hint_shuffle_hash,
    keyed_texts,
    row_keys,
    store,
    temporary_tables,
    usually_small,
)
from cordonlens.llm.words import Words, split_words

_BATCH_BYTES = 1 << 19
# Cap each Bloom filter at 2 ** 21 blocks of 64 bits (16 MiB).
_MAX_FILTER_BITS = 21


@dataclass(frozen=True)
class ContaminationConfig:
    """Detection settings. A document is contaminated if matched windows cover at least 1 / `one_in` of its words.

    A non-empty item shorter than `window_words` forms a single window. `shingle_words` only affects performance.
    """

    window_words: int = 13
    one_in: int = 20
    shingle_words: int = 4

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words or self.one_in < 1:
            raise ValueError(
                "a shingle must have from 1 to window_words words, and one_in must be at least 1"
            )


@dataclass(frozen=True)
class _ShingleFilter:
    """A blocked Bloom filter (three bits in one 64-bit block per shingle), plus the shingles' widths in words."""

    cells: np.ndarray
    shift: int
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        index_bits = min(_MAX_FILTER_BITS, count.bit_length() + 2)
        block_index = F.shiftrightunsigned("shingle", 64 - index_bits).alias("cell")
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in (24, 30, 36)
            )
        )
        block_masks = (
            shingles.groupBy(block_index).agg(F.bit_or(mask).alias("mask")).toArrow()
        )
        blocks = np.zeros(1 << index_bits, np.uint64)
        blocks[block_masks["cell"].to_numpy()] = (
            block_masks["mask"].to_numpy().view(np.uint64)
        )
        return cls(blocks, 64 - index_bits, sorted(widths))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the batch's shingles that may be in the filter."""
        positions = [np.zeros(0, np.int64)]
        candidate_hashes = [np.zeros(0, np.uint64)]
        for width in self.widths:
            hashes = rolling_hashes(words.hashes, width)
            blocks = self.cells[(hashes >> self.shift).view(np.int64)]
            starts = np.flatnonzero(blocks)
            for shift in (24, 30, 36):
                starts = starts[
                    blocks[starts] >> (hashes[starts] >> shift & 63) & 1 == 1
                ]
            starts = starts[
                starts + width
                <= words.offsets[positions_to_rows(words.offsets, starts) + 1]
            ]
            positions.append(starts)
            candidate_hashes.append(hashes[starts])
        return np.concatenate(positions), np.concatenate(candidate_hashes).view(
            np.int64
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Flag documents that overlap the benchmark. Adds `n_words`, `n_hit` (words covered by matched windows), `item_ids`
    (ids of the matched items, as sorted strings) and `contaminated`.

    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing. Duplicate documents
    get the same result, and duplicate items count once. An item with a null id counts toward `n_hit` but is not listed.
    """
    items = benchmark.select(
        F.col(item_id_col).cast("string").alias("item"),
        split_words(F.col(item_text_col)),
    )
    with temporary_tables(docs.sparkSession) as materialize:
        report = store(
            _build_contamination_report(
                keyed_texts(docs, id_col, text_col),
                items.toDF("item", "words"),
                config,
                materialize,
            )
        )

    def build_outputs(match: Column) -> dict[str, Column]:
        contaminated = (match["n_hit"] > 0) & (
            config.one_in * match["n_hit"] >= match["n_words"]
        )
        return {name: match[name] for name in ("n_words", "n_hit", "item_ids")} | {
            "contaminated": contaminated
        }

    return join_lookup(
        docs, hint_shuffle_hash(report), row_keys(id_col, text_col), build_outputs
    )


def _build_contamination_report(
    texts: DataFrame,
    items: DataFrame,
    config: ContaminationConfig,
    materialize: Materializer,
) -> DataFrame:
    windows = materialize(_extract_windows(items, config.window_words))
    shingles = materialize(
        _extract_shingles(
            windows.select("window", "words").distinct(), config.shingle_words
        )
    )
    prefixes = materialize(
        _select_rarest_shingles(
            shingles,
            _count_corpus_shingles(texts, _ShingleFilter.of(shingles)),
            materialize,
        )
    )
    candidates = materialize(
        _find_candidate_matches(texts, _ShingleFilter.of(prefixes), config.window_words)
    )
    matches = _verify_matches(candidates, usually_small(prefixes))

    item_matches = matches.join(
        usually_small(windows.select("window", "item")), "window"
    )
    hits = item_matches.groupBy("doc", "version").agg(
        _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
            "n_hit"
        ),
        F.sort_array(F.collect_set("item")).alias("item_ids"),
    )
    doc_lengths = (
        candidates.where(F.col("shingle").isNull())
        .select("doc", "version", "n_words")
        .distinct()
    )
    empty_item_ids = F.array().cast("array<string>")
    return doc_lengths.join(
        hint_shuffle_hash(hits), ["doc", "version"], "left"
    ).withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "item_ids": F.coalesce("item_ids", empty_item_ids),
        }
    )


def _extract_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as `words`, with their SHA-256 digest as `window`."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - (window_words - 1))
    )
    ngram = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    )
    windows = (
        items.where(F.size("words") > 0).select("item", ngram.alias("words")).distinct()
    )
    return windows.withColumn(
        "window", F.unhex(F.sha2(F.array_join("words", " "), 256))
    )


def _extract_shingles(windows: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.of(texts).shingles(width)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    exploded_shingles = F.posexplode(hash_shingles(F.array_join("words", " "))).alias(
        "offset", "shingle"
    )
    return windows.select(
        "window",
        "words",
        F.least(F.size("words"), F.lit(width)).alias("width"),
        exploded_shingles,
    )


def _count_corpus_shingles(texts: DataFrame, bloom_filter: _ShingleFilter) -> DataFrame:
    broadcast_filter = CachedBroadcast(texts.sparkSession, bloom_filter)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            _, hashes = broadcast_filter.value.find(Words.of(batch["text"]))
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
            )

    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, count long")
    return counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_rarest_shingles(
    shingles: DataFrame, counts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each window's rarest shingle. Skip windows with a shingle absent from the corpus, as they cannot match."""
    frequencies = shingles.join(
        usually_small(materialize(counts)), "shingle", "left"
    ).fillna(0, "frequency")
    rarest = F.min(F.struct("frequency", "shingle", "offset")).alias("rarest")
    prefixes = (
        frequencies.groupBy("window", "words", "width")
        .agg(rarest)
        .select("window", "words", "width", "rarest.*")
    )
    return prefixes.where(F.col("frequency") > 0)


def _find_candidate_matches(
    texts: DataFrame, bloom_filter: _ShingleFilter, window_words: int
) -> DataFrame:
    """Return candidate prefix positions with their context, plus a null-shingle row with each document's word count."""
    broadcast_filter = CachedBroadcast(texts.sparkSession, bloom_filter)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            words = Words.of(batch["text"])
            doc_cols = {
                "doc": batch["doc"],
                "version": batch["version"],
                "n_words": pa.array(words.counts),
            }
            null_cols = dict.fromkeys(
                ("shingle", "place", "context_start"), pa.nulls(len(batch), pa.int64())
            )
            yield pa.record_batch(
                doc_cols | null_cols | {"context": pa.nulls(len(batch), pa.binary())}
            )

            positions, shingles = broadcast_filter.value.find(words)
            rows = positions_to_rows(words.offsets, positions)
            doc_starts = words.offsets[rows]
            context_starts = np.maximum(positions - (window_words - 1), doc_starts)
            sizes = (
                words.ends[
                    np.minimum(positions + window_words, words.offsets[rows + 1]) - 1
                ]
                - words.starts[context_starts]
            )
            hit_cols = {
                "shingle": shingles,
                "place": positions - doc_starts,
                "context_start": context_starts - doc_starts,
            }
            for chunk in chunk_by_size(sizes, _BATCH_BYTES):
                context = to_binary_array(
                    *gather_slices(
                        words.data, words.starts[context_starts[chunk]], sizes[chunk]
                    )
                )
                columns = {
                    name: column.take(rows[chunk]) for name, column in doc_cols.items()
                }
                yield pa.record_batch(
                    columns
                    | {name: hit_cols[name][chunk] for name in hit_cols}
                    | {"context": context}
                )

    schema = "doc long, version int, n_words long, shingle long, place long, context_start long, context binary"
    return texts.mapInArrow(find_candidates, schema)


def _verify_matches(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    length = F.size("words")
    start = F.col("place") - F.col("offset")
    long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    aligned = F.slice(
        split_words(F.col("context")),
        (start - F.col("context_start") + 1).cast("int"),
        length,
    )
    verified = candidates.join(prefixes, "shingle").where(
        F.when(long_enough & in_bounds, aligned == F.col("words"))
    )
    return verified.select(
        "doc", "version", "window", start.alias("start"), (start + length).alias("end")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        count = acc["count"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(count.alias("count"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(zero.alias("count"), zero.alias("end")),
        merge_span,
    )["count"]
