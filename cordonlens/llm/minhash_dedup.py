"""Detect near-duplicate documents by the weighted Jaccard similarity of their word shingle multisets.

1. Compute BagMinHash signatures and hash their bands into LSH buckets. Exact duplicates are collapsed into one row.
2. Verify each bucket's members against its leader (smallest id). This clusters large duplicate groups in linear time.
3. In buckets that still span multiple clusters, verify every member outside the largest cluster against all the others.
   Widely shared boilerplate inflates these buckets, so large ones are first pruned of members that cannot match.

A candidate pair is therefore skipped only if it is already connected or provably below the threshold. Verification
computes the exact multiset overlap in tiles of bounded size and emits at most one edge per document per tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cordonlens.llm.bag_minhash import Bags, compute_signatures, weighted_jaccard
from cordonlens.llm.batches import sizes_to_offsets, splitmix64, split_batches
from cordonlens.llm.components import connected_components, find_local_roots
from cordonlens.llm.frames import (
    Materializer,
    join_lookup,
    hint_shuffle_hash,
    temporary_tables,
    text_bytes,
    unique_column_name,
)
from cordonlens.llm.tiles import group_by_tile, deal_into_tiles, get_tile_pairs
from cordonlens.llm.words import Words
from cordonlens.runtime import materialize

_BATCH_BYTES = 1 << 19
# Beyond this many blocks, replicating a bucket's texts across its tiles costs more than counting their shingles.
_LARGE_GROUP_BLOCKS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Configuration for MinHash LSH deduplication.

    A pair of similarity `s` is missed with probability `(1 - s ** band_size) ** bands`: by default 1 in 20,000 at the
    threshold and 1 in 2 million at 0.85. `block_rows` and `block_bytes` limit task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0
    block_rows: int = 512
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_size,
                self.block_rows,
                self.block_bytes,
            )
            < 1
        ):
            raise ValueError("shingles, bands and blocks need a size of at least 1")


def cluster_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates transitively, adding `class_id` (the cluster's smallest id) and `kept` (true for that id).

    A text shorter than the shingle size forms a single shingle. A text without words matches only identical texts, and
    null text is treated as empty. Rows that share an id count as one document, linked to anything that any of their
    texts matches. Rows with a null id are never matched, get a null `class_id` and are kept.
    """
    doc_id = F.col(id_col).cast("long")
    texts = docs.select(doc_id.alias("doc"), text_bytes(text_col).alias("text")).where(
        F.col("doc").isNotNull()
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(match["component"], doc_id),
            "kept": match["component"].isNull(),
        }

    with temporary_tables(docs.sparkSession) as materialize_temp:
        return join_lookup(
            docs,
            hint_shuffle_hash(_build_clusters(texts, config, materialize_temp)),
            {"node": doc_id},
            build_output_columns,
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per cluster (the smallest id) plus all rows with a null id, preserving the input schema."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    canonical_id_col = unique_column_name(docs, "kept")
    canonical_ids = (
        cluster_near_duplicates(texts, config, "id")
        .where("kept")
        .select(F.col("id").alias(canonical_id_col))
    )
    deduplicated = docs.join(
        hint_shuffle_hash(canonical_ids),
        F.col(id_col) == F.col(canonical_id_col),
        "left_semi",
    ).dropDuplicates([id_col])
    return deduplicated.union(docs.where(F.col(id_col).isNull()))


def _build_clusters(
    texts: DataFrame, config: MinHashConfig, materialize_temp: Materializer
) -> DataFrame:
    hashed_docs = materialize_temp(_compute_lsh_buckets(texts, config))
    unique_docs = materialize(
        hashed_docs.groupBy("digest", "size", "buckets").agg(F.min("doc").alias("doc"))
    )
    exact_duplicate_edges = (
        hashed_docs.select("digest", F.col("doc").alias("copy"))
        .join(unique_docs, "digest")
        .select("copy", "doc")
    )
    members = materialize(_find_candidate_buckets(unique_docs))
    candidates = materialize_temp(
        texts.join(
            hint_shuffle_hash(members.select("doc").distinct()), "doc", "left_semi"
        )
    )

    clusters = connected_components(
        _verify_candidate_pairs(
            materialize(_group_by_leader(members)), candidates, config
        )
    )
    unresolved_groups = _prune_candidates(
        materialize(_find_unresolved_buckets(members, clusters)),
        candidates,
        config,
        materialize_temp,
    )
    additional_edges = materialize(
        _verify_candidate_pairs(
            unresolved_groups.drop("class", "members"), candidates, config
        )
    )
    return connected_components(
        clusters.toDF("a", "b").union(additional_edges).union(exact_duplicate_edges)
    )


def _compute_lsh_buckets(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each text's `digest`, `size` and LSH `buckets` (one per band, or none if the text has no words)."""
    signature_length = config.bands * config.band_size

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position_bits = np.arange(signature_length, dtype=np.uint64) << 32
        for batch in split_batches(batches, _BATCH_BYTES, row_bytes=signature_length):
            words = Words.of(batch["text"])
            bags = Bags.counted(*words.shingles(config.shingle_words))
            has_words = words.counts > 0
            hashes = splitmix64(
                compute_signatures(bags, len(batch), signature_length, config.seed)[
                    has_words
                ]
                | position_bits
            )
            buckets = hashes.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
            offsets = sizes_to_offsets(has_words * config.bands).astype(np.int32)
            yield batch.drop_columns("text").append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets)
            )

    digest = F.unhex(F.sha2("text", 256))
    texts_with_metadata = texts.select(
        "doc", digest.alias("digest"), F.length("text").alias("size"), "text"
    )
    return texts_with_metadata.mapInArrow(
        assign_buckets, "doc long, digest binary, size int, buckets array<long>"
    )


def _find_candidate_buckets(hashed_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's member count and smallest id (`leader`)."""
    entries = hashed_docs.select("doc", "size", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc").alias("leader"), F.count("*").alias("members")
    )
    return entries.join(
        hint_shuffle_hash(materialize(bucket_stats.where(F.col("members") > 1))),
        "bucket",
    )


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Merge buckets with the same leader into one group, with the leader as its probe."""
    is_leader = F.col("doc") == F.col("leader")
    return members.select(
        F.col("leader").alias("group"), "doc", "size", is_leader.alias("probe")
    ).distinct()


def _find_unresolved_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one group per distinct bucket that may yield new edges. Members outside its largest cluster are probes."""
    non_leaders = members.where(
        (F.col("members") > 2) & (F.col("doc") != F.col("leader"))
    )
    non_leaders = non_leaders.join(
        hint_shuffle_hash(clusters), F.col("doc") == F.col("node"), "left"
    )
    non_leaders = materialize(
        non_leaders.select(
            "bucket", "doc", "size", F.coalesce("component", "doc").alias("class")
        )
    )
    cluster_stats = non_leaders.groupBy("bucket", "class").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("who")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "class"))["class"].alias("largest"),
        F.bit_xor("who").alias("group"),
        F.count("*").alias("classes"),
        F.sum("n").alias("members"),
    )
    unresolved_members = non_leaders.join(
        hint_shuffle_hash(materialize(bucket_stats.where(F.col("classes") > 1))),
        "bucket",
    )
    is_probe = (F.col("class") != F.col("largest")).alias("probe")
    return unresolved_members.select(
        "group", "members", "doc", "size", "class", is_probe
    ).distinct()


def _prune_candidates(
    groups: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
    materialize_temp: Materializer,
) -> DataFrame:
    """Drop documents from large groups if their similarity upper bound is below the threshold.

    The bound is the fraction of a document's weight whose shingles also occur in another cluster in any large group.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            bags = Bags.counted(*Words.of(batch["text"]).shingles(config.shingle_words))
            doc_columns = {
                name: batch[name].take(bags.bag) for name in ("doc", "version", "class")
            }
            yield pa.record_batch(
                doc_columns
                | {"shingle": bags.element.view(np.int64), "weight": bags.weight}
            )

    is_large_group = F.col("members") > _LARGE_GROUP_BLOCKS * config.block_rows
    if groups.where(is_large_group).isEmpty():
        return groups
    large_group_texts = texts.join(
        hint_shuffle_hash(
            groups.where(is_large_group).select("doc", "class").distinct()
        ),
        "doc",
    )
    schema = "doc long, version int, class long, shingle long, weight long"
    shingles = materialize_temp(
        large_group_texts.withColumn("version", F.hash("text")).mapInArrow(
            explode_shingles, schema
        )
    )
    shared_shingles = materialize_temp(
        shingles.groupBy("shingle")
        .agg((F.min("class") < F.max("class")).alias("shared"))
        .where("shared")
    )
    shingles_by_text = shingles.join(
        hint_shuffle_hash(shared_shingles), "shingle", "left"
    ).groupBy("doc", "version")
    upper_bounds = shingles_by_text.agg(
        (F.sum(F.when(F.col("shared"), F.col("weight"))) / F.sum("weight")).alias(
            "bound"
        )
    )
    eligible_docs = hint_shuffle_hash(
        upper_bounds.where(F.col("bound") >= config.threshold)
    )
    return materialize_temp(
        groups.where(~is_large_group).unionByName(
            groups.where(is_large_group).join(eligible_docs, "doc", "left_semi")
        )
    )


def _verify_candidate_pairs(
    groups: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges that connect each probe to all members of its group whose similarity to it meets the threshold."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = get_tile_pairs(tile)
        bags = Bags.counted(*Words.of(tile["text"]).shingles(config.shingle_words))
        left_matches, right_matches = np.nonzero(
            pair_mask
            & (weighted_jaccard(bags, len(tile), left, right) >= config.threshold)
        )
        ids = tile["doc"].to_numpy()
        roots = find_local_roots(len(tile), left[left_matches], right[right_matches])
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        is_duplicate = min_ids[roots] != ids
        return pa.table({"a": ids[is_duplicate], "b": min_ids[roots][is_duplicate]})

    block_fraction = F.least(
        F.lit(1.0),
        F.greatest(F.col("size") / config.block_bytes, F.lit(1 / config.block_rows)),
    )
    tiles = deal_into_tiles(groups, F.col("doc"), block_fraction)
    return group_by_tile(texts.join(hint_shuffle_hash(tiles), "doc")).applyInArrow(
        verify_tile, "a long, b long"
    )
