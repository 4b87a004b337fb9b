"""Queries that run each operator with default settings on a directory of Parquet tables and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.llm.decontamination import find_contamination
from cordonlens.llm.embedding_dedup import find_embedding_duplicates
from cordonlens.llm.frames import text_bytes
from cordonlens.llm.html_extraction import extract_main_text
from cordonlens.llm.minhash_dedup import cluster_near_duplicates
from cordonlens.llm.mixing import mix_sources, compute_temperature_quotas
from cordonlens.llm.sharding import assign_shards
from cordonlens.llm.substring_dedup import remove_repeated_passages
from cordonlens.llm.token_store import write_token_store
from cordonlens.llm.tokenizing import resolve_tokenizer_path
from cordonlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cordonlens.llm.url_filter import ALLOW, BLOCK, SiteRule, filter_urls
from cordonlens.runtime import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
# Bytes that the id adds to a document's size in a shard.
ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled `documents` outside the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to a scratch token store, then read back each document's offset, token count and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    token_store = write_token_store(
        docs_df, new_scratch_path(spark, "tokens"), resolve_tokenizer_path(TOKENIZER)
    )
    return token_store.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component within its label, at a cosine threshold of 0.93."""
    components_df = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downsamples large sources with square-root temperature scaling."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs_df, compute_temperature_quotas(docs_df))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at a weighted Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with the site rules, falling back to rules mined from the pages that the site rules match."""
    return filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    ).drop("url")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards.

    Shards are balanced by row count, so there is no rule for adding a shard and `grown_shard` is always null.
    """
    text = text_bytes("text")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(metadata_df).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_tokens",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
