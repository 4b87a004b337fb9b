"""Synthetic text generators and small DataFrame builders for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.runtime import create_literal_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *"doc version group bucket count node component _match _slice _before _size _within _stream _listed others".split(),
    "odd.name",
)


def make_random_text(seed: int, num_words: int) -> str:
    """Generate text from random syllables so that multi-word sequences do not repeat by chance."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pa re si tö vu é 水".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_source_rows_df(
    spark: SparkSession, row_counts: dict[str | None, int]
) -> DataFrame:
    """Build a DataFrame with sequential document IDs and the given number of rows per source."""
    sources = (source for source, count in row_counts.items() for _ in range(count))
    return create_literal_df(spark, enumerate(sources), "doc_id long, source string")
