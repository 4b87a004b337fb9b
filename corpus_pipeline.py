"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, mix sources and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

The tables folder must contain `documents`, `labels` and `benchmark` as Parquet. Each stage's output is materialized
in the shared folder, so losing an executor never causes an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.llm.decontamination import find_contamination
from cordonlens.llm.frames import store, temporary_tables
from cordonlens.llm.minhash_dedup import drop_near_duplicates
from cordonlens.llm.mixing import mix_sources, compute_temperature_quotas
from cordonlens.llm.queries import read_table, train_toxicity_model
from cordonlens.llm.sharding import assign_shards, write_shards
from cordonlens.llm.toxicity import score_toxicity


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack the rest into a struct so an operator cannot overwrite them."""
    passthrough_cols = [
        F.col(_quote_identifier(name))
        for name in docs.columns
        if name not in required_cols
    ]
    return docs.select(*required_cols, F.struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    packed_cols = df.schema["others"].dataType.names
    return df.select(
        *(
            F.col("others")[name].alias(name) if name in packed_cols else name
            for name in docs.columns
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as non-toxic by a model trained on the labels in `sf_dir`."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs, "text"), train_toxicity_model(spark, sf_dir)
    )
    return _unpack_passthrough_columns(scored_df.where(F.col("predicted") == 0), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark in `sf_dir`."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return _unpack_passthrough_columns(flagged_df.where(~F.col("contaminated")), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources with temperature sampling, dropping documents beyond each source's quota."""
    mixed_df = mix_sources(
        _pack_passthrough_columns(docs, "doc_id", "source"),
        compute_temperature_quotas(docs),
    )
    return _unpack_passthrough_columns(mixed_df.where("selected"), docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `shard` and `slot`. The seed differs from the mixing seed, whose ordering selected these rows."""
    return assign_shards(docs, seed=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`.

    Null texts are treated as empty, so one is retained. Rows with null IDs are never treated as duplicates, repeated
    rows are deduplicated, and a null source forms its own group. Extra columns pass through unless they are named
    `shard` or `slot`. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as store_temp:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            write = store if stage_number == len(STAGES) else store_temp
            docs = write(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(
        run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables),
        args.output,
    )


if __name__ == "__main__":
    main()
