"""Pipeline that turns raw documents into a sharded training dataset.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the full
output of the previous stage. Null and empty texts are treated as regular documents, and extra columns pass through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from obslake.llm.decontamination import drop_contaminated
from obslake.llm.mixing import mix_sources
from obslake.llm.quality import drop_low_quality
from obslake.llm.queries import (
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    train_quality_classifier,
    read,
)
from obslake.llm.sharding import assign_shards, write_shards
from obslake.llm.simhash import drop_near_duplicates
from obslake.session import get_session
from obslake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop the documents it rejects. Keep all documents if there are no labels."""
    return drop_low_quality(
        docs, train_quality_classifier(docs, read(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, so that each source reaches its target word share."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``curve_index``, ``shard`` and ``slot`` columns for every row, including duplicates."""
    return assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, write the shards to a new directory, and print a summary of the shard files."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharded_df = run(get_session("corpus-pipeline"), args.tables)
    write_shards(sharded_df, SHARD_DIMENSIONS, args.output).drop("file").orderBy(
        "shard"
    ).show(truncate=False)


if __name__ == "__main__":
    main()
