"""Preprocessing pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage consumes the full output of the previous stage. Results are written to Parquet and read
back, so no stage depends on the executors that ran an earlier one.

The four filter stages preserve all input columns, regardless of their names. Null or empty text
fails the quality rules, but a null id, language or source does not cause a document to be dropped.
Identical rows are deduplicated like any other duplicates. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from feetrace.llm import decontamination, language_id, quality, queries, simhash
from feetrace.session import build_session
from feetrace.storage.paths import Folder
from feetrace.storage.publishing import publish
from feetrace.storage.scratch import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return quality.drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents it cannot identify."""
    return language_id.drop_unidentified(
        docs, language_id.train_language_id_model(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, assigning each chunk a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: Folder | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table, writing each result to `output` by stage name."""
    output_root = resolve_output_folder(spark, output)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), output_root, name)
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
