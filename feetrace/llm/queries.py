"""Queries that run each operator on a folder of tables with its production settings.

The folder contains `documents`, `labels`, `benchmark` and `pages` as NAME.parquet. Models train on
a fixed split of the documents, so the rows marked `held_out` give an unbiased evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.llm import (
    decontamination,
    extraction,
    language_id,
    language_model,
    packing,
    quality,
    simhash,
    toxicity,
    url_filters,
    warc,
)
from feetrace.sources.tables import FAIL_ON_BAD_FILES
from feetrace.storage.paths import Folder
from feetrace.storage.scratch import resolve_output_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
SITE_RULES = {
    "com/": url_filters.ALLOW,
    "example.com/en/": url_filters.BLOCK,
    "www.example.com/en/": url_filters.ALLOW,
    "net/es/": url_filters.BLOCK,
    "net/fr/": url_filters.BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`, failing on corrupt or missing files."""
    return spark.read.options(**FAIL_ON_BAD_FILES).parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and top item by containment."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        top_leak["containment"].alias("containment"),
    )


def pack_documents(
    docs: DataFrame, keep_ids: bool = True, tokenizer_file: Folder | None = None
) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's sequence position and token id checksum.

    The tokenizer file defaults to `TOKENIZER_NAME` in $TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    id_columns = ["ids"] if keep_ids else []
    packed = packing.pack_pieces(pieces.select(*columns, *id_columns))
    return packed.select(*columns, "sequence_id", "offset", *id_columns)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, without the token ids."""
    return pack_documents(read_table(spark, folder, "documents"), keep_ids=False)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules and the verdict for its source."""
    verdicts = quality.evaluate_quality(read_table(spark, folder, "documents"))
    return verdicts.withColumn("failed_rules", F.concat_ws(",", "failed_rules"))


def warc_round_trip(
    spark: SparkSession, folder: str, output: Folder | None = None
) -> DataFrame:
    """Write all pages to `output` as WARC, read them back and return each record's metadata."""
    archive_folder = resolve_output_folder(spark, output)
    warc.write_warc(read_table(spark, folder, "pages"), archive_folder)
    return warc.read_warc(spark, archive_folder).select(
        "page_id",
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on two thirds of the labels.

    `predicted` uses a global threshold, and `flagged` uses a per-language threshold.
    """
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.train_classifier(docs, labels))
    return toxicity.flag_by_language(scores, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, folder, "pages")
    texts = extraction.extract_main_text(
        pages, extraction.train_block_classifier(pages)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on a 90% split."""
    held_out = in_fold(0, 10)
    scores = language_model.score_documents(
        read_table(spark, folder, "documents"), ~held_out
    )
    metrics = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.select("doc_id", held_out.alias("held_out"), *metrics)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = language_id.train_language_id_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict for each page's URL and the site `rule` or `pattern` that decided it."""
    rules = url_filters.build_rule_table(spark, SITE_RULES)
    return url_filters.evaluate_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("kind") == "pattern", F.col("rule")).alias("pattern"),
    )
