"""Toxicity scoring with a convolutional classifier and per-language threshold calibration.

The network is trained on an executor from a bounded sample of labelled documents, and scores each
document from its text alone. Its accuracy varies by language, so each language gets the threshold
that maximizes F1 over all of its labelled documents.

Edge cases: a null or empty text is scored as a text with no words. Null and unmatched labels are
ignored, an id with conflicting labels counts as toxic, and an id with several texts contributes
only one to training. If either class is missing, all texts get the same score. Null languages and
those with too few labels use the threshold pooled over all languages. Rows are scored
independently, so null ids and duplicate rows are preserved. An empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feetrace.llm import convnet
from feetrace.llm.convnet import ConvNet, TrainingConfig
from feetrace.llm.rows import bounded_sample
from feetrace.llm.text import sanitize_text
from feetrace.llm.workers import map_texts, ship_library
from feetrace.operators.skew import find_salt, join_lookup
from feetrace.storage.scratch import pin_as_table

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingSampleConfig:
    """Limits on the training sample: documents per class and total characters."""

    toxic: int = 3_000
    clean: int = 9_000
    characters: int = 40_000_000


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample: TrainingSampleConfig = TrainingSampleConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ConvNet:
    """Train a network to predict the `toxic` column of `labels` from the `text` of `docs`."""
    ship_library(docs.sparkSession)
    matched_labels = pin_as_table(
        _deduplicate_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        matched_labels.filter("toxic"), sample.toxic, "doc_id"
    ).union(bounded_sample(matched_labels.filter("NOT toxic"), sample.clean, "doc_id"))
    model_rows = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(1)
        .sortWithinPartitions(F.hash("doc_id"), "doc_id")
        .mapInArrow(partial(_train, sample, training), "network binary")
        .collect()
    )
    # Spark launches no task if the sample turns out to be empty.
    return (
        pickle.loads(model_rows[0].network)
        if model_rows
        else convnet.train([], [], training)
    )


def score_toxicity(docs: DataFrame, network: ConvNet) -> DataFrame:
    """Return `doc_id`, `lang` and a toxicity `score` from 0 to 1 for each row of `docs`."""
    spark = docs.sparkSession
    broadcast_network = spark.sparkContext.broadcast(network)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_network.value.scores(texts.to_pylist()))

    score = map_texts(spark, sanitize_text(), score_batch, "double")
    return docs.select("doc_id", F.col("lang").cast("string"), score.alias("score"))


def flag_by_language(
    scores: DataFrame, labels: DataFrame, min_labels: int = 20
) -> DataFrame:
    """Add the per-language `threshold` to `scores`, and set `flagged` where the score reaches it.

    Calibration needs at least `min_labels` labels per class. Ties go to the threshold closest to
    `DEFAULT_THRESHOLD`, which is also the fallback when even the pooled labels are too few.
    """
    scores = pin_as_table(scores)
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = pin_as_table(
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("step"))
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    pooled = _best_thresholds(
        histogram.withColumn("lang", F.lit("")), min_labels
    ).first()
    lang_thresholds = pin_as_table(_best_thresholds(histogram, min_labels))
    threshold = F.coalesce(
        "threshold", F.lit(pooled.threshold if pooled else DEFAULT_THRESHOLD)
    )
    return (
        join_lookup(
            scores,
            lang_thresholds,
            ["lang"],
            salt=find_salt(scores, ["lang"], spread_by=["doc_id"]),
        )
        .select("doc_id", "lang", "score", threshold.alias("threshold"))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _train(
    sample: TrainingSampleConfig,
    training: TrainingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    texts = []
    labels = []
    remaining_chars = sample.characters
    for batch in batches:
        for text, toxic in zip(map(str, batch["text"]), batch["toxic"].to_pylist()):
            if len(text) <= remaining_chars:
                remaining_chars -= len(text)
                texts.append(text)
                labels.append(toxic)
    yield pa.record_batch(
        {"network": [pickle.dumps(convnet.train(texts, labels, training))]}
    )


def _best_thresholds(histogram: DataFrame, min_labels: int) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `lang`, from label counts per score bin."""
    candidate = F.col("candidate")
    lang_window = Window.partitionBy("lang")
    threshold = candidate / _THRESHOLD_STEPS
    f1 = 2 * F.col("caught") / (F.col("caught") + F.col("wronged") + F.col("toxic"))
    sort_key = F.struct(f1, -F.abs(threshold - DEFAULT_THRESHOLD), threshold)
    return (
        histogram.withColumn("candidate", F.explode(F.sequence(F.lit(0), "step")))
        .groupBy("lang", "candidate")
        .agg(F.sum("toxic").alias("caught"), F.sum("clean").alias("wronged"))
        .withColumn("toxic", F.max("caught").over(lang_window))
        .withColumn("clean", F.max("wronged").over(lang_window))
        .filter(F.least("toxic", "clean") >= max(min_labels, 1))
        .groupBy("lang")
        .agg(F.max_by(threshold, sort_key).alias("threshold"))
    )
