"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of its unigram, bigram and trigram maximum-likelihood estimates
and a uniform distribution that also covers unknown words (Jelinek and Mercer, 1980). The mixture
weights are bucketed by the length and approximate frequency of the longest observed context. They
are fitted by expectation-maximisation (EM) on a tenth of the training documents, which is held out
("deleted") from the counts for that purpose. Scoring then uses the counts of all training
documents, without pruning or sampling.

Tokenization splits on ASCII whitespace, lowercases A to Z and appends one end token.

Edge cases: a null or empty text contains only the end token. Rows where `learn_from` is null are
excluded from training. With no training documents, every token is unknown and has probability 1.
Every row is counted and scored, so null IDs and duplicate rows are preserved. Empty input produces
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.llm.ngram_counts import Chunk, Role, count_ngrams, store_chunks
from feetrace.llm.text import chain, sanitize_text

_HELD_OUT_ONE_IN = 10
_ADDITIVE_SMOOTHING = 0.1
# Frequency buckets per context length: one for each power of two of the context count.
_FREQUENCIES = 64
# For weight fitting, tokens are binned into half-bit cells, each represented by its mean estimates.
_CELLS_PER_BIT = 2
_TOLERANCE = 1e-5
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramCountConfig:
    """Maximum n-gram order and per-task size limits; see `ngram_counts`."""

    order: int = 3
    chunk_bytes: int = 5 << 20
    shard_keys: int = 2_000_000
    team_chunks: int = 16_384


@dataclass(frozen=True)
class _CorpusStats:
    """Size statistics for a corpus split, and the `answers` column that holds its n-gram counts."""

    column: str
    documents: int
    tokens: int
    vocabulary: int
    order: int


def score_documents(
    docs: DataFrame, learn_from: Column, counting: NgramCountConfig = NgramCountConfig()
) -> DataFrame:
    """Score every row of `docs` with a model trained on the rows where `learn_from` is true.

    `score` is the text's log10 probability, from which `perplexity` is derived. `base_score` is the
    log10 probability under a unigram model with additive smoothing of 0.1. `n_known` counts how
    many of the `n_tokens` occur in the training set, whose size is `train_tokens`. `learned` flags
    training rows, which score better than unseen text would.
    """
    # Split on the text hash so exact duplicates cannot leak between the retained and held-out sets.
    is_held_out = F.pmod(F.xxhash64(sanitize_text()), F.lit(_HELD_OUT_ONE_IN)) == 0
    training_role = F.when(is_held_out, Role.DELETED.value).otherwise(
        Role.RETAINED.value
    )
    role = F.when(learn_from, training_role).otherwise(Role.UNSEEN.value)
    chunks = store_chunks(
        docs.select(
            F.col("doc_id").cast("long"),
            sanitize_text().alias("text"),
            role.alias("role"),
        ),
        counting.chunk_bytes,
    )
    sizes = np.zeros((len(Role), 2), np.int64)
    chunk_count = 0
    role_stats = chunks.groupBy("role").agg(
        F.count("*"), F.sum(F.size("doc_ids")), F.sum("tokens")
    )
    for role_id, role_chunk_count, *size in role_stats.collect():
        sizes[role_id], chunk_count = size, chunk_count + role_chunk_count
    num_chunk_groups = ceil(chunk_count / counting.team_chunks) or 1
    num_shards = ceil(sizes[:, 1].sum() / (num_chunk_groups * counting.shard_keys))
    # Count the highest order first, so the largest shuffle runs while storage use is lowest.
    counts_by_order = [
        count_ngrams(chunks, n, num_chunk_groups, num_shards)
        for n in range(counting.order, 0, -1)
    ]
    model_params = (
        counts_by_order[-1].agg(F.sum("types")).first()[0] or 0,
        counting.order,
    )
    retained_stats = _CorpusStats(
        "retained", *sizes[Role.RETAINED].tolist(), *model_params
    )
    training_stats = _CorpusStats(
        "total", *(sizes[Role.RETAINED] + sizes[Role.DELETED]).tolist(), *model_params
    )

    ngram_counts = reduce(DataFrame.union, counts_by_order)
    weights = _learn_weights(
        chunks.filter(F.col("role") == Role.DELETED.value), ngram_counts, retained_stats
    )
    return _apply_per_chunk(
        chunks,
        ngram_counts,
        training_stats,
        partial(_score_chunk, weights),
        _SCORES_SCHEMA,
    ).withColumns(
        {
            "train_tokens": F.lit(training_stats.tokens).cast("long"),
            "perplexity": F.pow(10.0, -F.col("score") / F.col("n_tokens")),
        }
    )


def fit_mixture_weights(estimates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Fit mixture weights to `estimates[component, sample]` by EM, weighting samples by `tokens`.

    A pseudocount of one per component keeps every weight positive.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    previous_weights = 0
    while np.abs(weights - previous_weights).max() > _TOLERANCE:
        expected_counts = weights * (estimates @ (tokens / (weights @ estimates))) + 1
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
    return weights


def _apply_per_chunk(
    chunks: DataFrame,
    answers: DataFrame,
    corpus: _CorpusStats,
    chunk_fn: Callable[[Chunk, list[np.ndarray], _CorpusStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `chunk_fn` to each chunk and its per-token counts for each n-gram order."""

    def process_chunk(chunk_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        chunk = Chunk(*chunk_table.to_batches())
        counts = [
            chunk.counts(n + 1, counts_table, corpus.column)
            for n in range(corpus.order)
        ]
        return chunk_fn(chunk, counts, corpus)

    nonempty_counts = answers.filter(F.length(corpus.column) > 0).select(
        "chunk", "n", "shard", corpus.column
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(nonempty_counts.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )


def _estimate_token_probabilities(
    chunk: Chunk, counts: list[np.ndarray], corpus: _CorpusStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and the `[component, token]` estimates (0 for unseen contexts)."""
    estimates = np.zeros((corpus.order + 1, len(counts[0])))
    estimates[0] = 1 / (corpus.vocabulary + 1)
    buckets = np.zeros(len(counts[0]), np.int32)
    context_counts = np.full(len(counts[0]), corpus.tokens)
    for n, ngram_counts in enumerate(counts, 1):
        np.divide(
            ngram_counts, context_counts, out=estimates[n], where=context_counts > 0
        )
        buckets = np.where(
            context_counts > 0, n * _FREQUENCIES + np.frexp(context_counts)[1], buckets
        )
        # The context of an (n + 1)-gram is the n-gram that ends one token earlier.
        context_counts = chunk.previous(ngram_counts, corpus.documents)
    return buckets, estimates


def _learn_weights(
    deleted: DataFrame, answers: DataFrame, retained: _CorpusStats
) -> np.ndarray:
    """Fit the `[bucket, component]` interpolation weights on the held-out chunks in `deleted`.

    A bucket with no held-out tokens falls back to the nearest fitted bucket of the same context
    length, or to uniform weights if there is none.
    """
    component_columns = [f"sum_{n}" for n in range(retained.order + 1)]

    def aggregate_cells(
        chunk: Chunk, counts: list[np.ndarray], corpus: _CorpusStats
    ) -> pa.Table:
        buckets, estimates = _estimate_token_probabilities(chunk, counts, corpus)
        levels = (
            -_CELLS_PER_BIT * np.log2(estimate + 2.0**-64) for estimate in estimates[1:]
        )
        keys = reduce(
            chain,
            (level.astype(np.uint64) for level in levels),
            buckets.astype(np.uint64),
        )
        cell_keys, first_indices, cell_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        columns = {
            "bucket": buckets[first_indices],
            "cell": cell_keys.view(np.int64),
            "tokens": np.bincount(cell_indices),
        }
        sums = {
            name: np.bincount(cell_indices, estimate)
            for name, estimate in zip(component_columns, estimates)
        }
        return pa.table(columns | sums)

    def fit_bucket(cells: pa.Table) -> pa.Table:
        token_counts = cells["tokens"].to_numpy()
        num_components = cells["bucket"][0].as_py() // _FREQUENCIES + 1
        means = (
            np.stack(
                [cells[name].to_numpy() for name in component_columns[:num_components]]
            )
            / token_counts
        )
        return pa.table(
            {
                "bucket": cells["bucket"][:1],
                "weights": [fit_mixture_weights(means, token_counts)],
            }
        )

    schema = ", ".join(
        [
            "bucket int, cell long, tokens long",
            *(f"{name} double" for name in component_columns),
        ]
    )
    fitted_weights = dict(
        _apply_per_chunk(deleted, answers, retained, aggregate_cells, schema)
        .groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in ("tokens", *component_columns)))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket int, weights array<double>")
        .collect()
    )
    weights = np.zeros((len(component_columns) * _FREQUENCIES, len(component_columns)))
    for bucket in range(len(weights)):
        num_components = bucket // _FREQUENCIES + 1
        same_order_buckets = sorted(
            other
            for other in fitted_weights
            if other // _FREQUENCIES + 1 == num_components
        )
        nearest_bucket = min(
            same_order_buckets, key=lambda other: abs(other - bucket), default=None
        )
        weights[bucket, :num_components] = fitted_weights.get(
            nearest_bucket, 1 / num_components
        )
    return weights


def _score_chunk(
    weights: np.ndarray, chunk: Chunk, counts: list[np.ndarray], corpus: _CorpusStats
) -> pa.Table:
    buckets, estimates = _estimate_token_probabilities(chunk, counts, corpus)
    interpolated_probs = sum(
        component_weights[buckets] * estimate
        for component_weights, estimate in zip(weights.T, estimates)
    )
    smoothed_total = corpus.tokens + _ADDITIVE_SMOOTHING * (corpus.vocabulary + 1)
    unigram_probs = (counts[0] + _ADDITIVE_SMOOTHING) / smoothed_total
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "learned": np.full(len(chunk.lengths), chunk.role != Role.UNSEEN),
            "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), chunk.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), chunk.starts),
        }
    )
