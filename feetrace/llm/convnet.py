"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector is the sum of hashed embeddings of the word and its prefixes, so the model
generalizes to unseen forms of a known stem. Filters of several widths are convolved over the
vectors. K-max pooling keeps each filter's top activations over the whole text, which distinguishes
an isolated match from repeated ones, and feeds them to a logistic output layer.

Max pooling propagates gradients to few positions in a long text, so a randomly initialized network
overfits before it finds the informative words. One embedding channel is therefore initialized with
a per-hash score derived from document frequencies, and only recurring hashes get an embedding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feetrace.llm.text import HashedWords, chain
from feetrace.llm.workers import batch_slices

# Lengths of the word prefixes to hash, in characters. None means the whole word.
_PREFIX_LENGTHS = (None, 3, 4, 5, 6, 7)
_HASH_BITS = 24
_MAX_EMBEDDINGS = 2**16 - 1
_WORDS_PER_BATCH = 8192
_CHARS_PER_BATCH = 1 << 19
# Prior probability that a hash is a positive-class marker, and the assumed precision of a marker.
_MARKER_SHARE, _MARKER_PURITY = 1e-3, 0.9


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. Each step trains on a single text."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    peaks: int = 3
    steps: int = 6_000
    learning_rate: float = 0.05
    # Embeddings are numerous and rarely updated, so they would overfit at the full learning rate.
    embedding_rate: float = 0.003
    stem_dropout: float = 0.1
    seed: int = 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def word_hashes(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield each text's word and prefix hashes as an array of shape `[prefix, word]`."""
    for batch in batch_slices(
        np.array([len(text) + 1 for text in texts]), _CHARS_PER_BATCH
    ):
        words = HashedWords(texts[batch])
        hashes = [
            (words.hashes(length) >> (64 - _HASH_BITS)).astype(np.int32)
            for length in _PREFIX_LENGTHS
        ]
        yield from np.split(np.stack(hashes), np.cumsum(words.counts)[:-1], axis=1)


@dataclass
class ConvNet:
    """A convolutional text classifier and its parameters.

    Row n + 1 of `embeddings` corresponds to `hashes[n]`; row 0 is the zero vector for padding and
    out-of-vocabulary hashes. All `filters` are zero-padded to the maximum width.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Predict the positive-class probability of each text, without truncation."""
        pooled = (self.pool(self._row_of[hashes])[0] for hashes in word_hashes(texts))
        return sigmoid(
            np.array([self.logit(features) for features in pooled], np.float64)
        )

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        """Compute a text's log odds from its pooled activations."""
        return np.vdot(pooled, self.weights) + self.bias

    def pool(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return top-k ReLU activations `[k, filter]` and token ids `[prefix, k, filter, tap]`."""
        embedding_dim, (window_size, num_filters) = (
            self.embeddings.shape[1],
            self.filters.shape,
        )
        width = window_size // embedding_dim
        num_words = token_ids.shape[1]
        filter_idx = np.arange(num_filters)
        token_ids = np.concatenate(
            [token_ids, np.zeros((len(token_ids), width), token_ids.dtype)], axis=1
        )
        top_values = [np.zeros(num_filters, self.filters.dtype)] * len(self.weights)
        positions = [np.full(num_filters, num_words)] * len(self.weights)
        for start in range(0, num_words, _WORDS_PER_BATCH):
            vectors = self.embeddings.take(
                token_ids[:, start : start + _WORDS_PER_BATCH + width - 1], 0
            )
            windows = sliding_window_view(vectors.sum(axis=0).ravel(), window_size)[
                ::embedding_dim
            ]
            activations = self.filters.T @ windows.copy().T
            for _ in self.weights:
                max_idx = activations.argmax(axis=1)
                top_values.append(activations[filter_idx, max_idx])
                positions.append(start + max_idx)
                activations[filter_idx, max_idx] = -np.inf
        top_k_idx = (
            np.argsort(-np.array(top_values), axis=0, kind="stable")[
                : len(self.weights)
            ],
            filter_idx,
        )
        window_ids = token_ids[
            :, np.array(positions)[top_k_idx][..., None] + np.arange(width)
        ]
        return (
            np.maximum(np.array(top_values)[top_k_idx] + self.filter_biases, 0),
            window_ids,
        )

    def gradients(
        self, token_ids: np.ndarray, label: int
    ) -> dict[str, tuple[object, np.ndarray]]:
        """Compute one text's log loss gradients as an `(index, gradient)` pair per parameter."""
        pooled, window_ids = self.pool(token_ids)
        grad_logit = sigmoid(self.logit(pooled)) - label
        grad_conv = grad_logit * self.weights * (pooled > 0)
        windows = self.embeddings[window_ids].sum(axis=0)
        grad_filters = (windows.reshape(*pooled.shape, -1) * grad_conv[..., None]).sum(
            axis=0
        )
        grad_windows = (self.filters.T * grad_conv[..., None]).reshape(windows.shape)
        in_vocab_idx = np.nonzero(window_ids)
        unique_ids, inverse = np.unique(window_ids[in_vocab_idx], return_inverse=True)
        grad_embeddings = [
            np.bincount(inverse, channel)
            for channel in grad_windows[in_vocab_idx[1:]].T
        ]
        return {
            "bias": (..., grad_logit),
            "weights": (..., grad_logit * pooled),
            "filter_biases": (..., grad_conv.sum(axis=0)),
            "filters": (..., grad_filters.T * (self.filters != 0)),
            "embeddings": (unique_ids, np.transpose(grad_embeddings)),
        }

    @cached_property
    def _row_of(self) -> np.ndarray:
        return _build_embedding_lookup(self.hashes)


def train(
    texts: Sequence[str], labels: Sequence[int], config: TrainingConfig
) -> ConvNet:
    """Train a network with Adagrad and class-balanced sampling.

    If either class is missing, training is skipped and the model predicts the smoothed positive
    rate for every text.
    """
    rng, labels = np.random.default_rng(config.seed), np.array(labels, np.int8)
    model = _init_network(*_build_vocabulary(texts, labels), config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:] = 0
        model.bias[...] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    hash_to_id = _build_embedding_lookup(model.hashes)
    examples = [hash_to_id[hashes] for hashes in word_hashes(texts)]
    accumulators = {
        name: np.full(value.shape, 0.1, np.float32)
        for name, value in vars(model).items()
    }
    for step in range(min(config.steps, 20 * len(texts))):
        label = step % 2
        keep_mask = rng.random((len(_PREFIX_LENGTHS), 1)) >= config.stem_dropout
        token_ids = examples[rng.choice(class_indices[label])] * (
            keep_mask | ~keep_mask.any()
        )
        for name, (index, gradient) in model.gradients(token_ids, label).items():
            accumulators[name][index] += gradient**2
            lr = config.embedding_rate if name == "embeddings" else config.learning_rate
            getattr(model, name)[index] -= (
                lr * gradient / np.sqrt(accumulators[name][index])
            )
        # Keep weights non-negative so benign words elsewhere cannot offset a positive passage.
        np.maximum(model.weights, 0, out=model.weights)
    return model


def _build_embedding_lookup(hashes: np.ndarray) -> np.ndarray:
    hash_to_id = np.zeros(1 << _HASH_BITS, np.uint16)
    hash_to_id[hashes] = np.arange(1, len(hashes) + 1)
    return hash_to_id


def _build_vocabulary(
    texts: Sequence[str], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary hashes and the probability that each is a positive-class marker."""
    doc_freqs = np.zeros((2, 1 << _HASH_BITS), np.min_scalar_type(len(texts)))
    seen = set()
    for hashes, label in zip(word_hashes(texts), labels):
        # Skip near-duplicates using a bottom-k MinHash sketch of word bigrams. Otherwise every
        # rare word in a heavily duplicated text would look like a marker of its class.
        words = hashes[0].astype(np.uint64)
        sketch = (label, *np.sort(chain(words, np.roll(words, 1)))[:2].tolist())
        if sketch not in seen:
            seen.add(sketch)
            doc_freqs[label, hashes] += 1
    recurring_hashes = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    neg_counts, pos_counts = doc_freqs[:, recurring_hashes].astype(np.float64)
    base_rate = min(
        (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2), 0.5
    )
    marker_probs = sigmoid(
        np.log(_MARKER_SHARE)
        + pos_counts * np.log(_MARKER_PURITY / base_rate)
        + neg_counts * np.log((1 - _MARKER_PURITY) / (1 - base_rate))
    )
    selected_idx = np.lexsort((-(pos_counts + neg_counts), marker_probs < 0.1))[
        :_MAX_EMBEDDINGS
    ]
    return recurring_hashes[selected_idx], marker_probs[selected_idx]


def _init_network(
    hashes: np.ndarray,
    marker_probs: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize small random parameters, with each width's first filter reading `marker_probs`."""
    widths = np.repeat(config.widths, config.filters_per_width)
    taps = np.repeat(np.arange(widths.max()), config.dimensions)
    embeddings = rng.normal(0, 0.01, (len(hashes) + 1, config.dimensions))
    embeddings[0], embeddings[1:, 0] = 0, marker_probs
    filters = rng.normal(0, 0.1, (len(taps), len(widths))) * (taps[:, None] < widths)
    weights = np.abs(rng.normal(0, 0.1, (config.peaks, len(widths))))
    filters[0, :: config.filters_per_width], weights[:, :: config.filters_per_width] = (
        1,
        0.3,
    )
    parameters = (embeddings, filters, np.zeros(len(widths)), weights, -3)
    return ConvNet(hashes, *(np.array(param, np.float32) for param in parameters))
