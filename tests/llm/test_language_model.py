"""Test the distributed n-gram model against an in-memory reference implementation."""

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from feetrace.llm import language_model, queries
from feetrace.llm.language_model import (
    NgramCountConfig,
    fit_mixture_weights,
    score_documents,
)
from feetrace.llm.ngram_counts import count_ngrams, store_chunks
from feetrace.llm.text import WORD_PATTERN
from tests.compare import to_multiset, values
from tests.llm.corpus import make_edge_case_documents

SMALL_TASK_CONFIG = NgramCountConfig(chunk_bytes=3_000, shard_keys=3_000, team_chunks=8)


def reference_tokens(text):
    return [
        *re.findall(
            WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        " end",
    ]


def reference_trigrams(text):
    """Return the trigram ending at each token, padded with start markers."""
    tokens = [" start", " start", *reference_tokens(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def generate_second_order_texts(count):
    """Yield second-order Markov texts: two preceding words predict the next, but one does not."""
    rng = random.Random(0)
    for n in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randint(0, 80)):
            words.append(
                (words[-1] + words[-2] + 1) % 12
                if rng.random() < 0.8
                else rng.randrange(30)
            )
        yield n, " ".join(f"w{word}" for word in words)


def test_counts_and_base_scores_match_reference(spark, corpus):
    rows = [*generate_second_order_texts(60), *make_edge_case_documents()]
    held_out = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 10 == 0
        for row in rows
    ]
    counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out)
        if not is_held_out
        for token in reference_tokens(row[1])
    )

    def expected_row(row, is_held_out):
        token_counts = [counts[token] for token in reference_tokens(row[1])]
        base_score = sum(
            log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            row[0],
            is_held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    actual = queries.language_model_scores(spark, corpus(documents=rows)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        map(expected_row, rows, held_out)
    )
    assert all(-1e9 < row.score < 0 for row in actual)


def test_scores_match_reference_mixture_model(frame, monkeypatch):
    learn_weights = language_model._learn_weights
    captured_weights = []
    monkeypatch.setattr(
        language_model,
        "_learn_weights",
        lambda *args: captured_weights.append(learn_weights(*args))
        or captured_weights[0],
    )
    rows = [*generate_second_order_texts(400), (400, "w1 unknown w2 w3"), (401, None)]
    actual = score_documents(
        frame("documents", rows), F.col("doc_id") < 360, SMALL_TASK_CONFIG
    ).collect()

    ngram_counts = Counter(
        trigram[start:]
        for _, text in rows[:360]
        for trigram in reference_trigrams(text)
        for start in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    vocabulary = [ngram[0] for ngram in ngram_counts if len(ngram) == 1] + ["unknown"]

    def probability(trigram):
        usable_ngrams = [
            trigram[start:] for start in (2, 1, 0) if context_counts[trigram[start:-1]]
        ]
        estimates = [
            1 / len(vocabulary),
            *(
                ngram_counts[ngram] / context_counts[ngram[:-1]]
                for ngram in usable_ngrams
            ),
        ]
        weights = captured_weights[0][
            64 * len(usable_ngrams)
            + context_counts[usable_ngrams[-1][:-1]].bit_length()
        ]
        return weights[: len(estimates)] @ estimates

    expected = {
        n: sum(log10(probability(trigram)) for trigram in reference_trigrams(text))
        for n, text in rows
    }
    assert {row.doc_id: row.score for row in actual} == pytest.approx(expected)
    for context in [
        ("w1", "w2"),
        ("unknown", "w2"),
        ("w2", "unknown"),
        (" start", " start"),
    ]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)
    held_out_rows = [row for row in actual if not row.learned]
    assert sum(row.score for row in held_out_rows) > 0.7 * sum(
        row.base_score for row in held_out_rows
    )
    assert captured_weights[0][3 * 64 + 7, 3] > max(
        0.6, captured_weights[0][3 * 64 + 1, 3]
    )


def test_counts_do_not_depend_on_number_of_chunk_groups(frame):
    docs_df = frame("documents", list(generate_second_order_texts(200)))
    chunks = store_chunks(
        docs_df.withColumn("role", (F.col("doc_id") % 3).cast("int")), 2_000
    )
    single_group_df, multi_group_df = (
        count_ngrams(chunks, 2, num_groups, shards=3) for num_groups in (1, 5)
    )
    columns = ["chunk", "shard", "total", "retained"]
    assert values(multi_group_df, *columns) == values(single_group_df, *columns)
    assert sum(values(multi_group_df, "types")) == sum(values(single_group_df, "types"))


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.random.default_rng(0).dirichlet(np.ones(50) / 3, size=3)
    token_counts = 1e7 * np.array([0.2, 0.5, 0.3]) @ components
    assert fit_mixture_weights(components, token_counts) == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-3
    )


def test_no_documents_or_no_training_data(spark, corpus, frame):
    assert queries.language_model_scores(spark, corpus()).collect() == []
    result_df = score_documents(
        frame("documents", [(1, "a b")]), F.lit(None).cast("boolean")
    )
    assert values(
        result_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ) == [(3, 0, 0, 0, 0)]
