"""Test the toxicity classifier's gradients, held-out accuracy and per-language thresholds."""

import numpy as np
import pytest

from feetrace.llm import convnet, queries, toxicity
from feetrace.llm.convnet import TrainingConfig
from tests.compare import to_multiset, values
from tests.llm.corpus import make_edge_case_documents, generate_text

# "zorblat" is a made-up toxic term for these tests.
DOCS = [
    (
        n,
        f"{generate_text(n, 30)} {'zorblat' * (n % 4 == 0)} {generate_text(n + 0.5, 30)}",
        "en",
    )
    for n in range(160)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(160)]


def test_gradients_match_finite_differences():
    model = convnet.train(
        [row[1] for row in DOCS], [row[1] for row in LABELS], TrainingConfig(steps=5)
    )
    for name in ("embeddings", "filters", "filter_biases", "weights", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    token_ids = np.random.default_rng(0).integers(1, len(model.embeddings), (6, 25))

    def loss():
        return -np.log(1 - convnet.sigmoid(model.logit(model.pool(token_ids)[0])))

    for name, (indices, gradient) in model.gradients(token_ids, 0).items():
        loss_before = loss()
        getattr(model, name)[indices] += 1e-6 * gradient
        assert (loss() - loss_before) / 1e-6 == pytest.approx(
            np.sum(gradient**2), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    texts = [
        f"{generate_text(n, 4)} {['fine not', 'not fine'][n % 2]} {generate_text(-n - 0.5, 4)}"
        for n in range(500)
    ]
    model = convnet.train(texts[:400], [0, 1] * 200, TrainingConfig())
    assert np.mean((model.scores(texts[400:]) > 0.5) == [0, 1] * 50) > 0.95


def test_accuracy_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = to_multiset(
        values(
            predictions_df.join(
                queries.read_table(spark, data_dir, "labels"), "doc_id"
            ),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_edge_case_rows_and_toxic_term_at_end_of_long_text(spark, corpus):
    rows = [
        *DOCS,
        *make_edge_case_documents(),
        (950, generate_text(950, 40_000) + " Zorblats!"),
    ]
    labels = [*LABELS, (0, 0), (1, None), (None, 1), (999, 1)]
    actual = queries.toxicity_scores(
        spark, corpus(documents=rows, labels=labels)
    ).collect()
    toxic_ids = {950, *range(0, 160, 4)}
    assert to_multiset((row.doc_id, row.predicted) for row in actual) == to_multiset(
        (row[0], row[0] in toxic_ids) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in actual)

    held_out_ids = {row.doc_id for row in actual if row.held_out}
    modified_labels = [
        (doc_id, 1 if doc_id in held_out_ids else label) for doc_id, label in labels
    ]
    rescored_df = queries.toxicity_scores(
        spark, corpus(documents=[row[:2] for row in rows], labels=modified_labels)
    )
    assert to_multiset(row[:4] for row in rescored_df.collect()) == to_multiset(
        row[:4] for row in actual
    )


def test_per_language_thresholds_separate_classes(spark):
    cases = [
        ("shy", 0.1, 0),
        ("shy", 0.305, 1),
        ("loud", 0.805, 0),
        ("loud", 1.0, 1),
    ] * 20
    cases += [("rare", 0.4, 0), (None, 0.4, 1)]
    labelled_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        ["doc_id", "lang", "score", "toxic"],
    )
    result_df = toxicity.flag_by_language(labelled_df.drop("toxic"), labelled_df)
    assert dict(values(result_df, "lang", "threshold")) == {
        "shy": 0.3,
        "loud": 0.81,
        "rare": 0.3,
        None: 0.3,
    }
    assert result_df.filter("flagged").count() == 42


def test_no_documents_or_single_class_labels(spark, corpus):
    assert queries.toxicity_scores(spark, corpus(labels=LABELS)).collect() == []
    scores = convnet.train(["some text", ""], [0, 0], TrainingConfig()).scores(
        ["", "some", "other text"]
    )
    assert scores == pytest.approx([0.25] * 3)
