"""Test cross-parsing against a naive substring search, and its accuracy on held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feetrace.llm import language_id, queries
from feetrace.llm.language_id import (
    LanguageModel,
    ReferenceSampleConfig,
    normalize_text,
)
from feetrace.llm.suffix_automaton import SuffixAutomaton
from tests.compare import to_multiset, values
from tests.llm.corpus import SYLLABLES, make_edge_case_documents, generate_text

LABELLED_DOCS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 15)
]


def reference_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, database=None)
@given(
    st.text("abé", min_size=1, max_size=40),
    st.lists(st.text("abéz", max_size=30), max_size=6),
    st.integers(1, 70),
)
def test_phrase_counts_match_naive_search(reference, texts, segment_size):
    reference, texts = reference.encode(), [text.encode() for text in texts]
    sizes = np.array([len(text) for text in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    actual = SuffixAutomaton(reference).count_phrases(data, sizes, segment_size)
    assert actual.tolist() == [
        reference_phrase_count(text, reference) for text in texts
    ]


def test_phrases_span_segment_boundaries_in_long_texts():
    reference = normalize_text(generate_text(1, 2000) + " " + "x" * 7)
    texts = [reference, normalize_text(generate_text(2, 3000)), b"x" * 70_000]
    [actual] = LanguageModel({"en": SuffixAutomaton(reference)}).phrases(texts)
    assert actual.tolist() == [1, reference_phrase_count(texts[1], reference), 10_000]


def build_model(**references):
    return LanguageModel(
        {
            lang: SuffixAutomaton(normalize_text(text))
            for lang, text in references.items()
        }
    )


def test_prediction_uses_full_text_regardless_of_reference_size():
    model = build_model(
        de=generate_text(1, 300, "de"), en=generate_text(2, 20_000), xx="e"
    )
    texts = [
        f"{generate_text(3, 2000)} {generate_text(4, 9000, 'de')}",
        generate_text(5, 8),
        "совсем другое письмо " * 50,
    ]
    mixed, short, unknown_script = model.guess(texts).to_pylist()
    assert (mixed["lang_pred"], short["lang_pred"]) == ("de", "en")
    assert unknown_script["score"] < 0.1 < 0.5 < short["score"]


def test_tie_selects_first_language_and_halves_score():
    [prediction] = (
        build_model(a=generate_text(1, 99), b=generate_text(1, 99))
        .guess([generate_text(2, 30)])
        .to_pylist()
    )
    assert prediction["lang_pred"] == "a" and prediction["score"] < 0.5


def test_accuracy_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = queries.language_predictions(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_edge_case_rows_and_held_out_labels(spark, corpus):
    rows = [
        (52, generate_text(52, 60, "fr"), "unseen"),
        *LABELLED_DOCS,
        *make_edge_case_documents(),
    ]
    actual = queries.language_predictions(spark, corpus(documents=rows)).collect()
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        row[:1] for row in rows
    )
    undetermined = [(row.doc_id, row.score) for row in actual if row.lang_pred == "und"]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, 0.0) for doc_id in (901, 902, 903, 905, None)
    )
    assert all(0 <= row.score <= 1 for row in actual)
    predictions = {row.doc_id: row.lang_pred for row in actual}
    assert [predictions[row[0]] for row in LABELLED_DOCS] == [
        row[2] for row in LABELLED_DOCS
    ]
    assert [(row.held_out, row.lang_pred) for row in actual if row.doc_id == 52] == [
        (True, "fr")
    ]


def test_filter_keeps_requested_languages(frame):
    model = language_id.train_language_id_model(frame("documents", LABELLED_DOCS))
    rows = [
        (1, generate_text(71, 40, "de")),
        (None, generate_text(72, 40)),
        (3, "1 2 3"),
        (4, "日本語の文章"),
        (5, None),
    ]
    docs_df = frame("documents", rows)
    assert language_id.drop_unidentified(docs_df, model).collect() == docs_df.take(2)
    assert values(language_id.drop_unidentified(docs_df, model, ["de"]), "doc_id") == [
        1
    ]
    empty_model = language_id.train_language_id_model(docs_df)
    assert values(language_id.drop_unidentified(docs_df, empty_model), "doc_id") == [
        None,
        1,
        4,
    ]
    assert set(
        values(language_id.identify_languages(docs_df, empty_model), "lang_pred")
    ) == {"und"}


def test_reference_sample_limits_are_enforced(frame):
    docs_df = frame("documents", LABELLED_DOCS)
    model = language_id.train_language_id_model(
        docs_df, ReferenceSampleConfig(documents=2, excerpt_characters=50)
    )
    assert 90 < model.automata["en"].size <= 103
    with pytest.raises(ValueError, match="over 2 languages"):
        language_id.train_language_id_model(
            docs_df, ReferenceSampleConfig(max_languages=2)
        )


def test_no_documents(spark, corpus):
    assert queries.language_predictions(spark, corpus()).collect() == []
