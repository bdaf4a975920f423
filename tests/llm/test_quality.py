"""Test quality rules against a reference implementation, and host filtering on synthetic hosts."""

import random
import re
from collections import Counter

import pytest

from feetrace.llm import queries
from feetrace.llm.quality import fit_beta_prior, drop_low_quality, evaluate_quality
from feetrace.llm.text import WORD_PATTERN
from tests.compare import to_multiset, values
from tests.llm.corpus import make_edge_case_documents, generate_text

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference(spark, corpus):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "#|\r\n", "é🙂 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(150)
    ]
    rows += [
        (200, "a " * 8),
        (201, "a " * 9),
        (202, "spam " * 40_000),
        *make_edge_case_documents(),
    ]
    result_df = queries.quality_verdicts(spark, corpus(documents=rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (row[0], *reference_metrics(row[1] or "")) for row in rows
    )


def test_each_low_quality_document_fails_only_expected_rule(frame):
    clean_text = generate_text(1, 60)
    failing_texts = {
        "too_short": generate_text(2, 19),
        "repetitive": f"{generate_text(3, 10)} {generate_text(4, 40)} {generate_text(3, 10)}",
        "symbols": clean_text.replace(" ", " | ", 10),
        "duplicate_lines": "\n".join([clean_text, *["Read more"] * 4]),
        "capitals": clean_text.upper(),
        "word_length": " ".join(word * 8 for word in clean_text.split()),
    }
    docs_df = frame(
        "documents",
        enumerate([*failing_texts.values(), clean_text, generate_text(2, 20)]),
    )
    actual = [
        row[1:]
        for row in values(evaluate_quality(docs_df), "doc_id", "failed_rules", "kept")
    ]
    assert actual == [([rule], False) for rule in failing_texts] + [([], True)] * 2


def test_drops_clean_documents_from_low_quality_host_unless_sample_is_small(frame):
    def make_host_rows(host, num_clean, num_failing):
        return [
            (generate_text(n, 30 if n < num_clean else 3), "en", host)
            for n in range(num_clean + num_failing)
        ]

    rows = [row for n in range(12) for row in make_host_rows(f"good{n}.org", 28, 2)]
    rows += make_host_rows("https://WWW.Farm.biz:80/a", 4, 20) + make_host_rows(
        "farm.biz", 1, 25
    )
    rows += make_host_rows("tiny.org", 1, 2) + make_host_rows(None, 1, 40)
    verdicts_df = evaluate_quality(
        frame("documents", [(n, *row) for n, row in enumerate(rows)])
    )
    clean_df = verdicts_df.filter("size(failed_rules) = 0")
    assert values(clean_df.filter("NOT kept"), "host") == ["farm.biz"] * 5
    rates = dict(values(clean_df, "host", "host_failure_rate"))
    assert (
        2 / 30
        < rates["good0.org"]
        < rates["tiny.org"]
        < 0.5
        < rates["farm.biz"]
        < 45 / 50
    )
    assert rates[None] is None


def test_beta_prior_recovers_true_rate_distribution(spark):
    rng, host_counts = random.Random(1), []
    for _ in range(4000):
        doc_count, failure_rate = rng.choice([5, 20, 200]), rng.betavariate(3, 12)
        host_counts.append(
            (doc_count, sum(rng.random() < failure_rate for _ in range(doc_count)))
        )
    counts_df = spark.createDataFrame(
        [*host_counts, (10**9, 9 * 10**8)], "seen long, failed long"
    )
    assert fit_beta_prior(counts_df, (5, 1000)) == pytest.approx((3, 12), rel=0.15)


def test_filter_preserves_clean_rows(frame):
    docs_df = frame("documents", [*make_edge_case_documents(), (909, "too short")])
    assert to_multiset(drop_low_quality(docs_df).collect()) == to_multiset(
        docs_df.filter("length(text) > 100").collect()
    )


def test_no_documents(spark, corpus, frame):
    assert queries.quality_verdicts(spark, corpus()).collect() == []
    assert drop_low_quality(frame("documents", [])).collect() == []
