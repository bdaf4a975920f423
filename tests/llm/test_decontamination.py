"""Test the containment search against a brute-force comparison of items and documents."""

import random

import regex

from feetrace.llm import queries
from feetrace.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    drop_contaminated,
    flag_contaminated,
)
from feetrace.llm.text import HashedWords, tokenize_words
from tests.compare import to_multiset, values
from tests.llm.corpus import make_edge_case_documents, generate_text

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", word_count))
    for n, word_count in enumerate([3, 5, 9, 14, 30, 45, 60, 400] * 4)
]


def reference_leaks(text, items):
    def shingles(tokens, width):
        return {tuple(tokens[n : n + width]) for n in range(len(tokens) - width + 1)}

    def tokenize(raw_text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (raw_text or "").lower())

    doc_shingles = {width: shingles(tokenize(text), width) for width in (3, 5)}
    scores = []
    for item_id, item in set(items):
        if width := min(5, len(tokenize(item))):
            item_shingles = shingles(tokenize(item), width)
            scores.append(
                (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            )
    return sorted(
        (leak for leak in scores if leak[1] >= 0.8),
        key=lambda leak: (-leak[1], leak[0]),
    )


def make_contaminated_documents(count):
    """Yield documents with a verbatim, reformatted, edited, truncated or split benchmark item."""
    rng = random.Random(0)
    for n in range(count):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        middle = len(words) // 2
        passage = [
            " ".join(words),
            ",\n".join(words).upper(),
            " ".join([*words[:middle], "other", *words[middle + 1 :]]),
            " ".join(words[: round(len(words) * rng.uniform(0.7, 0.95))]),
            " ".join([*words[:middle], generate_text(-n, 200), *words[middle:]]),
        ][n % 5]
        prefix = generate_text(n, rng.randint(0, 300))
        suffix = generate_text(n + 0.5, rng.randint(0, 50))
        yield n, f"{prefix} «{passage}» {suffix}"


def test_index_matches_brute_force_containment():
    texts = [text for _, text in make_contaminated_documents(600)]
    index = BenchmarkIndex(BENCHMARK_ITEMS, LeakSearchConfig())
    expected = [reference_leaks(text, BENCHMARK_ITEMS) for text in texts]
    assert list(map(sorted, index.leaks(texts))) == list(map(sorted, expected))
    assert 300 < sum(map(bool, expected)) < 550
    assert len(index.partitions) > 4


def test_multi_block_benchmark_with_edge_case_rows(frame):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[4],
        (50, BENCHMARK_ITEMS[4][1]),
        (51, None),
        (52, "?!"),
    ]
    rows = [
        *make_contaminated_documents(40),
        *make_edge_case_documents(),
        (
            950,
            f"{generate_text(950, 50_000)} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[4][1]}",
        ),
    ]
    result_df = flag_contaminated(
        frame("documents", rows),
        frame("benchmark", items),
        LeakSearchConfig(block_bytes=6000),
    )
    expected_leaks = [(row[0], reference_leaks(row[1], items)) for row in rows]
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, bool(leaks), leaks) for doc_id, leaks in expected_leaks
    )


def test_query_reports_item_with_highest_containment(spark, corpus):
    first = generate_text(1, 24)
    second = generate_text(2, 24)
    data_dir = corpus(
        documents=[
            (1, f"{first.rsplit(' ', 4)[0]} {second}"),
            (2, first.rsplit(" ", 5)[0]),
            (3, generate_text(3, 9)),
        ],
        benchmark=[(7, first), (8, second), (None, generate_text(3, 9))],
    )
    actual = sorted(queries.benchmark_contamination(spark, data_dir).collect())
    assert actual == [
        (1, True, 2, 8, 1.0),
        (2, False, 0, None, None),
        (3, True, 1, None, 1.0),
    ]


def test_filter_preserves_clean_rows(frame):
    docs_df = frame(
        "documents",
        [
            *make_edge_case_documents(),
            (909, BENCHMARK_ITEMS[5][1]),
            (None, BENCHMARK_ITEMS[6][1]),
        ],
    )
    clean_df = drop_contaminated(docs_df, frame("benchmark", BENCHMARK_ITEMS[2:8]))
    assert to_multiset(clean_df.collect()) == to_multiset(
        frame("documents", make_edge_case_documents()).collect()
    )


def test_no_documents_or_no_benchmark(spark, corpus):
    assert (
        queries.benchmark_contamination(
            spark, corpus(benchmark=BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = queries.benchmark_contamination(spark, corpus(documents=[(1, "text")]))
    assert values(result_df, "contaminated") == [False]
    assert BenchmarkIndex(BENCHMARK_ITEMS, LeakSearchConfig()).leaks(["", "?"]) == [
        [],
        [],
    ]


def test_word_hashes_are_consistent_and_do_not_collide():
    texts = [row[1] or "" for row in make_edge_case_documents()] + ["école, WORD-word"]
    tokenized = [tokenize_words(text) for text in texts]
    hashed = HashedWords(texts)
    assert hashed.counts.tolist() == list(map(len, tokenized))
    for prefix_length in (None, 3):
        stems = [word[:prefix_length] for words in tokenized for word in words]
        hashes = hashed.hashes(prefix_length).tolist()
        assert len(set(zip(stems, hashes))) == len(set(stems)) == len(set(hashes))
