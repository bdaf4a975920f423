"""Test sequence packing against the reference tokenizer, and bin completion against brute force."""

import os
import random
import zlib
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feetrace.llm import bin_completion, packing, queries
from feetrace.llm.tokens import Encoder
from tests.compare import to_multiset
from tests.llm.corpus import make_edge_case_documents, generate_text

# Fragments whose token boundaries may depend on the adjacent text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　à's1.🙂\x00",
    "<|endoftext|>",
    " the",
]


@cache
def tokenizers(name):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(definition), Encoder(definition)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    reference_tokenizer, encoder = tokenizers(name)
    [(_, ids, counts)] = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def optimal_bin_count(sizes, capacity):
    @cache
    def search(item_index, loads):
        if item_index == len(sizes):
            return len(loads)
        candidates = [
            (*loads[:n], load + sizes[item_index], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            search(item_index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def test_bin_completion_finds_optimum_missed_by_best_fit():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 6]), rng.choice([13, 13, 30])) for _ in range(10)
        ]
        bins = bin_completion.pack_bins(sizes, 30, steps=10**6)
        assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 30
        assert (
            bin_completion.lower_bound(sizes, 30)
            <= len(bins)
            == optimal_bin_count(sizes, 30)
        )
        improved_count += len(bins) < len(bin_completion.best_fit(sizes, 30))
    assert improved_count > 5


@pytest.mark.parametrize("steps", [0, 50, 5000])
def test_packs_all_items_when_step_limit_is_reached(steps):
    sizes = [*random.Random(1).choices(range(400, 1000), k=900), *[1] * 3000]
    bins = bin_completion.pack_bins(sizes, 2048, steps)
    assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(bin_completion.best_fit(sizes, 2048))


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= capacity
    return len(sequences)


def test_packing_preserves_all_tokens(spark, corpus, frame):
    rows = [
        (n, generate_text(n, 7 * n)) for n in range(90)
    ] + make_edge_case_documents()
    rows += [
        (100 + n, " a" * word_count)
        for n, word_count in enumerate([2046, 2047, 2048, 4095])
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizers(queries.TOKENIZER_NAME)[0].encode(text or "").ids, 0]
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append((doc_id, piece, start, end - start, checksum))

    actual = queries.packed_sequences(spark, corpus(documents=rows)).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert count_sequences(actual, 2048) == bin_completion.lower_bound(
        [row[3] for row in expected], 2048
    )
    rows_with_ids = queries.pack_documents(frame("documents", rows)).collect()
    assert to_multiset(
        (*row[:4], zlib.crc32(row.ids)) for row in rows_with_ids
    ) == to_multiset(expected)


def test_each_pool_adds_at_most_one_extra_sequence(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS number", "pmod(hash(id), 60) + 1 AS length", "0 AS offset"
    )
    actual = packing.pack_pieces(pieces_df, capacity=100, pool_size=500).collect()
    assert sorted(row.number for row in actual) == list(range(3000))
    assert count_sequences(actual, 100) <= sum(row.length for row in actual) / 100 + 6
    with pytest.raises(Exception, match="must be from 1 to 50"):
        packing.pack_pieces(pieces_df, capacity=50)


def test_no_documents(spark, corpus):
    assert queries.packed_sequences(spark, corpus()).collect() == []
