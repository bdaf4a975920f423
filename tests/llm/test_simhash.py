"""Test SimHash grouping and the Hamming search against a brute-force all-pairs comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feetrace.llm import pigeonhole, queries
from feetrace.llm.hamming import hamming_components, plan_search
from feetrace.llm.simhash import drop_near_duplicates
from feetrace.llm.text import WORD_PATTERN
from feetrace.llm.workers import ship_library
from tests.compare import to_multiset, values
from tests.llm.corpus import make_edge_case_documents, generate_text


def reference_fingerprint(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, distance):
    """Map each fingerprint to its connected component."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            g
            for g in groups
            if any(((value ^ v) % 2**64).bit_count() <= distance for v in g)
        ]
        groups = [g for g in groups if g not in adjacent] + [{value}.union(*adjacent)]
    return {value: group for group in groups for value in group}


def make_documents_with_duplicates():
    rows = []
    for seed in range(12):
        words = generate_text(seed, 400).split()
        for variant in range(6):
            rows.append(
                (
                    100 - len(rows),
                    " ".join(words).upper() if variant == 1 else " ".join(words),
                )
            )
            words[variant * 50] = "changed"
    return rows + make_edge_case_documents()


def test_groups_match_all_pairs_comparison(spark, corpus):
    rows = make_documents_with_duplicates()
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_components([value for _, value in fingerprints], 4)

    def expected_row(doc_id, value):
        members = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        ]
        return (
            doc_id,
            f"{value:016x}",
            min(set(members) - {None}, default=None),
            len(members),
        )

    result_df = queries.simhash_near_duplicates(spark, corpus(documents=rows))
    assert to_multiset(result_df.collect()) == to_multiset(
        expected_row(*pair) for pair in fingerprints
    )
    assert max(map(len, groups.values())) > 2


def test_deduplication_keeps_one_row_per_group(frame):
    text = generate_text(1, 80)
    docs_df = frame(
        "documents",
        [
            (3, text),
            (2, text.upper()),
            (2, text),
            (None, text),
            *make_edge_case_documents(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        None,
        2,
        901,
        904,
        905,
        906,
        907,
        908,
        909,
        909,
    ]


def skewed_fingerprints(spark):
    """Build fingerprints with long chains, a dense cluster and many values sharing high bits."""
    rng = random.Random(3)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [flip_bits(2**63 + 12345, rng.randint(0, 4), 12) for _ in range(300)]
    fingerprints += [rng.getrandbits(22) for _ in range(500)]
    for _ in range(20):
        fingerprints.append(rng.getrandbits(64))
        fingerprints.extend(
            flip_bits(fingerprints[-1], rng.choice([1, 3, 4, 4, 4, 5, 7]))
            for _ in range(25)
        )
    signed = sorted({(value + 2**63) % 2**64 - 2**63 for value in fingerprints})
    return signed, spark.createDataFrame(
        [[value] for value in signed], "fingerprint long"
    ).coalesce(2)


@pytest.mark.parametrize(
    "distance, tile_side", [(4, 2048), (4, 60), (1, 60), (0, 2048)]
)
def test_components_match_reference_regardless_of_tile_size(
    spark, configure, distance, tile_side
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    fingerprints, fingerprints_df = skewed_fingerprints(spark)
    roots = {
        value: min(group)
        for value, group in reference_components(fingerprints, distance).items()
    }
    actual = hamming_components(fingerprints_df, distance, tile_side).collect()
    assert to_multiset(actual) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_threshold_allocation_skips_skewed_bit_partition(spark):
    ship_library(spark)
    skewed_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "shiftleft(xxhash64(id), 22) AS fingerprint"
    )
    plan = plan_search(skewed_df, 50_000, distance=3)
    assert sorted(plan.parts[0]) == list(range(22))
    sample = np.array(values(skewed_df.limit(50), "fingerprint")).view(np.uint64)
    assert (
        pigeonhole.allocate_thresholds(plan.costs(sample)).T.tolist()
        == [[-1, 1, 1]] * 50
    )


def test_threshold_allocation_minimises_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for index, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda u: costs[range(3), u, index].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (3000, 64))
    bits[:, 5::6] = bits[:, [0]]
    partitions = pigeonhole.group_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert any({0, *range(5, 64, 6)} <= set(partition) for partition in partitions)


def test_no_documents(spark, corpus, frame):
    assert queries.simhash_near_duplicates(spark, corpus()).collect() == []
    assert drop_near_duplicates(frame("documents", [])).collect() == []
