"""Find connected components of 64-bit fingerprints within a Hamming distance threshold.

Each fingerprint is indexed in one bucket per part of a `SearchPlan`, and probes the buckets within
its thresholds. A single shuffle co-locates probes and members. Skewed buckets are split into a grid
of tiles that go to different tasks. Each task emits only a spanning forest of its verified edges,
so a dense cluster never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.llm import pigeonhole
from feetrace.llm.pigeonhole import FINGERPRINT_BITS, SEGMENT_BITS, SearchPlan
from feetrace.llm.workers import concat_ranges, batch_slices, ship_library
from feetrace.operators.components import find_connected_components
from feetrace.storage.scratch import pin_as_table

_PAIRS_PER_BATCH = 1 << 19


def hamming_components(
    fingerprints: DataFrame, distance: int, tile_side: int = 2048
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the lowest fingerprint in its component.

    `fingerprints` must be distinct, and cheap to read several times. A tile has about `tile_side`
    members.
    """
    ship_library(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    if not count:
        return fingerprints.withColumn("root", F.col("fingerprint"))
    plan = plan_search(fingerprints, count, distance)
    # The sort order is total, so a retried task deterministically rebuilds the same forest.
    edges = (
        _tiled_entries(fingerprints, plan, tile_side)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "is_probe", "fingerprint")
        .mapInArrow(partial(_verify_candidates, distance), "node long, parent long")
    )
    roots = find_connected_components(edges.distinct(), within=[])
    return roots.select(
        F.col("node").alias("fingerprint"), F.col("parent").alias("root")
    )


def plan_search(fingerprints: DataFrame, count: int, distance: int) -> SearchPlan:
    """Fit a plan to all `count` fingerprints, collecting only fixed-size aggregates."""

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = pigeonhole.bit_matrix(values).astype(np.float64)
        return bits.T @ bits

    cooccurrence = _sum_over_batches(fingerprints, count_bit_pairs).reshape(
        FINGERPRINT_BITS, FINGERPRINT_BITS
    )
    parts = pigeonhole.group_bits(
        cooccurrence, count, pigeonhole.choose_part_count(count, distance)
    )

    def build_histograms(values: np.ndarray) -> np.ndarray:
        segments = (
            bits for part in parts for bits in pigeonhole.split_into_segments(part)
        )
        projections = (pigeonhole.project_bits(values, bits) for bits in segments)
        return np.stack(
            [
                np.bincount(projection, minlength=1 << SEGMENT_BITS)
                for projection in projections
            ]
        )

    counts = _sum_over_batches(fingerprints, build_histograms).reshape(
        -1, 1 << SEGMENT_BITS
    )
    return SearchPlan(distance, parts, counts)


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _sum_over_batches(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of `count_fn` over all batches of fingerprints."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(count_fn(_unsigned_fingerprints(batch)) for batch in batches)
        ).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(len(total)), "amount": total})

    by_cell = fingerprints.mapInArrow(sum_partition, "cell long, amount long").groupBy(
        "cell"
    )
    return np.array([amount for _, amount in sorted(by_cell.sum("amount").collect())])


def _tiled_entries(
    fingerprints: DataFrame, plan: SearchPlan, tile_side: int
) -> DataFrame:
    """Assign entries to buckets and tiles so each member-probe pair in a bucket shares one tile."""

    def build_entries(probing: bool) -> DataFrame:
        schema = "bucket long, fingerprint long, is_probe boolean"
        return fingerprints.mapInArrow(
            partial(_generate_bucket_entries, plan, probing), schema
        )

    skewed_buckets = pin_as_table(
        build_entries(probing=False)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_side).alias("side"))
        .filter(F.col("side") > 1)
    )
    grid_size = F.coalesce("side", F.lit(1))
    replica = F.col("other")
    salt = F.pmod(F.xxhash64("fingerprint"), grid_size)
    tile = F.when(F.col("is_probe"), salt * grid_size + replica).otherwise(
        replica * grid_size + salt
    )
    return (
        build_entries(probing=True)
        .join(skewed_buckets, "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), grid_size - 1)))
        .select("bucket", tile.alias("tile"), "is_probe", "fingerprint")
    )


def _generate_bucket_entries(
    plan: SearchPlan, probing: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        buckets: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [buckets, values.view(np.int64), np.full(len(values), is_probe)]
        return pa.record_batch(columns, ["bucket", "fingerprint", "is_probe"])

    for values in map(_unsigned_fingerprints, batches):
        for part in range(len(plan.parts)):
            yield build_batch(plan.buckets(values, part), values, False)
        if probing:
            yield from (build_batch(*probes, True) for probes in plan.probes(values))


def _verify_candidates(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's members, which must directly precede the tile's probes."""
    carryover: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        bucket, tile, is_probe, _ = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        group_ids = np.cumsum(
            (np.diff(bucket, prepend=-1) != 0) | (np.diff(tile, prepend=-1) != 0)
        )
        carryover = [batch.filter((group_ids == group_ids[-1]) & ~is_probe)]

        member_counts = np.bincount(group_ids[~is_probe], minlength=group_ids[-1] + 1)
        probes = np.flatnonzero(is_probe & (member_counts[group_ids] > 0))
        starts = np.searchsorted(group_ids, group_ids[probes])
        sizes = member_counts[group_ids[probes]]
        values = _unsigned_fingerprints(batch)
        nodes, node_indices = np.unique(values.view(np.int64), return_inverse=True)
        parents = np.arange(len(nodes))
        for batch_slice in batch_slices(sizes, _PAIRS_PER_BATCH):
            left = np.repeat(probes[batch_slice], sizes[batch_slice])
            right = concat_ranges(starts[batch_slice], sizes[batch_slice])
            is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
            parents = _union_components(
                parents, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_non_root = nodes != nodes[parents]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "parent": nodes[parents[is_non_root]]}
        )


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair in a union-find forest where every node points to its component's minimum."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
