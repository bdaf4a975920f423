"""Window operations over ordered series that may be too large for a single task.

A window partitioned by the series key would send all of a placeholder phone's messages to one task.
Instead, rows are range-partitioned into roughly equal ranges, regardless of series boundaries. Each
block within a range is processed independently, and only boundary rows are combined across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feetrace.operators.skew import detect_hot_keys, get_shuffle_partitions
from feetrace.storage.scratch import materialize, pin_as_table

# Hash the series in each range into this many blocks so that each block's window fits in memory.
_BLOCKS_PER_RANGE = 2_048

_AGGREGATE_COMBINERS = {F.min: F.least, F.max: F.greatest}


class DeduplicationSpec(NamedTuple):
    """How to deduplicate a series: group by `identity` and apply the `merged` aggregates.

    The aggregates must be idempotent (e.g. min), since they may be applied to their own output.
    """

    identity: str
    merged: Sequence[Column]


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    dedup_spec: DeduplicationSpec | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with a `block` id, and a per-block window sorted by series, then `order_by`.

    Within a series, block ids increase with `order_by`. A series split across ranges ends one block
    and starts another. Range boundaries are sampled and vary between evaluations, so materialize
    anything derived from the blocks before reusing it.

    Use `dedup_spec` for rows read directly from a table, which are cheap to rescan. Only hot series
    are then deduplicated up front and range-partitioned; the rest are shuffled once and
    deduplicated within their block.
    """
    sort_cols = ["series_hash", *keys, *order_by]
    num_ranges = get_shuffle_partitions(df)
    hashed = df.withColumn("series_hash", F.xxhash64(*keys))

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod("series_hash", F.lit(num_buckets)).cast("int")

    def range_partition(input_df: DataFrame) -> DataFrame:
        block_id = hash_bucket(_BLOCKS_PER_RANGE) * num_ranges + F.spark_partition_id()
        return input_df.repartitionByRange(num_ranges, *sort_cols).withColumn(
            "block", block_id
        )

    # Partition by id to give each range its own task; hashing could put two in the same partition.
    if dedup_spec is None:
        blocks = range_partition(hashed).repartitionById(num_ranges, "block")
    else:
        is_hot = detect_hot_keys(df, keys)
        num_range_blocks = _BLOCKS_PER_RANGE * num_ranges
        dedup_keys = ["series_hash", *keys, dedup_spec.identity]
        non_hot_rows = hashed.filter(~is_hot).withColumn(
            "block", num_range_blocks + hash_bucket(num_range_blocks)
        )
        blocks = (
            range_partition(
                hashed.filter(is_hot).groupBy(dedup_keys).agg(*dedup_spec.merged)
            )
            .unionByName(non_hot_rows, allowMissingColumns=True)
            .repartitionById(num_ranges, "block")
            .groupBy("block", *dedup_keys)
            .agg(*dedup_spec.merged)
        )
    return blocks, Window.partitionBy("block").orderBy(*sort_cols)


def is_same_series(keys: Sequence[str], window: WindowSpec, offset: int) -> Column:
    """Check if the row at `offset` in `window` belongs to the same series as the current row."""
    series = F.struct(*keys)
    return F.lead(series, offset).over(window).eqNullSafe(series)


def find_adjacent_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    dedup_spec: DeduplicationSpec | None = None,
) -> DataFrame:
    """Pair each row with the previous row in its series and keep those that satisfy `condition`.

    The previous row's `order_by` columns are added as `previous_<name>`. The `order_by` columns
    must be non-null and uniquely identify a row within its series after deduplication.
    """
    blocks, block_window = assign_blocks(df, keys, order_by, dedup_spec)
    has_previous = is_same_series(keys, block_window, -1)
    lag_cols = {
        f"previous_{name}": F.when(has_previous, F.lag(name).over(block_window))
        for name in order_by
    }
    is_boundary = F.col("opens_block") | F.col("closes_block")
    candidates = materialize(
        blocks.withColumns(lag_cols | _block_boundary_flags(block_window)).filter(
            condition | is_boundary
        )
    )

    series_window = Window.partitionBy(*keys).orderBy(*order_by)
    cross_block_pairs = (
        candidates.filter(is_boundary)
        .withColumns(
            {f"previous_{name}": F.lag(name).over(series_window) for name in order_by}
        )
        .filter("opens_block")
    )
    pairs = candidates.filter(~F.col("opens_block")).unionByName(cross_block_pairs)
    return pairs.filter(condition).select(*df.columns, *lag_cols)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace columns with their running `F.min` or `F.max` per series, including the current row.

    Applied to the union of two tables, this acts as an as-of join without generating row pairs.
    `order_by` must uniquely identify a row within its series.
    """
    blocks, block_window = assign_blocks(df, keys, order_by)
    series_window = Window.partitionBy("block", "series_hash", *keys).orderBy(*order_by)
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_aggs = {
        name: agg_func(name).over(running_window)
        for name, agg_func in aggregates.items()
    }
    partial_results = pin_as_table(
        blocks.withColumns(block_aggs | _block_boundary_flags(block_window))
    ).withColumn("series", F.struct(*keys))

    preceding_blocks = (
        Window.partitionBy("series")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carryover_aggs = (
        agg_func(name).over(preceding_blocks).alias(name)
        for name, agg_func in aggregates.items()
    )
    carryover = (
        partial_results.filter(F.col("opens_block") | F.col("closes_block"))
        .withColumn("carried", F.struct(*carryover_aggs))
        .withColumn("was_cut", F.count("*").over(preceding_blocks) > 0)
        .filter(F.col("opens_block") & F.col("was_cut"))
        .select("block", "series", "carried")
    )
    final_aggs = {
        name: _AGGREGATE_COMBINERS[agg_func](name, f"carried.{name}")
        for name, agg_func in aggregates.items()
    }
    # Safe to broadcast: at most one row per range boundary, so fewer rows than shuffle partitions.
    joined = partial_results.join(F.broadcast(carryover), ["block", "series"], "left")
    return joined.withColumns(final_aggs).select(*df.columns)


def _block_boundary_flags(window: WindowSpec) -> dict[str, Column]:
    return {
        "opens_block": F.lag("block").over(window).isNull(),
        "closes_block": F.lead("block").over(window).isNull(),
    }
