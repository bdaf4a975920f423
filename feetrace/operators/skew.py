"""Skew-aware joins and fan-outs that stay parallel when one key holds a large share of the rows.

Hot keys are common in this data because of placeholder phones and the tracking id 'Unknown'.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Result = TypeVar("Result")

_SAMPLE_FRACTION = 0.001
_HOT_ROWS = 20_000
# Several salts per partition even out the hash distribution. The limits cap lookup row replication.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 2_048
_MAX_SALTED_KEYS = 500
_SMALL_SALT_COUNT = 256
# Maximum prefilter bitmap size in 64-bit words. Gives a 10% false positive rate at 7 million keys.
_SCREEN_WORDS = 2**20

_COPIES_PER_CHUNK = 2_000
# Sorting this many messages takes 100 to 300 MB per task, depending on their columns.
_ROWS_PER_TASK = 500_000


class Salt(NamedTuple):
    """Join salting config: a `hot` key predicate and the columns hashed to derive the salt."""

    hot: Column
    spread_by: Sequence[str]
    most_ways: int = _MAX_SALTS


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate the partitions needed to sort `rows` in memory, no fewer than the session setting.

    Triggers a count unless `row_count` is given.
    """
    row_count = rows.count() if row_count is None else row_count
    return max(get_shuffle_partitions(rows), ceil(row_count / _ROWS_PER_TASK))


def coalesce_by_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce `rows` to at most the partitions needed for `row_count` rows, without a shuffle."""
    return rows.coalesce(max(1, ceil(row_count / _ROWS_PER_TASK)))


def run_with_row_count(
    rows: DataFrame, action: Callable[[DataFrame], Result]
) -> tuple[Result, int]:
    """Run `action` on `rows` and return its result with the row count observed in the same pass.

    `action` must trigger a Spark action that reads each row once.
    """
    observation = Observation()
    result = action(rows.observe(observation, F.count("*").alias("rows")))
    try:
        return result, observation.get["rows"]
    except Py4JJavaError:
        # Spark drops the metrics of a stage with no output, such as a sample of a small input.
        return result, rows.count()


def salt_all(*spread_by: str) -> Salt:
    """Build a `Salt` that treats all keys as hot, for a few large keys (services, connections)."""
    return Salt(F.lit(True), spread_by, _SMALL_SALT_COUNT)


def find_salt(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    add_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> Salt:
    """Build a `Salt` for the hot keys found in a sample of `rows`.

    Sampling affects only partitioning, never results: a hot key that it misses is joined unsalted.
    `add_keys` derives key columns that are not yet present in `rows`.
    """
    return Salt(
        F.xxhash64(*keys).isin(_collect_top_key_hashes(rows, keys, add_keys)), spread_by
    )


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> Column:
    """Build a predicate for the hot keys in a sample. It matches all keys if the key limit is hit.

    Pass a `sample` already selected with `sample_predicate` to avoid rescanning `rows`.
    """
    hot_key_hashes = _collect_top_key_hashes(
        rows, keys, None if sample is None else lambda _: sample
    )
    return F.xxhash64(*keys).isin(hot_key_hashes) | F.lit(
        len(hot_key_hashes) == _MAX_SALTED_KEYS
    )


def sample_predicate() -> Column:
    """Build a predicate that samples rows at the hot key detection rate during an existing scan."""
    return F.rand(seed=0) < _SAMPLE_FRACTION


def _collect_top_key_hashes(
    rows: DataFrame,
    keys: Sequence[str],
    add_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> list[int]:
    sample = rows.sample(_SAMPLE_FRACTION, seed=0)
    top_key_counts = (
        (add_keys(sample) if add_keys else sample)
        .groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") >= _HOT_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    return [key_hash for key_hash, _ in top_key_counts]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt: Salt | None = None,
    nulls_match: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` table that has one or a few rows per key.

    With a `salt`, hot key rows are distributed across all tasks and their lookup rows are
    replicated for each salt value. Remaining skew is handled by adaptive query execution (AQE),
    which requires both sides to come directly from a shuffle. A lookup just aggregated on `keys`
    would keep its partitioning, so a hash of the keys is added as an extra join key. This also lets
    the sort compare numbers instead of strings. Spark still broadcasts a small enough lookup.

    If `tasks` exceeds the session's shuffle partitions, a shuffle join uses that many partitions.
    In that case, only salting splits hot keys.
    """
    if salt is not None:
        num_salts = min(
            _SALTS_PER_PARTITION * get_shuffle_partitions(rows), salt.most_ways
        )
        salts_per_key = F.when(salt.hot, num_salts).otherwise(1)
        rows = rows.withColumn("salt", F.pmod(F.hash(*salt.spread_by), salts_per_key))
        lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        keys = [*keys, "salt"]
    extra_keys = {"key_hash": F.xxhash64(*keys)}
    if nulls_match:
        extra_keys["whole_key"] = F.struct(*keys)
    rows = rows.withColumns(extra_keys)
    lookup = lookup.withColumns(extra_keys)
    if nulls_match:
        lookup, keys = lookup.drop(*keys), []
    if tasks > get_shuffle_partitions(rows):
        # Spark shuffles `rows` to match this partitioning, unless it can broadcast the lookup.
        lookup = lookup.repartition(tasks, *extra_keys, *keys)
    return rows.join(lookup, [*extra_keys, *keys], how).drop(*extra_keys, "salt")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the `rows` whose key is in `keys_df`, plus false positives, without shuffling `rows`.

    Broadcasts a bounded-size bitmap of the key hashes (a single-hash Bloom filter). The false
    positive rate grows with the number of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SCREEN_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(bit_mask).alias("screen_bits")
    )
    is_set = (word_index == F.col("screen_word")) & (
        bit_mask.bitwiseAND(F.col("screen_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def repeat_rows(rows: DataFrame, count_col: str, spread_by: Sequence[str]) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, which must be at least 1.

    Large counts are split into chunks and repartitioned across all tasks before being exploded.
    `spread_by` lists columns that uniquely identify a row.
    """
    count = F.col(count_col)
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    return (
        rows.withColumn("done", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .repartition(get_shuffle_partitions(rows), *spread_by, "done")
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least(chunk_size, count - F.col("done")))),
        )
        .drop(count_col, "done", "copy")
    )
