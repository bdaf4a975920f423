"""Benchmark decontamination: detect short benchmark items inside long documents.

A document leaks an item if it contains at least a threshold fraction of the item's distinct word
shingles, in any position and order. Case and punctuation are ignored.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even
when the item is fully contained. The search is therefore partitioned by size, following Zhu et al.,
"LSH Ensemble" (2016). Item sizes in a partition are within a factor of two, and for each partition
a document is split into windows as long as the largest item. A partition's size bounds give a lower
bound on the probability that one MinHash of a leaked item collides with that of some window, which
determines the number of hashes needed. Every candidate is verified against the actual words.

Edge cases: null or empty text leaks nothing, and an item without words never matches. An item
shorter than a shingle is matched as a whole. Items are deduplicated; documents are processed row by
row, so null ids and duplicate rows are preserved. Containment ties are broken by the lowest item
id. With an empty benchmark every document is clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.llm.rows import wrap_rows
from feetrace.llm.text import HashedWords, chain, mix64, tokenize_words, sanitize_text
from feetrace.llm.workers import map_texts, concat_ranges, batch_slices
from feetrace.storage.scratch import pin_as_table

_LEAKS_SPARK_TYPE = "array<struct<item_id: bigint, containment: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and search settings.

    `miss_chance` bounds the false negative rate of candidate generation. The benchmark is broadcast
    in blocks of about `block_bytes` of text; each additional block requires another pass.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_chance: float = 1e-6
    block_bytes: int = 16 << 20

    def hashes_needed(self, min_size: int, max_size: int) -> int:
        """Return the number of MinHashes for items with `min_size` to `max_size` distinct shingles.

        An item's lowest-hashing shingle is in the document with probability `min_containment`. It
        is then also the minimum of its window unless another shingle in the window hashes lower.
        """
        collision_prob = self.min_containment * min_size / (min_size + max_size)
        return ceil(log(self.miss_chance) / log(1 - collision_prob))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Flag whether each row of `docs` is `contaminated` by an item of `benchmark`.

    `leaks` lists every matching `item_id` with its exact `containment`, highest first.
    """
    df = _with_leaks(
        docs.select("doc_id", sanitize_text().alias("text")), benchmark, config
    )
    return df.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` that leak no item of `benchmark`, without shuffling documents."""
    return (
        _with_leaks(wrap_rows(docs), benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    df: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    spark = df.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_blocks = ceil(total_bytes / config.block_bytes)
    df = df.withColumn("leaks", F.array().cast(_LEAKS_SPARK_TYPE))
    for block in range(num_blocks):
        if block:
            # Materialize the previous pass so executors hold only one block in memory.
            df = pin_as_table(df)
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(list(map(tuple, block_items.collect())), config)
        )
        block_leaks = map_texts(
            spark,
            F.col("text"),
            partial(_find_leaks, index),
            _LEAKS_SPARK_TYPE,
            _CHARS_PER_BATCH,
        )
        df = df.withColumn("leaks", F.concat("leaks", block_leaks))
    sortable_leaks = F.transform(
        "leaks", lambda leak: F.struct(-leak["containment"], leak.alias("leak"))
    )
    return df.withColumn("leaks", F.sort_array(sortable_leaks)["leak"])


def _find_leaks(index: Broadcast[BenchmarkIndex], texts: pa.Array) -> pa.Array:
    return pa.array(index.value.leaks(texts.to_pylist()), _LEAKS_ARROW_TYPE)


class BenchmarkIndex:
    """A MinHash index of `(item_id, text)` benchmark items, partitioned by size."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], config: LeakSearchConfig
    ) -> None:
        self._min_containment = config.min_containment
        by_size = defaultdict(list)
        for item_id, text in items:
            if width := min(config.shingle_words, len(tokenize_words(text))):
                size = len(_shingles(text, width))
                by_size[width, size.bit_length()].append((item_id, text, size))
        self.partitions = [
            _SizePartition(group, width, config)
            for (width, _), group in by_size.items()
        ]

    def leaks(self, texts: Sequence[str]) -> list[list[tuple[int | None, float]]]:
        """Return the `(item_id, containment)` pairs of the items leaked by each text."""
        words = HashedWords(texts)
        widths = {partition.width for partition in self.partitions}
        hashes_by_width = {width: _shingle_hashes(words, width) for width in widths}
        candidates = defaultdict(list)
        for partition in self.partitions:
            for text_idx, item in partition.candidates(
                *hashes_by_width[partition.width]
            ):
                candidates[text_idx, partition.width].append(item)

        results: list[list[tuple[int | None, float]]] = [[] for _ in texts]
        for (text_idx, width), items in candidates.items():
            doc_shingles = _shingles(texts[text_idx], width)
            for item_id, text, size in items:
                containment = len(_shingles(text, width) & doc_shingles) / size
                if containment >= self._min_containment:
                    results[text_idx].append((item_id, containment))
        return results


class _SizePartition:
    """An index of similarly sized items, each an `(item_id, text, distinct shingle count)` tuple."""

    def __init__(
        self, items: list[tuple], width: int, config: LeakSearchConfig
    ) -> None:
        _, texts, sizes = zip(*items)
        self.items = items
        self.width = width
        self.window = max(sizes)
        num_hashes = config.hashes_needed(min(sizes), max(sizes))
        self._multipliers = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)

        signatures = []
        for batch_slice in batch_slices(
            np.array([len(text) for text in texts]), _CHARS_PER_BATCH
        ):
            shingles, counts = _shingle_hashes(HashedWords(texts[batch_slice]), width)
            signatures.append(self._min_hashes(shingles, np.cumsum(counts) - counts))
        values = np.concatenate(signatures, axis=1).ravel()
        order = np.argsort(values)
        self._values = values[order]
        self._owners = (order % len(items)).astype(np.int32)
        # Prefilter with a sparse bitmap so nearly all lookups skip the binary search.
        self._occupied = np.zeros(1 << min((64 * len(values)).bit_length(), 24), bool)
        self._occupied[self._slots(values)] = True

    def candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Return `(text index, item)` pairs where the item shares a MinHash with a text window."""
        window_counts = -(-counts // self.window)
        text_indices = np.repeat(np.arange(len(counts)), window_counts)
        starts = (np.cumsum(counts) - counts)[
            text_indices
        ] + self.window * concat_ranges(0, window_counts)
        values = self._min_hashes(shingles, starts)
        hash_indices, window_indices = np.nonzero(self._occupied[self._slots(values)])
        match_starts = np.searchsorted(
            self._values, values[hash_indices, window_indices]
        )
        match_counts = (
            np.searchsorted(
                self._values, values[hash_indices, window_indices], side="right"
            )
            - match_starts
        )
        matches = np.stack([text_indices[window_indices], match_starts, match_counts])[
            :, match_counts > 0
        ]
        items_by_text = defaultdict(set)
        for text_idx, start, count in set(zip(*matches.tolist())):
            items_by_text[text_idx].update(self._owners[start : start + count].tolist())
        return (
            (text_idx, self.items[i])
            for text_idx, item_indices in items_by_text.items()
            for i in item_indices
        )

    def _min_hashes(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return `[hash, segment]` MinHashes for the segments of `shingles` beginning at `starts`."""
        permuted = (shingles * multiplier for multiplier in self._multipliers)
        return np.stack([np.minimum.reduceat(hashes, starts) for hashes in permuted])

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.int64) >> 16) & (len(self._occupied) - 1)


def _shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = tokenize_words(text)
    return set(zip(*(words[offset:] for offset in range(width))))


def _shingle_hashes(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the shingle count of each text."""
    counts = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(np.cumsum(words.counts) - words.counts, counts)
    hashes = words.hashes()
    shingles = hashes[starts]
    for offset in range(1, width):
        shingles = chain(shingles, hashes[starts + offset])
    return shingles, counts
