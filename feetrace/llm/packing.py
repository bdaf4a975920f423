"""Pack tokenized documents into fixed-capacity training sequences.

Only documents longer than a sequence are split, which avoids unnecessary loss of context.
Full-length pieces are already sequences. The rest are hash-partitioned into fixed-size pools, and
each pool is packed by `bin_completion` in a task that reads only lengths. Every pool is a
representative sample of the corpus, so pooling costs about one extra sequence per pool.

Edge cases: null or empty text yields one piece containing the end token. Every row is packed, so
null ids and duplicate rows are preserved. Pieces of equal length are placed in row order. An empty
table yields no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feetrace.llm import bin_completion
from feetrace.llm.text import sanitize_text
from feetrace.llm.tokens import TOKEN_ID_DTYPE, load_encoder
from feetrace.llm.workers import (
    array_from_buffers,
    concat_ranges,
    ship_library,
    text_batch_slices,
)
from feetrace.operators.skew import get_shuffle_partitions
from feetrace.storage.scratch import pin_as_table

SEQUENCE_CAPACITY = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "number long, first long, at long"
# Larger batches have a smaller proportion of distinct words to encode.
_BYTES_PER_BATCH = 32 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces.

    Only a document's first piece may be shorter than `capacity`. Each row has the `doc_id`, the
    `piece` index, the `start` offset in the document, the `length`, and the token `ids` as
    little-endian uint32 values. Executors do not need access to `tokenizer_file`.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_split_batches, definition, capacity, end_id),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pool_size: int = 16_384,
    max_steps: int = 500_000,
) -> DataFrame:
    """Bin-pack `pieces` by `length`, adding a `sequence_id` and a gapless `offset` within it.

    Other columns are passed through. Each pool has about `pool_size` pieces, and its search stops
    after `max_steps` steps with the best packing found.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    ship_library(spark)
    length_error = F.raise_error(f"the length of a piece must be from 1 to {capacity}")
    validated_length = F.when(
        length.between(1, capacity), length.cast("long")
    ).otherwise(length_error)
    # Materialize the generated row ids so that they are stable across task retries.
    numbered_pieces = pin_as_table(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("number"),
            validated_length.alias("length"),
            F.struct("*").alias("row"),
        )
    )
    short_pieces = numbered_pieces.filter(length < capacity)
    num_pools = ceil(short_pieces.count() / pool_size) or 1
    placements = (
        short_pieces.select(
            "number", "length", F.pmod(F.hash("number"), F.lit(num_pools)).alias("pool")
        )
        .repartitionById(min(num_pools, get_shuffle_partitions(short_pieces)), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, max_steps), _PLACEMENTS_SCHEMA
        )
    )
    full_pieces = numbered_pieces.filter(length == capacity).select(
        "row", "number", F.lit(0)
    )
    packed = (
        short_pieces.join(placements, "number")
        .select("row", "first", "at")
        .union(full_pieces)
    )
    return packed.select(
        "row.*", F.col("first").alias("sequence_id"), F.col("at").alias("offset")
    )


def _tokenize_and_split_batches(
    definition: Broadcast[str],
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_batches = (
        batch[span]
        for batch in batches
        for span in text_batch_slices(batch["text"], _BYTES_PER_BATCH)
    )
    for docs in doc_batches:
        for span, ids, counts in load_encoder(definition.value).encode(docs["text"]):
            ids = np.insert(ids, np.cumsum(counts), end_id)
            num_full_pieces, remainders = np.divmod(counts.astype(np.int64), capacity)
            doc_index = np.repeat(np.arange(len(counts)), num_full_pieces + 1)
            piece_index = concat_ranges(0, num_full_pieces + 1)
            length = np.where(piece_index == 0, remainders[doc_index] + 1, capacity)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"][span].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": remainders[doc_index]
                    + 1
                    + piece_index * capacity
                    - length,
                    "length": length,
                    "ids": array_from_buffers(
                        pa.binary(),
                        TOKEN_ID_DTYPE.itemsize * np.cumsum([0, *length]),
                        ids,
                    ),
                }
            )


def _pack_pool(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack a pool, mapping each piece's `number` to its sequence's `first` piece and offset `at`."""
    pool = pool.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = bin_completion.pack_bins(pool["length"].to_pylist(), capacity, max_steps)
    lengths = np.array([length for items in bins for length in items])
    row_ids = np.empty(len(lengths), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = pool["number"].to_numpy()
    sizes = np.array([len(items) for items in bins])
    bin_starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "number": row_ids,
            "first": row_ids[bin_starts],
            "at": offsets - offsets[bin_starts],
        }
    )
