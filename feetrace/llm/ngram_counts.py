"""Exact corpus counts for every n-gram of every document, without a global lookup table.

Documents are stored in chunks of about a million tokens. For one n-gram order at a time, each
chunk counts its n-grams locally and sends them, as sorted 64-bit hashes, to range-partitioned
shards. Each shard sums the counts and responds to each chunk with the totals, in request order.

A chunk requests each distinct n-gram only once, so frequent words do not create hot keys, and the
number of shards grows with the corpus. Each (chunk, shard) request is a single row, and rows are
written and read through one contiguous buffer, so even rows with few n-grams have little overhead.

The shard that owns a frequent word would still receive a request from every chunk. To limit this
fan-in, chunks are hashed into groups of bounded size ("teams"), each with its own shards. With
multiple teams, shards exchange subtotals before responding, so a task holds either one row per
chunk in a team or one row per team.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feetrace.llm.text import chain
from feetrace.llm.workers import (
    array_from_buffers,
    array_to_buffers,
    ship_library,
    text_batch_slices,
)
from feetrace.storage.scratch import pin_as_table

# Sentinel token hashes. The leading space distinguishes them from real words.
_START = xxh64_intdigest(b" start")
_END = xxh64_intdigest(b" end")
_HASH_DTYPE = np.dtype("<u8")
_CHUNKS_SCHEMA = "role int, tokens long, doc_ids array<long>, lengths binary, words binary, codes binary"
_REQUESTS_SCHEMA = "shard long, chunk long, role int, keys binary, counts binary"
_SUBTOTALS_SCHEMA = (
    "team int, shard long, slice long, keys binary, total binary, retained binary"
)
_TOTALS_SCHEMA = (
    "team int, shard long, slice long, types long, total binary, retained binary"
)
_RESPONSES_SCHEMA = "chunk long, shard long, types long, total binary, retained binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Role(IntEnum):
    """A document's role in the model. The training set is the retained and deleted documents."""

    UNSEEN = 0
    RETAINED = 1
    DELETED = 2


class Chunk:
    """A decoded row of `store_chunks`: each document's words followed by an end token."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.role = Role(row["role"][0].as_py())
        self.doc_ids = row["doc_ids"].flatten()
        self.lengths = decode_varints(row["lengths"])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._tokens = array_to_buffers(row["words"])[1].view(_HASH_DTYPE)[
            decode_varints(row["codes"])
        ]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. Documents are left-padded."""
        keys = lagged_tokens = self._tokens
        for _ in range(n - 1):
            lagged_tokens = self.previous(lagged_tokens, _START)
            keys = chain(keys, lagged_tokens)
        return keys

    def counts(self, n: int, responses: pa.Table, column: str) -> np.ndarray:
        """Look up each n-gram's `total` or `retained` count in this chunk's `responses`."""
        encoded = responses.filter(pc.equal(responses["n"], n)).sort_by("shard")[column]
        return decode_varints(encoded.combine_chunks()).astype(np.float64)[
            _dense_ranks(self.ngrams(n))
        ]


def encode_varints(values: np.ndarray, boundaries: Sequence[int] = (0, -1)) -> pa.Array:
    """Encode `values` as LEB128 varints, in one binary value per pair of adjacent `boundaries`."""
    values = values.astype(np.int64, copy=False)
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum(
        np.searchsorted(1 << np.arange(7, 63, 7), values, side="right") + 1,
        out=offsets[1:],
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.astype(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return array_from_buffers(pa.binary(), offsets.take(boundaries), data)


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode binary values produced by `encode_varints` into one flat array."""
    _, data = array_to_buffers(encoded)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset in range(1, widths.max()):
        pending = np.flatnonzero(widths > offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 127
    return values


def store_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Materialize the `doc_id`, `text` and `role` of `docs` as numbered, single-role chunks."""
    ship_library(docs.sparkSession)
    chunks = docs.select("doc_id", "text", "role").mapInArrow(
        partial(_split_into_chunks, chunk_bytes), _CHUNKS_SCHEMA
    )
    return pin_as_table(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def count_ngrams(chunks: DataFrame, n: int, teams: int, shards: int) -> DataFrame:
    """Count the n-grams of order `n` and return the shard responses for all `chunks`.

    Counts do not depend on the number of `teams` or of `shards` per team. The `types` column
    sums to the number of distinct n-grams in the training documents.
    """
    requests = (
        chunks.mapInArrow(partial(_build_count_requests, n, shards), _REQUESTS_SCHEMA)
        .withColumn("team", F.pmod(F.hash("chunk"), F.lit(teams)))
        .groupBy("team", "shard")
    )
    if teams == 1:
        responses = requests.applyInArrow(
            _build_single_team_responses, _RESPONSES_SCHEMA
        )
    else:
        subtotals = requests.applyInArrow(
            lambda shard_requests: _Shard(shard_requests).subtotals(teams * shards),
            _SUBTOTALS_SCHEMA,
        )
        totals = (
            subtotals.groupBy("slice")
            .applyInArrow(_sum_subtotals, _TOTALS_SCHEMA)
            .groupBy("team", "shard")
        )
        responses = requests.cogroup(totals).applyInArrow(
            _build_multi_team_responses, _RESPONSES_SCHEMA
        )
    with _eager_shuffle_cleanup(chunks.sparkSession):
        return pin_as_table(responses.withColumn("n", F.lit(n)))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a job's shuffle files as soon as its result is stored."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, using a third of the memory of `np.unique`."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int32)
    keys = keys[order]
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    return ranks


def _split_into_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role in Role:
            docs = batch.filter(pc.equal(batch["role"], role.value))
            yield from (
                _encode_chunk(docs[span])
                for span in text_batch_slices(docs["text"], chunk_bytes)
            )


def _encode_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(docs)
    )
    word_hashes = [
        *map(xxh64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        _END,
    ]
    codes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(counts), len(word_hashes) - 1
    )
    return pa.record_batch(
        {
            "role": docs["role"][:1],
            "tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "lengths": encode_varints(counts + 1),
            "words": [np.array(word_hashes, _HASH_DTYPE).tobytes()],
            "codes": encode_varints(codes),
        }
    )


def _build_count_requests(
    n: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        keys, counts = np.unique(Chunk(row).ngrams(n), return_counts=True)
        shard_ids, boundaries, partitioned_keys = _partition_by_range(keys, shards)
        requester = row.select(["chunk", "role"]).take(np.zeros_like(shard_ids))
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "chunk": requester["chunk"],
                "role": requester["role"],
                "keys": partitioned_keys,
                "counts": encode_varints(counts, boundaries),
            }
        )


def _partition_by_range(
    keys: np.ndarray, num_ranges: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split sorted `keys` into equal hash ranges; return non-empty ranges' ids, boundaries and keys."""
    range_ids = ((keys >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)
    boundaries = np.flatnonzero(np.diff(range_ids, prepend=-1, append=num_ranges))
    partitioned_keys = array_from_buffers(
        pa.binary(), boundaries * _HASH_DTYPE.itemsize, keys.astype(_HASH_DTYPE)
    )
    return range_ids[boundaries[:-1]], boundaries, partitioned_keys


class _FlattenedKeys:
    """A flattened `keys` column, with row boundaries (`edges`) and each key's dense `rank`."""

    def __init__(self, rows: pa.Table) -> None:
        offsets, data = array_to_buffers(rows["keys"].combine_chunks())
        self.rows = rows
        self.keys = data.view(_HASH_DTYPE)
        self.edges = offsets // _HASH_DTYPE.itemsize
        self.rank = _dense_ranks(self.keys)

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum `counts` by distinct key. `counts` must be aligned with the flattened keys."""
        sums = np.zeros(self.rank.max() + 1, np.int64)
        np.add.at(sums, self.rank, counts)
        return sums

    def in_first_row(self, value: int) -> np.ndarray:
        """Return a column with `value` in the first row and zeros elsewhere, so it is summed once."""
        return value * (np.arange(len(self.rows)) == 0)


class _Shard(_FlattenedKeys):
    """All count requests from one team's chunks for one hash range."""

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct key's counts in the team's training and retained documents."""
        roles = self._roles()
        counts = decode_varints(self.rows["counts"].combine_chunks())
        total = self.sums(counts * (roles != Role.UNSEEN))
        return total, self.sums(counts * (roles == Role.RETAINED))

    def subtotals(self, num_slices: int) -> pa.Table:
        """Return `own_counts` as one row per slice, with the hash space split into `num_slices`."""
        slice_ids, boundaries, keys = _partition_by_range(
            np.unique(self.keys), num_slices
        )
        total, retained = (
            encode_varints(counts, boundaries) for counts in self.own_counts()
        )
        team, shard = (
            self.rows.select(["team", "shard"]).take(np.zeros_like(slice_ids)).columns
        )
        id_columns = {"team": team, "shard": shard, "slice": slice_ids}
        return pa.table(
            id_columns | {"keys": keys, "total": total, "retained": retained}
        )

    def answers(
        self, total: np.ndarray, retained: np.ndarray, num_types: int
    ) -> pa.Table:
        """Build one response per request from per-key counts. Only deleted chunks need `retained`."""
        deleted_sizes = np.diff(self.edges) * (
            self.rows["role"].to_numpy() == Role.DELETED
        )
        retained_for_deleted = retained[self.rank[self._roles() == Role.DELETED]]
        return pa.table(
            {
                "chunk": self.rows["chunk"],
                "shard": self.rows["shard"],
                "types": self.in_first_row(num_types),
                "total": encode_varints(total[self.rank], self.edges),
                "retained": encode_varints(
                    retained_for_deleted, np.append(0, np.cumsum(deleted_sizes))
                ),
            }
        )

    def _roles(self) -> np.ndarray:
        return np.repeat(
            self.rows["role"].to_numpy().astype(np.int8), np.diff(self.edges)
        )


def _sum_subtotals(subtotals: pa.Table) -> pa.Table:
    """Replace each team's subtotals for one slice with the totals across all teams."""
    flat_keys = _FlattenedKeys(subtotals)
    total, retained = (
        flat_keys.sums(decode_varints(subtotals[name].combine_chunks()))
        for name in ("total", "retained")
    )
    return pa.table(
        {
            **{name: subtotals[name] for name in ("team", "shard", "slice")},
            "types": flat_keys.in_first_row(np.count_nonzero(total)),
            "total": encode_varints(total[flat_keys.rank], flat_keys.edges),
            "retained": encode_varints(retained[flat_keys.rank], flat_keys.edges),
        }
    )


def _build_single_team_responses(requests: pa.Table) -> pa.Table:
    shard = _Shard(requests)
    total, retained = shard.own_counts()
    return shard.answers(total, retained, np.count_nonzero(total))


def _build_multi_team_responses(requests: pa.Table, totals: pa.Table) -> pa.Table:
    totals = totals.sort_by("slice")
    total, retained = (
        decode_varints(totals[name].combine_chunks()) for name in ("total", "retained")
    )
    return _Shard(requests).answers(total, retained, pc.sum(totals["types"]).as_py())
