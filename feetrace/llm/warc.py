"""Write pages to compressed WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning. Records are globally sorted
by URL, with shard boundaries chosen by hash-based sampling. Payloads are deduplicated: the page
with the smallest id stores the payload, and the others become revisit records.

Each task writes to a temporary file and renames it to a name containing its digest, so duplicate
or failed task attempts are safe. Publishing the manifest commits the archive, and readers open
only the files listed in the manifest.

Edge cases: null html becomes an empty payload. Null or malformed URLs and null ids round-trip
unchanged. Null ids sort last, and ties on id are broken by URL. Every row produces a record, and
at most one of a set of duplicate rows is the response. Empty input produces an empty manifest.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count, groupby
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.llm.text import sanitize_text
from feetrace.llm.warc_records import (
    PageRef,
    Record,
    build_info_record,
    build_page_record,
    read_records,
)
from feetrace.llm.workers import map_texts, ship_library, text_batch_slices
from feetrace.operators.skew import find_salt, join_lookup
from feetrace.storage.paths import Folder, SharedPath
from feetrace.storage.publishing import publish, read_published
from feetrace.storage.scratch import pin_as_table

_MANIFEST_SCHEMA = "file string, bytes long, sha256 string, records long, first_url string, last_url string"
_RECORD_TYPES = ("long", "string", "string", "binary", "long", "string", "long")
_BYTES_PER_BATCH = 4 << 20
_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class ArchiveConfig:
    """Sharding and record settings for an archive.

    A shard is the URL range written by one task, about `shard_bytes` uncompressed. Shards grow
    larger once `max_shards` is reached. Files roll over at `file_bytes`. Payloads smaller than
    `min_revisit_bytes` are not deduplicated, since a revisit record would save no space.
    """

    shard_bytes: int = 32 << 20
    max_shards: int = 20_000
    file_bytes: int = 1 << 30
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: Folder, layout: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Archive the `page_id`, `url` and `html` of `pages` in `folder`, and return the manifest.

    Payloads are shuffled only once. Duplicates are identified from digests alone, and each is
    flagged by a revisit marker row that sorts immediately before the page's own row.
    """
    spark = pages.sparkSession
    root = SharedPath(pages.sparkSession, folder)
    ship_library(spark)
    row_hash = F.xxhash64(F.isnull("url"), "page_id", "payload").cast("string")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("key", F.concat_ws("\0", "url", row_hash))
    payload_metadata = {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    index = pin_as_table(records.withColumns(payload_metadata).drop("payload"))
    num_shards, shard_id = _assign_shards(index, layout)
    manifest = (
        records.unionByName(_find_revisits(index, layout), allowMissingColumns=True)
        .withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "key", F.isnull("original"))
        .mapInArrow(partial(_write_shards, root.uri(), layout), _MANIFEST_SCHEMA)
    )
    return publish(manifest, root, "manifest")


def read_warc(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the archive in `folder`, returning one row per page with the fields of `Record`.

    The read fails if any file is missing, truncated or corrupt.
    """
    ship_library(spark)
    root = SharedPath(spark, folder)
    manifest = read_published(root / "manifest").select("file", "records")
    schema = ", ".join(map(" ".join, zip(Record._fields, _RECORD_TYPES)))
    partitioned_files = manifest.repartitionByRange(manifest.count() or 1, "file")
    return partitioned_files.mapInArrow(partial(_read_files, root.uri()), schema)


def _find_revisits(index: DataFrame, layout: ArchiveConfig) -> DataFrame:
    """Return a marker row per duplicate page: its `key` and the `original` storing its payload."""
    sort_key = F.struct(F.isnull("page_id"), "page_id", "url", "key")
    eligible = index.filter(F.col("size") >= layout.min_revisit_bytes)
    by_digest = eligible.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("pages")
    )
    salt = find_salt(eligible, ["digest"], spread_by=["key"])
    return (
        join_lookup(
            eligible, by_digest.filter(F.col("pages") > 1), ["digest"], "inner", salt
        )
        .filter(F.col("key") != F.col("first.key"))
        .select("key", F.struct("first.page_id", "first.url").alias("original"))
        .withColumn("payload", F.lit(b""))
    )


def _assign_shards(index: DataFrame, layout: ArchiveConfig) -> tuple[int, Column]:
    """Range-partition the keys, returning the shard count and a shard id column.

    Spark's built-in range partitioning samples randomly. Sampling by key hash, weighted by record
    size, gives balanced shards that are identical across runs.
    """
    record_bytes = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    target_shards = min(ceil(total_bytes / layout.shard_bytes), layout.max_shards)
    sample_hash = F.pmod(
        F.xxhash64("key"),
        F.lit(ceil(total_bytes / (target_shards * _SAMPLES_PER_SHARD))),
    )
    sampled_keys = sorted(
        key
        for [key] in index.filter(sample_hash < record_bytes)
        .select("key")
        .distinct()
        .collect()
    )
    boundary_indices = sorted(
        {len(sampled_keys) * i // target_shards for i in range(target_shards)} - {0}
    )
    boundaries = index.sparkSession.sparkContext.broadcast(
        np.array(sampled_keys, object)[boundary_indices]
    )

    def lookup_shard_ids(keys: pa.Array) -> pa.Array:
        shard_ids = np.searchsorted(
            boundaries.value, keys.to_numpy(zero_copy_only=False), side="right"
        )
        return pa.array(shard_ids, pa.int32())

    return len(boundary_indices) + 1, map_texts(
        index.sparkSession, F.col("key"), lookup_shard_ids, "int"
    )


def _write_shards(
    uri: str, layout: ArchiveConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[span]
        for batch in batches
        for span in text_batch_slices(batch["payload"], _BYTES_PER_BATCH)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
        for entry in _write_files(uri, shard_id, _members(shard_rows, layout), layout):
            yield pa.RecordBatch.from_pylist([entry])


def _members(
    rows: Iterable[dict], layout: ArchiveConfig
) -> Iterator[tuple[str, bytes]]:
    """Yield each page's URL and compressed record from sorted page and revisit marker rows."""
    for _, key_rows in groupby(rows, itemgetter("key")):
        original, copy_counter = None, count()
        for row in key_rows:
            if row["original"]:
                original = PageRef(**row["original"])
                continue
            page = PageRef(row["page_id"], row["url"])
            payload = row["payload"]
            yield page.url or "", build_page_record(
                page, payload, layout.date, original, next(copy_counter)
            )
            if not original and len(payload) >= layout.min_revisit_bytes:
                original = page


def _write_files(
    uri: str, shard_id: int, members: Iterator[tuple[str, bytes]], layout: ArchiveConfig
) -> Iterator[dict]:
    """Write one shard and yield a manifest entry for each file."""
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(f"{folder}/_open")
    for file_index, (first_url, member) in enumerate(members):
        temp_path = f"{folder}/_open/{uuid4().hex}"
        first_chunk = (
            build_info_record(sha256(member).hexdigest(), layout.date) + member
        )
        digest = sha256(first_chunk)
        record_count = 1
        last_url = first_url
        with file_system.open_output_stream(
            temp_path, buffer_size=_BYTES_PER_BATCH
        ) as stream:
            bytes_written = stream.write(first_chunk)
            while bytes_written < layout.file_bytes and (
                next_member := next(members, None)
            ):
                last_url, member = next_member
                bytes_written, record_count = (
                    bytes_written + stream.write(member),
                    record_count + 1,
                )
                digest.update(member)
        file_name = (
            f"part-{shard_id:05d}-{file_index:05d}-{digest.hexdigest()[:16]}.warc.gz"
        )
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield {
            "file": file_name,
            "bytes": bytes_written,
            "sha256": digest.hexdigest(),
            "records": record_count,
            "first_url": first_url,
            "last_url": last_url,
        }


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, buffered_bytes, record_count = [], 0, 0
        with file_system.open_input_stream(
            f"{folder}/{entry['file']}", "gzip"
        ) as stream:
            for record in read_records(io.BufferedReader(stream, _BYTES_PER_BATCH)):
                buffer.append(record)
                buffered_bytes, record_count = (
                    buffered_bytes + record.payload_bytes + _HEADER_BYTES,
                    record_count + 1,
                )
                if (
                    buffered_bytes >= _BYTES_PER_BATCH
                    or record_count == entry["records"]
                ):
                    yield _to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {record_count} of its {entry['records']} records"
            )


def _to_record_batch(records: list[Record]) -> pa.RecordBatch:
    arrow_types = (
        "int64" if spark_type == "long" else spark_type for spark_type in _RECORD_TYPES
    )
    return pa.record_batch(
        list(map(pa.array, zip(*records), arrow_types)), Record._fields
    )
