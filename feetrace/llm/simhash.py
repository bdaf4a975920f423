"""Near-duplicate detection with SimHash.

A fingerprint bit is set if it is set in over half of the document's word shingle hashes. Documents
whose fingerprints are within a small Hamming distance are linked, and each connected component is a
group. Fingerprints are deduplicated before the search, so exact duplicates add no search cost. The
search itself, in `hamming` and `pigeonhole`, has no false negatives.

Edge cases: a text that is null or has no words gets fingerprint zero and is matched like any other.
A text shorter than a shingle is a single shingle. There is one output row per input row, so
duplicate rows are preserved. Null ids never identify a group: a group with only null ids has a null
`component_id`. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feetrace.llm.hamming import hamming_components
from feetrace.llm.pigeonhole import FINGERPRINT_BITS, bit_matrix
from feetrace.llm.rows import wrap_rows, row_key
from feetrace.llm.text import sanitize_text
from feetrace.llm.workers import map_texts
from feetrace.operators.skew import find_salt, join_lookup
from feetrace.storage.scratch import pin_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of UTF-8 `text`, lowercasing A-Z and counting repeat shingles."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_votes += 2 * bit_matrix(batch).sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0, bitorder="little"), "little")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the signed `fingerprint` and near-duplicate group of each row in `docs`.

    `component_id` is the smallest `doc_id` in the group and `component_size` is its row count.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("name"), sanitize_text().alias("text")
    )
    fingerprints = _compute_fingerprints(texts, shingle_words)
    components = _group_fingerprints(fingerprints, max_distance)
    component_stats = components.groupBy("root").agg(
        F.min("name").alias("component_id"), F.sum("rows").alias("component_size")
    )
    component_lookup = join_lookup(
        components.select("fingerprint", "root"),
        component_stats,
        ["root"],
        salt=find_salt(components, ["root"], spread_by=["fingerprint"]),
    )
    salt = find_salt(fingerprints, ["fingerprint"], spread_by=["name"])
    return join_lookup(
        fingerprints, component_lookup, ["fingerprint"], salt=salt
    ).select(
        F.col("name").alias("doc_id"), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: the smallest `doc_id`, with ties broken by content hash."""
    keyed_rows = wrap_rows(docs, row_key(docs).alias("name"))
    components = _group_fingerprints(
        _compute_fingerprints(keyed_rows, shingle_words), max_distance
    )
    canonical_keys = components.groupBy("root").agg(F.min("name").alias("name"))
    distinct_rows = keyed_rows.select("name", "row").dropDuplicates(["name"])
    return distinct_rows.join(canonical_keys.select("name"), "name").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    fingerprint_col = map_texts(
        docs.sparkSession, F.col("text").cast("binary"), fingerprint_batch, "long"
    )
    return pin_as_table(docs.select("name", fingerprint_col.alias("fingerprint")))


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's minimum `name`, count of `rows` and component `root`."""
    distinct_fingerprints = pin_as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("name").alias("name"), F.count("*").alias("rows")
        )
    )
    roots = hamming_components(distinct_fingerprints, max_distance)
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    return pin_as_table(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
