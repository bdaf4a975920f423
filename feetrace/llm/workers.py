"""Utilities for operators that run Python code on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feetrace.storage.scratch import resolve_output_folder

_LIBRARY_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it is already deployed as an archive."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and _LIBRARY_DIR.is_dir():
            zip_path = resolve_output_folder(spark) / f"{_LIBRARY_DIR.name}-modules.zip"
            zip_path.write_bytes(_zipped_library())
            spark.sparkContext.addPyFile(zip_path.uri())
            _shipped_contexts.add(spark.sparkContext)


def _zipped_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Slice items into consecutive batches, each under `target_size` excluding its last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return `batch_slices` of about `target_bytes` each. `texts` must not contain nulls."""
    return batch_slices(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def array_from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    """Build an Arrow string or binary array from its `offsets` and `data` buffers."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's offsets and data buffers. Inverse of `array_from_buffers`."""
    if not len(values):
        return np.zeros(1, np.int32), np.empty(0, np.uint8)
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def map_texts(
    spark: SparkSession,
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Map each text to one value, running `func` as an Arrow UDF on about `batch_bytes` at a time."""
    ship_library(spark)

    def apply_in_batches(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[span]) for span in text_batch_slices(batch, batch_bytes)]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(apply_in_batches, result_type).asNondeterministic()(texts)
