"""Publish results to stable paths that any tool can read.

Results are written to a staging folder and then moved into place, so readers never see partial
output and a failed write leaves the previous version intact. The previous version is first moved
to `_replaced` as an audit trail of earlier deliveries. Hive-style readers skip these folders.

A crash between the two moves loses no data: the complete output remains in `_incoming`, where this
library's readers find it, and the next publish under that name completes the pending move first.
This requires atomic directory renames, which HDFS supports and plain S3 does not.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feetrace.storage.paths import SharedPath, folder_name_expr

_log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_INCOMING = "_incoming"


def new_staging_path(root: SharedPath) -> SharedPath:
    """Return a unique staging path under `root` that is hidden from readers of `root`."""
    return root / "_drafts" / uuid4().hex


def promote_staged_folder(
    staging_path: SharedPath, root: SharedPath, name: str
) -> SharedPath:
    """Move a fully written `staging_path` to `root/name`, archiving the entire previous version."""
    target = root / name
    incoming = root / _INCOMING / name

    def commit_incoming() -> None:
        if target.exists():
            archive = root / "_replaced" / name
            versions = [int(child) for child in archive.children() if child.isdigit()]
            target.move_to(archive / str(max(versions, default=0) + 1))
        incoming.move_to(target)

    if incoming.exists():
        commit_incoming()
    staging_path.move_to(incoming)
    commit_incoming()
    _log.info("published %s", target)
    return target


def resolve_published_path(folder: SharedPath) -> SharedPath:
    """Return `folder`, or its `_incoming` copy if an interrupted publish left it missing."""
    root, separator, name = str(folder).rpartition("/")
    incoming = SharedPath(folder.spark, f"{root}{separator}{_INCOMING}/{name}")
    return incoming if not folder.exists() and incoming.exists() else folder


def write_partitioned(rows: DataFrame, folder: SharedPath, **levels: str) -> None:
    """Write Parquet files with one partition level for each `level=column` in `levels`.

    The source columns are kept in the files because folder names cannot represent every value.
    """
    partition_exprs = {
        level: folder_name_expr(F.col(column)) for level, column in levels.items()
    }
    rows.withColumns(partition_exprs).write.partitionBy(*levels).parquet(str(folder))


def publish(rows: DataFrame, root: SharedPath, name: str, **levels: str) -> DataFrame:
    """Publish `rows` to `root/name` and return a DataFrame backed by the published files."""
    staging_path = new_staging_path(root)
    write_partitioned(rows, staging_path, **levels)
    (staging_path / _SCHEMA_FILE).write_json(rows.schema.jsonValue())
    return read_published(promote_staged_folder(staging_path, root, name))


def read_published(folder: SharedPath) -> DataFrame:
    """Read the output of `publish` from `folder`, preserving the schema even if it is empty."""
    folder = resolve_published_path(folder)
    schema = StructType.fromJson((folder / _SCHEMA_FILE).read_json())
    return folder.spark.read.schema(schema).parquet(
        str(folder), recursiveFileLookup=True
    )
