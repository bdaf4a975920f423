"""Paths on any Spark-supported file system, and safe folder names derived from data values."""

from __future__ import annotations

import hashlib
import json
import os
import re
from contextlib import closing
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Folder = str | os.PathLike

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,63}"
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]+"
_READABLE_LENGTH = 32
_DIGEST_LENGTH = 20
_NULL_NAME = "~null"


def folder_name(value: object) -> str:
    """Return a folder name that uniquely identifies `value` and is safe on any file system.

    Codes and dates are left unchanged. Other strings, which may be empty, too long or contain
    slashes, are encoded as a readable prefix and a hash digest.
    """
    if value is None:
        return _NULL_NAME
    text = str(value)
    if re.fullmatch(_SAFE_NAME_PATTERN, text):
        return text
    prefix = re.sub(_UNSAFE_CHARS_PATTERN, "-", text)[:_READABLE_LENGTH]
    return f"{prefix}~{hashlib.sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def folder_name_expr(value: Column) -> Column:
    """Return the column expression equivalent of `folder_name`."""
    text = value.cast("string")
    prefix = F.substring(
        F.regexp_replace(text, _UNSAFE_CHARS_PATTERN, "-"), 1, _READABLE_LENGTH
    )
    digest = F.substring(F.sha2(text, 256), 1, _DIGEST_LENGTH)
    return (
        F.when(text.isNull(), _NULL_NAME)
        .when(text.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), text)
        .otherwise(F.concat_ws("~", prefix, digest))
    )


class SharedPath(os.PathLike):
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: Folder) -> None:
        self.spark = spark
        self._location = os.fspath(location).rstrip("/")

    def __fspath__(self) -> str:
        return self._location

    __str__ = __fspath__

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{child}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, for programs that lack the session's defaults."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def parquet_columns(self) -> list[str]:
        """Read the column names from this Parquet file's footer without running a Spark job."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        _, path = self._resolve()
        with closing(
            reader_class.open(self.spark._jsc.hadoopConfiguration(), path)
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, raising `FileExistsError` rather than overwriting."""
        file_system, path = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(str(target))
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path, destination):
            raise OSError(f"could not move {self} to {target}")

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not exist. Intended for small files."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def write_json(self, content: Any) -> None:
        """Serialize `content` as JSON and write it with `write_bytes`."""
        self.write_bytes(json.dumps(content).encode())

    def read_json(self) -> Any:
        """Read a JSON document written by `write_json`."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())
