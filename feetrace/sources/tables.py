"""Load and validate the source tables for a run."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feetrace.periods import Period
from feetrace.sources.schemas import SCHEMAS
from feetrace.storage.paths import SharedPath

# Override the cluster defaults: skipping a file would make its subscribers look unbilled.
FAIL_ON_BAD_FILES = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
# By default, a file stream ignores files more than a week older than the latest file.
READ_FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}
# Maximum number of files per table to check for required columns.
_MAX_FILES_INSPECTED = 8


class SourceError(ValueError):
    """Raised when a source does not meet the audit's requirements."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a `SourceError` that names the columns missing from `source`, if any."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise SourceError(f"{source} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the columns in `schema`, ignoring case, and cast them to the declared types."""
    require_columns(map(str.lower, df.columns), schema.names, source)
    return df.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with an explicit schema.

    Spark reads missing columns as nulls and an empty folder as an empty table. Either would make
    subscribers look unbilled, so both raise `SourceError`.
    """
    df = spark.read.options(**FAIL_ON_BAD_FILES).schema(schema).parquet(path)
    files = df._jdf.inputFiles()
    if not len(files):
        raise SourceError(f"{path} holds no files")
    for i in range(min(len(files), _MAX_FILES_INSPECTED)):
        file_columns = SharedPath(spark, unquote(files[i])).parquet_columns()
        require_columns(map(str.lower, file_columns), schema.names, path)
    return df


class Tables:
    """Source tables by name, opened lazily on first access.

    `open_table` may return any DataFrame with the columns in `SCHEMAS`. To read from a catalog,
    use `Tables(spark.table)`.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def during(self, name: str, period: Period | None) -> DataFrame:
        """Return a superset of the messages in `period`, or of subscriptions active throughout it.

        Spark pushes predicates down to files automatically; databases need the period explicitly.
        """
        return self[name]

    def grouped_attempts(self, period: Period) -> DataFrame | None:
        """Return attempt groups for `period`, or None if aggregate pushdown is unsupported."""
        return None

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, e.g. from a database or a CSV file."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open `source`: either a folder with one NAME.parquet per table, or an existing `Tables`."""
    if isinstance(source, Tables):
        return source
    return Tables(partial(_read_table, spark, os.fspath(source)))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/{name}.parquet", SCHEMAS[name])
