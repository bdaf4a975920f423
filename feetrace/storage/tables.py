"""Versioned Parquet tables that jobs update incrementally across runs.

Data files are immutable. Each write stages its rows in a new folder, then adds a numbered commit
listing the folders that make up the table. Writes are therefore atomic for readers, and
unaffected partitions are neither read nor copied. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feetrace.session import collect_bounded
from feetrace.storage.paths import SharedPath, folder_name_expr

_log = logging.getLogger(__name__)

# Maps each partition name to the folders that hold its data files.
PartitionFolders = dict[str, list[str]]
# Writer-defined progress counters, such as batch IDs, committed atomically with the data.
ProgressMarkers = Mapping[str, int]

_PARTITION_COLUMN = "part"
# An older segment is compacted only if the newer ones total at least this fraction of its size.
_COMPACTION_THRESHOLD = 0.5


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    parts: PartitionFolders = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table partitioned by the `partition_by` expression; see `paths.folder_name_expr`.

    If `sort_by` is given, each write is sorted across all of its files within a partition. The
    sort uses range partitioning, so a large partition is still written by many tasks. Set
    `clustered` if the input is already range-partitioned: this skips the shuffle and only sorts
    within each file.
    """

    def __init__(
        self,
        folder: SharedPath,
        partition_by: Column | None = None,
        sort_by: Sequence[Column] = (),
        clustered: bool = False,
    ) -> None:
        self._folder = folder
        self._order = sort_by
        self._clustered = clustered
        self._latest: _Commit | None = None
        self.part = (
            F.lit("all") if partition_by is None else folder_name_expr(partition_by)
        )

    @property
    def marks(self) -> ProgressMarkers:
        """The progress markers committed so far."""
        return self._head().marks

    def has(self, marks: ProgressMarkers) -> bool:
        """Return whether the table has reached `marks`, meaning the write must not be repeated."""
        committed = self.marks
        return all(
            name in committed and committed[name] >= value
            for name, value in marks.items()
        )

    def exists(self) -> bool:
        """Return whether any write, even an empty one, has been committed."""
        return self._head().number > 0

    def has_part(self) -> Column:
        """Return a predicate for rows whose partition already contains data."""
        return self.part.isin(list(self._head().parts))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names of the rows in `df`."""
        return [
            name
            for (name,) in collect_bounded(df.select(self.part).distinct(), "parts")
        ]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        return self._scan(*self._locate(parts))

    def last_written(self) -> DataFrame:
        """Read the folders added by the latest commit, without opening any other data files."""
        partitions, schema = self._locate(None)
        prev_version = self._head().number - 1
        prev_commit = (
            _Commit(**self._commit_file(prev_version).read_json())
            if prev_version
            else _Commit()
        )
        prev_folders = set(_list_partition_folders(prev_commit.parts))
        return self._scan(
            {
                name: sorted(set(folders) - prev_folders)
                for name, folders in partitions.items()
            },
            schema,
        )

    def overwrite(
        self,
        df: DataFrame,
        parts: Iterable[str] | None = None,
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Atomically drop the given partitions (default: all) and add the rows of `df`."""
        head = self._head()
        retained_names = set() if parts is None else head.parts.keys() - set(parts)
        manifest = _merge_partition_folders(
            {name: head.parts[name] for name in retained_names}, self.stage(df)
        )
        self._commit(head, df.schema, manifest, marks)

    def append(self, df: DataFrame, marks: ProgressMarkers | None = None) -> None:
        """Append `df` to the table."""
        self.overwrite(df, parts=(), marks=marks)

    def stage(self, df: DataFrame) -> PartitionFolders:
        """Write `df` to a new folder. The rows are not visible to readers until committed."""
        write_dir = f"data/{uuid4().hex}"
        df = df.withColumn(_PARTITION_COLUMN, self.part)
        if self._clustered:
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *self._order)
        elif self._order:
            df = df.orderBy(_PARTITION_COLUMN, *self._order)
        df.write.partitionBy(_PARTITION_COLUMN).parquet(str(self._folder / write_dir))
        return self._parts_in(write_dir)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for a retention job to delete.

        The job should skip recent folders, which a reader or an in-progress write may still use.
        """
        in_use = set(_list_partition_folders(self._head().parts))
        return [
            str(self._folder / folder)
            for write_id in (self._folder / "data").children()
            for folder in _list_partition_folders(self._parts_in(f"data/{write_id}"))
            if folder not in in_use
        ]

    def _parts_in(self, write_dir: str) -> PartitionFolders:
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): [f"{write_dir}/{child}"]
            for child in (self._folder / write_dir).children()
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _locate(
        self, parts: Iterable[str] | None
    ) -> tuple[PartitionFolders, StructType]:
        head = self._head()
        if head.schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self._folder}")
        names = head.parts.keys() if parts is None else head.parts.keys() & set(parts)
        return {name: head.parts[name] for name in sorted(names)}, StructType.fromJson(
            head.schema
        )

    def _scan(self, parts: PartitionFolders, schema: StructType) -> DataFrame:
        paths = [
            str(self._folder / folder) for folder in _list_partition_folders(parts)
        ]
        return self._folder.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit_file(self, version: int) -> SharedPath:
        return self._folder / "commits" / f"{version:012d}.json"

    def _head(self) -> _Commit:
        if self._latest is None or self._commit_file(self._latest.number + 1).exists():
            commits_dir = self._folder / "commits"
            names = [name for name in commits_dir.children() if name.endswith(".json")]
            self._latest = (
                _Commit(**(commits_dir / names[-1]).read_json()) if names else _Commit()
            )
        return self._latest

    def _commit(
        self,
        base: _Commit,
        schema: StructType,
        parts: PartitionFolders,
        marks: ProgressMarkers | None,
    ) -> None:
        commit = _Commit(
            base.number + 1, schema.jsonValue(), parts, base.marks | dict(marks or {})
        )
        temp_file = self._folder / "commits" / f"{uuid4().hex}.draft"
        temp_file.write_json(asdict(commit))
        temp_file.move_to(self._commit_file(commit.number))
        self._latest = commit
        _log.info("committed version %d of %s", commit.number, self._folder)


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    `combine` reduces rows with the table's schema to one per key, and must give the same result
    whether applied in one pass or incrementally. All rows for a key must share a partition.

    A batch writes only its own changes, as a new segment (piece) of each affected partition, and
    segments are combined on read. Once a partition has more than `max_pieces` segments, the newest
    are compacted, but never into a much larger one. This limits write amplification: a row is
    rewritten only each time its segment grows by half.
    """

    def __init__(
        self,
        folder: SharedPath,
        partition_by: Column | None,
        combine: Callable[[DataFrame], DataFrame],
        max_pieces: int = 8,
    ) -> None:
        super().__init__(folder, partition_by)
        self._combine = combine
        self._max_pieces = max_pieces

    def merge(self, changes: DataFrame, marks: ProgressMarkers | None = None) -> None:
        """Upsert `changes` (one row per key), unless the table has already reached `marks`."""
        if marks and self.has(marks):
            return
        head = self._head()
        staged = self.stage(changes)
        manifest = _merge_partition_folders(head.parts, staged)
        to_compact = {
            name: folders
            for name in staged
            if len(folders := self._due(manifest[name])) > 1
        }
        if to_compact:
            manifest |= {
                name: manifest[name][: -len(folders)]
                for name, folders in to_compact.items()
            }
            manifest = _merge_partition_folders(
                manifest,
                self.stage(self._combine(self._scan(to_compact, changes.schema))),
            )
        self._commit(head, changes.schema, manifest, marks)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Return one row per key. Only partitions with multiple segments require a shuffle."""
        partitions, schema = self._locate(parts)
        compacted_df = self._scan(
            {
                name: folders
                for name, folders in partitions.items()
                if len(folders) == 1
            },
            schema,
        )
        uncompacted = {
            name: folders for name, folders in partitions.items() if len(folders) > 1
        }
        if not uncompacted:
            return compacted_df
        return compacted_df.unionByName(self._combine(self._scan(uncompacted, schema)))

    def pieces(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the unmerged rows of the given partitions (default: all)."""
        return super().read(parts)

    def pieces_for(self, keys: DataFrame) -> DataFrame:
        """Read the unmerged rows that match a row of `keys` on all of its columns.

        Only the partitions containing those keys are scanned. If Spark knows `keys` is small enough
        to broadcast, as with the materialized keys of a small batch, no other rows are shuffled.
        """
        stored_df = super().read(self.parts_of(keys))
        join_key = F.struct(*keys.columns).alias("wanted")
        return (
            stored_df.select("*", join_key)
            .join(keys.select(join_key), "wanted", "left_semi")
            .drop("wanted")
        )

    def _due(self, segments: list[str]) -> list[str]:
        """Return the newest of a partition's `segments` that qualify for compaction."""
        if len(segments) <= self._max_pieces:
            return []
        *older_sizes, selected_size = [
            (self._folder / segment).size() for segment in segments
        ]
        while older_sizes and selected_size >= _COMPACTION_THRESHOLD * older_sizes[-1]:
            selected_size += older_sizes.pop()
        return segments[len(older_sizes) :]


def _merge_partition_folders(
    first: PartitionFolders, second: PartitionFolders
) -> PartitionFolders:
    return {name: first.get(name, []) + second.get(name, []) for name in first | second}


def _list_partition_folders(parts: PartitionFolders) -> list[str]:
    return [folder for folders in parts.values() for folder in folders]
