"""Snapshots of source extracts.

The platforms store only current state and the warehouse receives late-arriving data, so a weekly
review can be reproduced only from the extracts it originally used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.periods import Period
from feetrace.storage.paths import SharedPath, folder_name
from feetrace.storage.tables import StoredTable

# Completion marker for an extract covering all countries. It cannot collide with a folder name.
_ALL_COUNTRIES = "*"


class Snapshot(NamedTuple):
    """A saved extract. `reused` is True if all of the requested data was already saved."""

    rows: DataFrame
    reused: bool


class ExtractStore:
    """Storage for extracts, keyed by name, period and country.

    A country is marked as saved only after its extraction job succeeds, even if the job produced
    no rows for it.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder

    def table(
        self, name: str, period: Period, sort_columns: Sequence[Column] = ()
    ) -> StoredTable:
        """Return the table that stores the named extract for `period`."""
        return StoredTable(
            self._folder / name / period.label, F.col(COUNTRY), sort_columns
        )

    def finished(
        self, names: Iterable[str], period: Period, countries: Iterable[str]
    ) -> list[str]:
        """Return the subset of `countries` for which all the named extracts are saved."""
        extract_markers = [self.table(name, period).marks for name in names]
        return [
            country
            for country in countries
            if all(
                _ALL_COUNTRIES in markers or folder_name(country) in markers
                for markers in extract_markers
            )
        ]

    def fetch(
        self,
        name: str,
        period: Period,
        build_extract: Callable[[], DataFrame],
        countries: Sequence[str] | None = None,
        refresh: bool = False,
        sort_columns: Sequence[Column] = (),
    ) -> Snapshot:
        """Return the extract for `countries` (default: all), saving any missing partitions first.

        All missing countries are extracted in one job. `build_extract` is not called if none are
        missing, so a saved week can be reviewed while its source is down. With `refresh`, all
        requested countries are extracted again.
        """
        table = self.table(name, period, sort_columns)
        saved = set() if refresh else set(table.marks)
        requested = (
            None
            if countries is None
            else {folder_name(code): code for code in countries}
        )
        if _ALL_COUNTRIES in saved or (requested and saved >= requested.keys()):
            return Snapshot(table.read(requested), reused=True)

        if requested is None:
            extract_df = (
                build_extract().filter(~table.part.isin(sorted(saved)))
                if saved
                else build_extract()
            )
            table.overwrite(
                extract_df, parts=() if saved else None, marks={_ALL_COUNTRIES: 1}
            )
        else:
            missing = sorted(requested.keys() - saved)
            extract_df = build_extract().filter(
                F.col(COUNTRY).isin([requested[partition] for partition in missing])
            )
            table.overwrite(extract_df, parts=missing, marks=dict.fromkeys(missing, 1))
        return Snapshot(table.read(requested), reused=False)
