"""Deployment config file: JDBC source tables and per-country policy.

    [databases.platform_a]
    url = "jdbc:mysql://host/"
    slices = 16
    options = { user = "audit", password = "$PLATFORM_A_PASSWORD" }

    [tables.a_account]
    database = "platform_a"
    table = "account"
    countries = ["BE", "MY"]

    [policy]
    phone_match = { BE = "phone" }

`$NAME` in an option expands to an environment variable. `countries` marks a table stored in one
schema per country. Reads of large tables are partitioned by id or timestamp unless `slice_by`
specifies another column. Omitted settings use their defaults.
"""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feetrace.periods import Period
from feetrace.settings import PhoneMatch, Policy
from feetrace.sources.databases import Database, DatabaseTable
from feetrace.sources.schemas import SCHEMAS
from feetrace.sources.tables import SourceError, Tables
from feetrace.sources.warehouse import scan_in_warehouse, warehouse_countries


@dataclass(frozen=True)
class Config:
    """Database-backed source tables, keyed by name, and the per-country policy."""

    database_tables: dict[str, DatabaseTable] = field(default_factory=dict)
    policy: Policy = field(default_factory=Policy)

    def tables(
        self,
        spark: SparkSession,
        fallback: Tables | None = None,
        **overrides: DataFrame,
    ) -> Tables:
        """Resolve tables from `overrides`, then the configured databases, then `fallback`."""
        db_tables = {
            name: table
            for name, table in self.database_tables.items()
            if name not in overrides
        }
        return _ConfiguredTables(
            spark,
            db_tables,
            (fallback or Tables(_raise_missing_source)).replace(**overrides),
        )


class _ConfiguredTables(Tables):
    """Source tables with filter and aggregate pushdown for those backed by a database."""

    def __init__(
        self, spark: SparkSession, db_tables: dict[str, DatabaseTable], fallback: Tables
    ) -> None:
        super().__init__(lambda name: self.during(name, None))
        self._spark = spark
        self._located = db_tables
        self._others = fallback

    def during(self, name: str, period: Period | None) -> DataFrame:
        if name in self._located:
            return self._located[name].read(self._spark, name, period)
        return self._others[name]

    def grouped_attempts(self, period: Period) -> DataFrame | None:
        if (
            not (warehouse := self._located.get("billing_transactions"))
            or warehouse.countries
        ):
            return None
        countries = warehouse_countries(self._spark, warehouse, period)
        return scan_in_warehouse(
            self._spark, warehouse, "attempts_per_user", countries, period
        )


def _raise_missing_source(name: str) -> DataFrame:
    raise SourceError(f"neither a database nor a folder is given for {name}")


def read_config(path: str | os.PathLike) -> Config:
    """Read a TOML config file, raising an error on unknown keys."""
    with open(path, "rb") as file:
        raw_config = tomllib.load(file)
    table_configs = raw_config.get("tables", {})
    unknown_keys = (raw_config.keys() - {"databases", "tables", "policy"}) | (
        table_configs.keys() - SCHEMAS
    )
    if unknown_keys:
        raise ValueError(
            f"{path} has unknown entries: {', '.join(sorted(unknown_keys))}"
        )

    databases = {
        name: _parse_database(**entry)
        for name, entry in raw_config.get("databases", {}).items()
    }
    tables = {
        name: DatabaseTable(
            **{"table": name, **entry, "database": databases[entry["database"]]}
        )
        for name, entry in table_configs.items()
    }
    return Config(tables, _parse_policy(**raw_config.get("policy", {})))


def _parse_database(options: dict[str, Any] | None = None, **entry: Any) -> Database:
    resolved_options = {
        name: Template(str(value)).substitute(os.environ)
        for name, value in (options or {}).items()
    }
    return Database(options=resolved_options, **entry)


def _parse_policy(**entry: Any) -> Policy:
    if "default_phone_match" in entry:
        entry["default_phone_match"] = PhoneMatch(entry["default_phone_match"])
    if "phone_match" in entry:
        entry["phone_match"] = {
            country: PhoneMatch(mode) for country, mode in entry["phone_match"].items()
        }
    return Policy(**entry)
