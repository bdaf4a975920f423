"""The stages of the weekly audit and the dependencies between them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.dates import midnight
from feetrace.operators.attempts import filter_billable_attempts, add_unit_counts
from feetrace.operators.linking import (
    sum_attempts_per_subscription,
    sum_weekly_attempts_per_subscription,
)
from feetrace.operators.report import count_active_per_service, build_attempt_histogram
from feetrace.operators.rules import (
    attach_rules,
    drop_muted,
    prepare_rules,
    get_review_countries,
    select_rule_countries,
)
from feetrace.operators.schedules import (
    attach_schedule,
    select_current_schedules,
    explode_operators,
)
from feetrace.operators.subscribers import (
    clean_keywords,
    filter_countries,
    union_subscribers,
    with_ended_at,
)
from feetrace.periods import Period
from feetrace.plans.extracts import EXTRACTS, snapshot_extract
from feetrace.session import collect_bounded, run_concurrently
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.scratch import pin_as_table
from feetrace.storage.snapshots import ExtractStore


class Audit:
    """The stages of one week's audit, as lazy DataFrames that cover all countries at once.

    `saved_extracts` maps extract names to DataFrames to use instead of re-reading the sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings = DEFAULTS,
        saved_extracts: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.tables = open_tables(spark, source)
        self.settings = settings
        self.week = settings.week
        self.policy = settings.policy
        self._spark = spark
        self._saved = saved_extracts or {}

    def on_saved_extracts(self, store: ExtractStore, refresh: bool = False) -> Audit:
        """Return a copy backed by `store`, first saving any missing extracts concurrently."""
        save = partial(
            snapshot_extract,
            tables=self.tables,
            period=self.week,
            countries=self.countries,
        )
        jobs = [partial(save, store, name, refresh=refresh) for name in EXTRACTS]
        snapshots = run_concurrently(self._spark, jobs)
        extracts = {
            name: snapshot.rows
            for name, snapshot in zip(EXTRACTS, snapshots, strict=True)
        }
        return Audit(self._spark, self.tables, self.settings, extracts)

    def pinned(self) -> Audit:
        """Return a copy with the large extracts materialized, for queries that reuse them."""
        names = ("platform_a", "platform_b", "attempts")
        materialized = run_concurrently(
            self._spark, [partial(pin_as_table, self.extract(n)) for n in names]
        )
        extracts = {**self._saved, **dict(zip(names, materialized, strict=True))}
        return Audit(self._spark, self.tables, self.settings, extracts)

    def extract(self, name: str) -> DataFrame:
        """Return the named source extract for the week, using the saved copy if available."""
        return (
            self._saved[name]
            if name in self._saved
            else EXTRACTS[name](self.tables, self.week)
        )

    @property
    def transactions(self) -> DataFrame:
        """All billing messages in the warehouse, with no date filter."""
        return self.tables["billing_transactions"]

    def messages(self, period: Period) -> DataFrame:
        """Return the `transactions` sent in `period`. May also include rows outside it."""
        return self.tables.during("billing_transactions", period)

    @cached_property
    def rules(self) -> DataFrame:
        """The rule sheet, prepared for matching."""
        return prepare_rules(self.tables["rule_sheet"])

    @cached_property
    def countries(self) -> list[str]:
        """Sorted codes of the countries under review, used to name shards and folders."""
        rows = collect_bounded(
            get_review_countries(self.rules), "countries in the rule sheet"
        )
        return sorted(row[COUNTRY] for row in rows)

    def in_reviewed_countries(self, df: DataFrame) -> DataFrame:
        """Filter `df` to countries that have at least one rule."""
        return filter_countries(df, select_rule_countries(self.rules))

    @cached_property
    def subscribers_everywhere(self) -> DataFrame:
        """The subscriptions that were active all week, in any country."""
        return union_subscribers(self.extract("platform_a"), self.extract("platform_b"))

    @cached_property
    def subscribers(self) -> DataFrame:
        """The subscriptions that were active all week in a country under review."""
        return self.in_reviewed_countries(self.subscribers_everywhere)

    @cached_property
    def schedules(self) -> DataFrame:
        """The current billing schedules."""
        return select_current_schedules(explode_operators(self.extract("schedules")))

    def with_service(self, subscribers: DataFrame) -> DataFrame:
        """Add the remaining service columns to `subscribers`: frequency and cleaned keyword."""
        return clean_keywords(attach_schedule(subscribers, self.schedules), self.policy)

    @cached_property
    def scheduled(self) -> DataFrame:
        """`subscribers` enriched with price, billing days and service columns."""
        return self.with_service(self.subscribers)

    @cached_property
    def catalog(self) -> DataFrame:
        """The services that have subscribers, each with its best-matching rule."""
        return attach_rules(count_active_per_service(self.scheduled), self.rules)

    @cached_property
    def attempt_groups(self) -> DataFrame:
        """The week's attempt counts, grouped by identity, route and service."""
        return self.extract("attempts")

    @cached_property
    def attempts(self) -> DataFrame:
        """The week's attempts, one row each, for stages that do their own aggregation."""
        return add_unit_counts(
            filter_billable_attempts(self.messages(self.week), self.week)
        )

    @cached_property
    def totals(self) -> DataFrame:
        """`scheduled` with each subscription's attempt counts for the week."""
        return sum_attempts_per_subscription(self.scheduled, self.attempts, self.policy)

    def per_unmuted_service(self, *aggregates: Column) -> DataFrame:
        """Return the catalog's unmuted services, with `aggregates` computed over their `totals`."""
        return drop_muted(
            attach_rules(count_active_per_service(self.totals, *aggregates), self.rules)
        )

    @cached_property
    def histogram(self) -> DataFrame:
        """User counts by service key and number of attempts, including keys with nulls."""
        return build_attempt_histogram(self.scheduled, self.attempt_groups, self.policy)

    @cached_property
    def _lifetimes(self) -> list[DataFrame]:
        platform_dfs = (
            EXTRACTS[name](self.tables, None) for name in ("platform_a", "platform_b")
        )
        return [with_ended_at(df) for df in platform_dfs]

    @cached_property
    def spans(self) -> DataFrame:
        """All active and ended subscriptions in any country, with `ended_at`."""
        return clean_keywords(DataFrame.unionByName(*self._lifetimes), self.policy)

    @cached_property
    def scheduled_spans(self) -> DataFrame:
        """Like `scheduled`, but for subscriptions active in the history window, with `ended_at`."""
        first_week = self.settings.weeks[0]
        last_week = self.week
        ended_at = F.col("ended_at")
        spans = union_subscribers(*self._lifetimes).filter(
            (F.col("createdate") < midnight(last_week.start))
            & (ended_at.isNull() | (ended_at >= midnight(first_week.end)))
        )
        return self.with_service(self.in_reviewed_countries(spans))

    @cached_property
    def weekly_totals(self) -> DataFrame:
        """`totals` for every week in the history window."""
        messages = self.messages(self.settings.history)
        weeks = self.settings.weeks
        return sum_weekly_attempts_per_subscription(
            self.scheduled_spans, messages, weeks, self.policy
        )
