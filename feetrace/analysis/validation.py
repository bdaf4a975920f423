"""Data quality checks for subscription rows that would distort the review."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY
from feetrace.functions.cells import is_blank
from feetrace.functions.identifiers import gateway_from_group
from feetrace.operators.subscribers import (
    LIFECYCLE_A,
    LIFECYCLE_B,
    Lifecycle,
    join_account_service,
    join_subscription_dimensions,
)
from feetrace.session import run_concurrently
from feetrace.sources.tables import Source, Tables, open_tables
from feetrace.storage.paths import Folder
from feetrace.storage.publishing import publish
from feetrace.storage.scratch import resolve_output_folder


def subscription_validation(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Return one row per validation error for each current or past subscription.

    Invalid source rows are written to `quarantine/<table>` with their `problems`, for the
    platform owners to correct.
    """
    tables = open_tables(spark, source)
    root = resolve_output_folder(spark, output) / "quarantine"

    def quarantine(table: str, id_column: str, validated: DataFrame) -> DataFrame:
        quarantined = publish(validated.filter(F.size("problems") > 0), root, table)
        return quarantined.select(
            F.lit(table).alias("source"),
            COUNTRY,
            F.col(id_column).alias("id"),
            F.explode("problems").alias("problem"),
        )

    jobs = [
        partial(quarantine, "a_account", "accountid", _validate_accounts(tables)),
        partial(
            quarantine,
            "b_subscription",
            "subscription_id",
            _validate_subscriptions(tables),
        ),
    ]
    return DataFrame.unionByName(*run_concurrently(spark, jobs))


def _validate_accounts(tables: Tables) -> DataFrame:
    account = tables["a_account"]
    errors = _validation_errors(
        LIFECYCLE_A,
        phone=F.col("mphone").cast("string"),
        gateway=gateway_from_group(F.col("servicegroup")),
        operator=F.col("moperator"),
    )
    services = tables["a_service"].withColumn("service_found", F.lit(True))
    return join_account_service(account, services).select(*account.columns, errors)


def _validate_subscriptions(tables: Tables) -> DataFrame:
    subscription = tables["b_subscription"]
    dimensions = {
        "gateway": tables["b_gateway"],
        "operator": tables["b_operator"],
        "scenario_service": tables["b_scenario_service"].withColumn(
            "service_found", F.lit(True)
        ),
    }
    errors = _validation_errors(
        LIFECYCLE_B, phone=F.col("msisdn"), gateway=F.col("code"), operator=F.col("fqn")
    )
    enriched = join_subscription_dimensions(subscription, dimensions)
    return enriched.select(*subscription.columns, COUNTRY, errors)


def _validation_errors(
    lifecycle: Lifecycle, phone: Column, gateway: Column, operator: Column
) -> Column:
    created = F.col(lifecycle.created)
    updated = F.col(lifecycle.updated)
    checks = {
        "no_country": F.col(COUNTRY).isNull(),
        "no_phone": is_blank(phone),
        "no_gateway": is_blank(gateway),
        "no_operator": is_blank(operator),
        "no_service": F.col("service_found").isNull(),
        "no_createdate": created.isNull(),
        "updated_before_created": updated < created,
        "no_end_time": updated.isNull()
        & ~F.col("status").eqNullSafe(lifecycle.active_status),
    }
    errors = F.array(*(F.when(condition, error) for error, condition in checks.items()))
    return F.array_compact(errors).alias("problems")
