"""Duplicate subscription detection and subscriber identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, MASKED_PHONE, PLATFORMS, UNKNOWN
from feetrace.operators.components import find_connected_components
from feetrace.operators.skew import join_lookup
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source, open_tables
from feetrace.storage.scratch import pin_as_table


def duplicate_subscriptions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find phones with multiple active subscriptions to a service, which inflate its user count."""
    platform_exprs = (
        F.when(F.bool_or(F.col("platform") == name), name) for name in sorted(PLATFORMS)
    )
    return (
        Audit(spark, source, settings)
        .scheduled.filter(F.col("msisdn").isNotNull())
        .groupBy(COUNTRY, "msisdn", "service_identifier1", "service_identifier2")
        .agg(
            F.count("*").alias("subscriptions"),
            F.array_compact(F.array(*platform_exprs)).alias("platforms"),
            F.min("createdate").alias("first_created"),
            F.max("createdate").alias("last_created"),
        )
        .filter(F.col("subscriptions") > 1)
    )


def subscriber_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster phone numbers and tracking ids into connected components linked by billing messages.

    Each cluster is identified by its lowest tracking id. A large cluster suggests recycled phone
    numbers or ids that were issued twice.

    Most phones have a single id and need no graph traversal. Each phone is mapped to its lowest id
    (`anchor`), and edges are created only for ids that share a phone with a lower id.
    """
    phone = F.col("msisdn")
    tracking_id = F.col("tracking_id")
    phone_id_pairs = pin_as_table(
        open_tables(spark, source)["billing_transactions"]
        .filter(
            F.col(COUNTRY).isNotNull()
            & (phone != MASKED_PHONE)
            & (tracking_id != UNKNOWN)
        )
        .select(COUNTRY, phone, tracking_id)
        .distinct()
    )
    phone_anchors = pin_as_table(
        phone_id_pairs.groupBy(COUNTRY, phone).agg(F.min(tracking_id).alias("anchor"))
    )
    edges = (
        join_lookup(phone_id_pairs, phone_anchors, [COUNTRY, "msisdn"], "inner")
        .filter(tracking_id != F.col("anchor"))
        .select(COUNTRY, tracking_id.alias("node"), F.col("anchor").alias("parent"))
        .distinct()
    )
    components = find_connected_components(edges, within=[COUNTRY])

    member_cols = [COUNTRY, "kind", "identifier", "node"]
    tracking_ids = phone_id_pairs.select(COUNTRY, tracking_id).distinct()
    members = phone_anchors.select(COUNTRY, F.lit("msisdn"), phone, "anchor").union(
        tracking_ids.select(COUNTRY, F.lit("tracking_id"), tracking_id, tracking_id)
    )
    clustered = pin_as_table(
        join_lookup(members.toDF(*member_cols), components, [COUNTRY, "node"]).select(
            COUNTRY,
            "kind",
            "identifier",
            F.coalesce("parent", "node").alias("cluster_id"),
        )
    )
    cluster_sizes = clustered.groupBy(COUNTRY, "cluster_id").agg(
        F.count_if(F.col("kind") == "msisdn").alias("phones"),
        F.count_if(F.col("kind") == "tracking_id").alias("tracking_ids"),
    )
    with_sizes = join_lookup(clustered, cluster_sizes, [COUNTRY, "cluster_id"])
    return with_sizes.select(*clustered.columns, "phones", "tracking_ids")
