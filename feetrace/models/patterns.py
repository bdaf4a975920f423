"""Summarize the report by clustering attempt histograms and ranking anomalies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feetrace.columns import COUNTRY, SERVICE_FIELDS, SERVICE_KEY
from feetrace.functions.arrays import array_sum
from feetrace.functions.dates import date_literal
from feetrace.operators.report import fixed_bucket_counts, drop_rows_without_service
from feetrace.operators.rules import attach_rules, drop_muted, rule_payload_field
from feetrace.plans.audit import Audit
from feetrace.settings import DEFAULTS, Settings
from feetrace.sources.tables import Source
from feetrace.storage.scratch import materialize

_MAX_BUCKET = 7
_SHAPES_PER_PARTITION = 100_000
_MAX_INITIALIZATIONS = 20
_MAX_ITERATIONS = 500


def service_pattern_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster unmuted services by the share of their subscribers in each bucket.

    Services in the same `cluster` tend to share a root cause, such as never being billed or being
    billed daily. `distance` is the Euclidean distance from a service to its cluster centroid.
    """
    buckets = fixed_bucket_counts(_MAX_BUCKET)
    shape = F.array(*(F.col(name) / F.col("active_users") for name in buckets))
    services = Audit(spark, source, settings).per_unmuted_service(*buckets.values())
    shapes = materialize(
        services.select(*SERVICE_KEY, "active_users", shape.alias("shape"))
    )
    return cluster_shapes(shapes, clusters, seed).drop("shape")


def cluster_shapes(df: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add `cluster` and `distance` by running k-means on the array column `shape`."""
    centroids = F.lit(_fit_centroids(df, clusters, seed)).cast("array<array<double>>")

    def compute_distance(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with(
            "shape", centroid, lambda value, mean: (value - mean) ** 2
        )
        return F.struct(
            F.sqrt(array_sum(squared_diffs, "double")).alias("distance"),
            cluster_id.alias("cluster"),
        )

    assignments = df.withColumn(
        "nearest", F.array_min(F.transform(centroids, compute_distance))
    )
    return assignments.select(*df.columns, "nearest.cluster", "nearest.distance")


def _fit_centroids(df: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """Return the centroids of `clusters` non-empty clusters.

    If there are at most `clusters` distinct shapes, return those shapes instead.
    """
    # K-means initialization samples per partition, so partition and sort by value for determinism.
    shape_counts = df.groupBy("shape").count()
    num_partitions = shape_counts.count() // _SHAPES_PER_PARTITION + 1
    shapes = materialize(
        shape_counts.repartition(num_partitions, "shape").sortWithinPartitions("shape")
    )
    first_rows = shapes.take(clusters + 1)
    if len(first_rows) <= clusters:
        return sorted(row["shape"] for row in first_rows)

    training_data = shapes.withColumn("features", array_to_vector(F.col("shape")))
    kmeans = KMeans(k=clusters, weightCol="count", tol=1e-12, maxIter=_MAX_ITERATIONS)
    for seed_offset in range(_MAX_INITIALIZATIONS):
        model = kmeans.setSeed(seed + seed_offset).fit(training_data)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(f"found no division into {clusters} non-empty clusters")


def service_anomaly_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each country's unmuted services by how far the audit week deviates from prior weeks.

    `score` is the G statistic per degree of freedom, comparing this week's histogram with a
    baseline pooled from prior weeks. It is about 1 under random variation, and grows with both the
    effect size and the number of subscribers affected. `shifted_share` is the total variation
    distance: the fraction of subscribers that would have to change bucket to match the baseline.
    New services have no baseline and are not ranked.
    """
    audit = Audit(spark, source, settings)
    is_audit_week = F.col("week_start") == date_literal(audit.week.start)
    is_unbilled = F.col("total_transactions") == 0
    services = (
        drop_rows_without_service(audit.weekly_totals)
        .groupBy(*SERVICE_KEY, "total_transactions")
        .agg(
            F.count_if(is_audit_week).alias("now"),
            F.count_if(~is_audit_week).alias("usual"),
        )
        .groupBy(*SERVICE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("now", "usual"))).alias("buckets"),
            *(
                F.sum(is_unbilled.cast("int") * F.col(name)).alias(f"{name}_unbilled")
                for name in ("now", "usual")
            ),
        )
        .select("*", "buckets.now", "buckets.usual")
        .withColumns(
            {"active_users": array_sum("now"), "usual_users": array_sum("usual")}
        )
        .filter((F.col("active_users") > 0) & (F.col("usual_users") > 0))
    )
    rank_window = Window.partitionBy(COUNTRY).orderBy(F.desc("score"), *SERVICE_FIELDS)
    metrics = _histogram_deviation()
    return (
        drop_muted(attach_rules(services, audit.rules))
        .withColumns(metrics)
        .withColumn("place", F.row_number().over(rank_window))
        .select(
            COUNTRY,
            "place",
            *SERVICE_FIELDS,
            rule_payload_field("handled_by"),
            "active_users",
            *metrics,
        )
    )


def _histogram_deviation() -> dict[str, Column]:
    """Return metrics comparing the current histogram (`now`) with the baseline (`usual`)."""
    current_users = F.col("active_users")
    baseline_users = F.col("usual_users")

    def compute_g_term(current: Column, baseline: Column) -> Column:
        pooled_share = (current + baseline) / (current_users + baseline_users)
        return sum(
            F.when(
                observed > 0, 2 * observed * F.log(observed / (pooled_share * total))
            ).otherwise(0.0)
            for observed, total in (
                (current, current_users),
                (baseline, baseline_users),
            )
        )

    def compute_variation_term(current: Column, baseline: Column) -> Column:
        return F.abs(current / current_users - baseline / baseline_users) / 2

    num_nonempty_buckets = array_sum(
        F.zip_with("now", "usual", lambda a, b: (a + b > 0).cast("int"))
    )
    g_statistic = array_sum(F.zip_with("now", "usual", compute_g_term), "double")
    return {
        "score": F.greatest(g_statistic, F.lit(0.0))
        / F.greatest(num_nonempty_buckets - 1, F.lit(1)),
        "shifted_share": array_sum(
            F.zip_with("now", "usual", compute_variation_term), "double"
        ),
        "unbilled_share": F.col("now_unbilled") / current_users,
        "usual_unbilled_share": F.col("usual_unbilled") / baseline_users,
    }
