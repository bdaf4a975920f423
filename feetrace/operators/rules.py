"""Match services to the rule sheet, whose wildcard rules define each service's expectations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feetrace.columns import (
    COUNTRY,
    MAX_EXPECTED_TRANSACTIONS,
    MIN_EXPECTED_TRANSACTIONS,
    NOT_STATED,
    RULE_KEY,
    SERVICE_KEY,
    WILDCARD,
)
from feetrace.functions.cells import fill_blank, parse_threshold

# Score added for an exact match on each key. Each weight exceeds the sum of all preceding weights.
KEY_WEIGHTS = {
    "gateway": 1,
    "operator_code": 2,
    "service_identifier1": 4,
    "service_identifier2": 8,
}

# Rule-side column name for each key, prefixed to distinguish it from the service's own column.
PATTERN = {key: f"rule_{key}" for key in RULE_KEY}


def prepare_rules(sheet: DataFrame) -> DataFrame:
    """Convert sheet rows to rules: `rule_order`, country, `PATTERN` columns and a `payload` struct.

    The payload holds all remaining columns, whatever the analysts have named them. Blank keys
    become wildcards and blank payload cells become '?'.
    """
    payload_names = [
        name for name in sheet.columns if name not in ("rule_order", COUNTRY, *RULE_KEY)
    ]
    payload_cols = (
        fill_blank(_quoted_column(name), NOT_STATED).alias(name)
        for name in payload_names
    )
    return sheet.select(
        "rule_order",
        fill_blank(F.col(COUNTRY), WILDCARD).alias(COUNTRY),
        *(
            fill_blank(F.col(key), WILDCARD).alias(pattern_col)
            for key, pattern_col in PATTERN.items()
        ),
        F.struct(*payload_cols).alias("payload"),
    )


def rule_payload_field(name: str) -> Column:
    """Extract the field `name` from the rule's `payload` struct."""
    return F.col("payload").getField(name).alias(name)


def select_rule_countries(rules: DataFrame) -> DataFrame:
    """Select each rule's country, excluding wildcards. Any rule puts its country under review."""
    return rules.select(COUNTRY).filter(F.col(COUNTRY) != WILDCARD)


def get_review_countries(rules: DataFrame) -> DataFrame:
    """Return the distinct countries under review."""
    return select_rule_countries(rules).distinct()


def rule_score() -> Column:
    """Score how specifically a row's `PATTERN` columns match its service columns."""
    return sum(
        F.when(F.col(PATTERN[key]) == F.col(key), weight).otherwise(0)
        for key, weight in KEY_WEIGHTS.items()
    )


def explode_matching_patterns(services: DataFrame) -> DataFrame:
    """Explode each service into one row per matching pattern (at most 16) and add its `score`."""
    for key, pattern_col in PATTERN.items():
        pattern_values = F.array_distinct(F.array(F.col(key), F.lit(WILDCARD)))
        services = services.withColumn(pattern_col, F.explode(pattern_values))
    return services.withColumn("score", rule_score())


def match_rules(services: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Join services to their country's matching rules that have at least one non-wildcard key.

    Enumerating each service's matching patterns makes this an equi-join, whose cost does not grow
    with the number of rules. With `how='left'`, patterns without a rule are kept.
    """
    patterns = explode_matching_patterns(services).filter(F.col("score") > 0)
    country_rules = rules.filter(F.col(COUNTRY) != WILDCARD)
    return patterns.join(country_rules, [COUNTRY, *PATTERN.values()], how).drop(
        *PATTERN.values()
    )


def rule_rank(keys: Sequence[str] = SERVICE_KEY) -> Column:
    """Rank each service's candidate rules by descending score, then by sheet order."""
    window = Window.partitionBy(*keys).orderBy(
        F.col("rule_order").isNull(), F.desc("score"), "rule_order"
    )
    return F.row_number().over(window)


def select_best_rule(
    candidates: DataFrame, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Keep each service's top-ranked rule. Unmatched services get score 0 and a '?' payload."""
    payload_names = candidates.schema["payload"].dataType.names
    default_payload = F.struct(
        *(F.lit(NOT_STATED).alias(name) for name in payload_names)
    )
    score = F.when(F.col("rule_order").isNull(), 0).otherwise(F.col("score"))
    return (
        candidates.withColumn("place", rule_rank(keys))
        .filter(F.col("place") == 1)
        .drop("place")
        .withColumns(
            {"payload": F.coalesce("payload", default_payload), "score": score}
        )
    )


def flag_muted(services: DataFrame) -> DataFrame:
    """Add the `muted` flag. Analysts mute a service by making both of its thresholds negative."""
    minimum, maximum = (
        parse_threshold(rule_payload_field(name))
        for name in (MIN_EXPECTED_TRANSACTIONS, MAX_EXPECTED_TRANSACTIONS)
    )
    return services.withColumn(
        "muted", F.coalesce((minimum < 0) & (maximum < 0), F.lit(False))
    )


def drop_muted(services: DataFrame) -> DataFrame:
    """Filter out muted services, which are excluded from reports, and drop the `muted` column."""
    return services.filter(~F.col("muted")).drop("muted")


def attach_rules(
    services: DataFrame, rules: DataFrame, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Add `rule_order`, `score`, `payload` and `muted` to a DataFrame that is unique on `keys`."""
    return flag_muted(select_best_rule(match_rules(services, rules, "left"), keys))


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
