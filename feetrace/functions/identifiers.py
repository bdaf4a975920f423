"""Normalize identifiers so that they can be compared across source systems."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from feetrace.columns import PLATFORM_A_ALT, PLATFORM_A_MAIN, UNKNOWN
from feetrace.settings import Policy


def gateway_from_group(servicegroup: Column) -> Column:
    """Extract platform A's gateway by stripping the service group's three-character prefix."""
    return F.substr(servicegroup, F.lit(4))


def gateway_from_code(code: Column) -> Column:
    """Uppercase platform B's gateway code to match the warehouse."""
    return F.upper(code)


def platform_label(alt_platform: Column) -> Column:
    """Label the platform A front end that created an account: main unless the flag is 1."""
    return F.when(alt_platform == 1, PLATFORM_A_ALT).otherwise(PLATFORM_A_MAIN)


def coalesce_or_unknown(*cols: Column | str) -> Column:
    """Return the first non-null value in `cols`, defaulting to 'Unknown'."""
    return F.coalesce(*cols, F.lit(UNKNOWN))


def normalize_status(status: Column) -> Column:
    """Map platform B statuses to platform A status codes. Unmapped values pass through."""
    return (
        F.when(status == "active", "A")
        .when(status == "inactive", "I")
        .otherwise(status)
    )


def normalize_identifiers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast id columns to strings, without a trailing '.0' or scientific notation for numbers."""
    schema = df.schema

    def cast_to_string(name: str) -> Column:
        is_fractional = isinstance(schema[name].dataType, FractionalType)
        return (
            F.col(name).cast("decimal(38,0)") if is_fractional else F.col(name)
        ).cast("string")

    return df.withColumns({name: cast_to_string(name) for name in columns})


def clean_keyword(keyword: Column, country: Column, policy: Policy) -> Column:
    """Remove every occurrence of the country's noise substring from a subscription keyword."""
    cleaned = keyword
    for code, noise in policy.keyword_noise.items():
        cleaned = F.when(country == code, F.replace(keyword, F.lit(noise))).otherwise(
            cleaned
        )
    return cleaned


def clean_phone(msisdn: Column) -> Column:
    """Trim a phone number and strip a trailing '.0' and a '+' or '00' prefix; null if empty."""
    trimmed = F.regexp_replace(F.trim(msisdn), r"\.0\z", "")
    return F.nullif(F.regexp_replace(trimmed, r"\A(\+|00)", ""), F.lit(""))
