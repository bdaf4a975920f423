"""Business rules for billing warehouse rows, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feetrace.columns import UNKNOWN


def is_attempt() -> Column:
    """Check whether the message is a billing attempt. Excludes free messages and refunds."""
    return F.col("tariff") > 0


def is_delivered() -> Column:
    """Check whether the operator confirmed delivery, which implies payment. Never null."""
    return F.col("dnstatus").eqNullSafe("Delivered")


def payer() -> Column:
    """Identify the payer by tracking id, falling back to the MSISDN if it is null or unknown."""
    tracking_id = F.col("tracking_id")
    return F.when(tracking_id != UNKNOWN, tracking_id).otherwise(F.col("msisdn"))


def money_sum(amount: Column) -> Column:
    """Sum amounts as an exact decimal, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")
