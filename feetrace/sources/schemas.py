"""Explicit schemas for all source tables. The audit never relies on schema inference."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(12, 2)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # Warehouse table: one row per load of a billing message.
    "billing_transactions": _table(
        trx_id=_ID,
        country_code=_TEXT,
        ts=_TIME,
        tracking_id=_TEXT,
        msisdn=_TEXT,
        gateway=_TEXT,
        operator_code=_TEXT,
        service_identifier1=_TEXT,
        service_identifier2=_TEXT,
        platform=_TEXT,
        tariff=_MONEY,
        dnstatus=_TEXT,
        loaded_at=_TIME,
    ),
    # Platform A has one database schema per country and stores account timestamps in UTC+8.
    "a_account": _table(
        accountid=_ID,
        country_code=_TEXT,
        alt_platform=IntegerType(),
        mphone=_ID,
        status=_TEXT,
        createdate=_TIME,
        updatedate=_TIME,
        servicegroup=_TEXT,
        moperator=_TEXT,
        serviceid=_ID,
        shortcode=_ID,
    ),
    "a_service": _table(serviceid=_ID, country_code=_TEXT, smskeyword=_TEXT),
    "a_sub_schedule": _table(
        scheduleid=_ID,
        country_code=_TEXT,
        servicegroup=_TEXT,
        shortcode=_ID,
        serviceid=_ID,
        price=_MONEY,
        frequency=_TEXT,
        status=_TEXT,
        telco=_TEXT,
        updatedate=_TIME,
    ),
    # Platform B has one subscription table for all countries, plus lookup tables.
    "b_subscription": _table(
        subscription_id=_ID,
        msisdn=_TEXT,
        status=_TEXT,
        create_date_time=_TIME,
        update_date_time=_TIME,
        gateway_id=_ID,
        operator_id=_ID,
        scenario_service_id=_ID,
        product_distribution_id=_ID,
        tracking_id=_TEXT,
    ),
    "b_gateway": _table(id=_ID, code=_TEXT),
    "b_operator": _table(id=_ID, fqn=_TEXT, country_code=_TEXT),
    "b_scenario_service": _table(id=_ID, service_name=_TEXT),
    "b_product_distribution": _table(
        id=_ID, product_id=_ID, product_identifier_2=_TEXT
    ),
    "b_product": _table(id=_ID, product_identifier_1=_TEXT),
    # Status history for each platform (platform A's in UTC+8), and billing schedule history.
    "a_account_history": _table(
        change_id=_ID, country_code=_TEXT, accountid=_ID, changed_at=_TIME, status=_TEXT
    ),
    "b_subscription_history": _table(
        change_id=_ID, subscription_id=_ID, changed_at=_TIME, status=_TEXT
    ),
    "a_schedule_history": _table(
        change_id=_ID,
        country_code=_TEXT,
        serviceid=_ID,
        operator_code=_TEXT,
        effective_at=_TIME,
        billing_days=_TEXT,
        price=_MONEY,
    ),
    # Refunds issued through a refund message or paid manually.
    "refund_ledger": _table(
        entry_id=_ID,
        booked_at=_TIME,
        refund_trx_id=_ID,
        charge_trx_id=_ID,
        payout=_MONEY,
    ),
    # Maintained manually by the analysts.
    "rule_sheet": _table(
        rule_order=_ID,
        country_code=_TEXT,
        gateway=_TEXT,
        operator_code=_TEXT,
        service_identifier1=_TEXT,
        service_identifier2=_TEXT,
        handled_by=_TEXT,
        billing_frequency=_TEXT,
        minimum_expected_transactions=_TEXT,
        maximum_expected_transactions=_TEXT,
        receives_dns=_TEXT,
        notes=_TEXT,
    ),
    "pasted_lines": _table(line_id=_ID, country_code=_TEXT, line=_TEXT),
}
