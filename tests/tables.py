"""Source row factories for tests. All data, including phone numbers, is synthetic.

With default values, `make_message()` is a successful billing attempt in the review week
for the subscriber created by `make_account()`.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feetrace.sources.schemas import SCHEMAS

MONDAY = datetime(2024, 1, 8)
NEXT_MONDAY = datetime(2024, 1, 15)
LONG_AGO = datetime(2023, 1, 1)
SECOND, HOUR, DAY, WEEK = (
    timedelta(**{unit: 1}) for unit in ("seconds", "hours", "days", "weeks")
)

_message_ids = count(1)


def make_account(accountid, **columns):
    return {
        "accountid": accountid,
        "country_code": "GR",
        "mphone": 100,
        "status": "A",
        "createdate": LONG_AGO,
        "updatedate": LONG_AGO,
        "servicegroup": "GR_GW",
        "moperator": "OP",
        "serviceid": 1,
        "shortcode": 3000,
    } | columns


def make_subscription(subscription_id, **columns):
    return {
        "subscription_id": subscription_id,
        "msisdn": "200",
        "status": "active",
        "create_date_time": LONG_AGO,
        "update_date_time": LONG_AGO,
        "gateway_id": 1,
        "operator_id": 1,
        "scenario_service_id": 9,
        "product_distribution_id": 1,
    } | columns


def make_schedule(scheduleid, **columns):
    return {
        "scheduleid": scheduleid,
        "country_code": "GR",
        "serviceid": 1,
        "price": Decimal("2.00"),
        "frequency": "1,3,5",
        "status": "A",
        "telco": "OP",
        "updatedate": LONG_AGO,
    } | columns


def make_rule(rule_order, minimum=None, maximum=None, **columns):
    return {
        "rule_order": rule_order,
        "country_code": "GR",
        "minimum_expected_transactions": minimum,
        "maximum_expected_transactions": maximum,
    } | columns


def make_message(ts=MONDAY + HOUR, **columns):
    return {
        "trx_id": next(_message_ids),
        "country_code": "GR",
        "ts": ts,
        "msisdn": "100",
        "gateway": "GW",
        "operator_code": "OP",
        "service_identifier1": "3000",
        "service_identifier2": "QUIZ",
        "platform": "a_main",
        "tariff": Decimal("2.00"),
        "dnstatus": "Delivered",
        "loaded_at": ts or MONDAY,
    } | columns


def messages(num_messages, ts=MONDAY + HOUR, **columns):
    return [make_message(ts, **columns) for _ in range(num_messages)]


_LOOKUPS = {
    "a_service": [
        {"serviceid": 1, "country_code": country, "smskeyword": "QUIZ"}
        for country in ("BE", "GR", "IQ", "MY")
    ],
    "b_gateway": [{"id": 1, "code": "gw"}],
    "b_operator": [{"id": 1, "fqn": "OP", "country_code": "GR"}],
    "b_scenario_service": [{"id": 9, "service_name": "Club"}],
    "b_product_distribution": [
        {"id": 1, "product_id": 1, "product_identifier_2": "daily"}
    ],
    "b_product": [{"id": 1, "product_identifier_1": "games"}],
    "rule_sheet": [make_rule(1)],
}


def write_table(path, table_name, rows):
    """Write `rows` to Parquet using the schema of `table_name`. Omitted columns are null."""
    pq.write_table(_to_arrow(table_name, rows), path)


def write_tables(folder, **rows):
    """Write all source tables. Unspecified tables are empty or use minimal default lookup rows."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet", name, rows.get(name, _LOOKUPS.get(name, []))
        )
    return str(folder)


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(_to_arrow(table_name, rows), SCHEMAS[table_name])


def _to_arrow(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
