"""Synthetic source tables, randomly generated from small sets of edge-case values.

Low cardinality forces key collisions, tied and boundary timestamps, and unmatched lookup keys.
"""

from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.tables import DAY, HOUR, LONG_AGO, MONDAY, SECOND, WEEK

COUNTRIES = [
    "MY",
    "MY",
    "MY",
    "BE",
    "BE",
    "IQ",
    "GR",
    "GR",
    "NA",
    "ZA",
    "my",
    "a/é %",
    "*",
    "",
]
GATEWAYS = ["GW1", "GW1", "GW1", "GW2", "GW2", "", "*", None]
OPERATORS = ["OP1", "OP1", "OP1", "OP2", "OP2", "Unknown", "", None]
KEYWORDS = [
    "QUIZ",
    "QUIZ",
    "QUIZ",
    "ON QUIZ",
    "OON N QUIZ",
    "Unknown",
    "None",
    "لغز",
    "",
    None,
]
SHORTCODES = [3000, 3000, 3000, 7, None]
PHONES = [100, 100, 100, *range(101, 112), None]
PHONE_TEXTS = [
    *(phone and str(phone) for phone in PHONES),
    "+101",
    " 00102.0 ",
    "00",
    "",
]
TRACKING_IDS = [None] * 14 + [f"t{n}" for n in range(10)] + ["100", "Unknown", ""]
STATUSES = (
    ["Delivered"] * 3
    + ["Failed"] * 4
    + ["delivered", "Delivered ", ' "a",\r\n\\', "", None]
)
TARIFFS = [
    *map(Decimal, ["2.00"] * 8 + ["0.50", "0.50", "0", "-2.00", "9999999999.99"]),
    None,
]
THRESHOLDS = [
    "1",
    "1",
    "2",
    " 3 ",
    "0.5",
    "1e1",
    "-1",
    "-.5",
    "?",
    "3-5",
    "NaN",
    "1d",
    "",
    None,
]
NOTES = [
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf\r",
    " spaced ",
    "back\\",
    "NA",
    "😀",
    "",
    None,
]


def generate_messy_tables(seed):
    """Return random rows for every source table, keyed by table name."""
    choice = Random(seed).choice

    def random_timestamp():
        day = (
            MONDAY
            + choice([-5, -4, -3, -2, -1, -1, 0, 0, 0, 0, 1]) * WEEK
            + choice([0, 0, 2]) * DAY
        )
        jitter = choice([0, 0, 0, 1, 60, 60.000001, -0.000001, 30.5]) * SECOND
        return choice([day + choice([0, 0, 6, 8, 12]) * HOUR + jitter] * 20 + [None])

    def random_start_time():
        return choice([LONG_AGO, LONG_AGO, random_timestamp()])

    def generate_rows(id_column, num_rows, **columns):
        return [
            {id_column: row_id}
            | {
                name: spec() if callable(spec) else choice(spec)
                for name, spec in columns.items()
            }
            for row_id in range(1, num_rows + 1)
        ]

    def with_blanks_and_wildcards(values):
        return [*values, *[None] * len(values), "*", "*", ""]

    def random_report_line():
        fields = [["a_main", "b"], GATEWAYS, OPERATORS, SHORTCODES, KEYWORDS]
        cells = [str(choice(values)) for values in fields]
        cells += [choice(["-1", " +03 ", "1", "3.0", "", "99999999999"]), "more"]
        return "\t".join(cells[: choice([1, 2, 3, 4, 5, 6, 6, 7])])

    foreign_keys = [1, 1, 2, 2, 3, 4, 5, 6, 99, None]
    service_groups = [gateway and f"XX_{gateway}" for gateway in GATEWAYS]
    transactions = generate_rows(
        "trx_id",
        2500,
        country_code=[*COUNTRIES, None],
        ts=random_timestamp,
        tracking_id=TRACKING_IDS,
        msisdn=PHONE_TEXTS,
        gateway=GATEWAYS,
        operator_code=OPERATORS,
        service_identifier1=["3000", "3000", "3000", "7", None],
        service_identifier2=KEYWORDS,
        platform=["a_main", "a_main", "a_alt", "b", None],
        tariff=TARIFFS,
        dnstatus=STATUSES,
    )
    changes = [
        choice([{}, {"dnstatus": "Failed"}, {"ts": random_timestamp()}])
        for _ in range(400)
    ]
    reloads = [choice(transactions) | change for change in changes]
    load_delays = [timedelta(0), timedelta(0), HOUR, 5 * DAY, WEEK, 3 * WEEK]
    return {
        "billing_transactions": [
            row | {"loaded_at": (row["ts"] or MONDAY) + choice(load_delays)}
            for row in transactions + reloads
        ],
        "a_account": generate_rows(
            "accountid",
            260,
            country_code=COUNTRIES,
            alt_platform=[0, 0, 1, 2, None],
            mphone=PHONES,
            status=["A", "A", "I", "I", "a", "active", None],
            createdate=random_start_time,
            updatedate=random_timestamp,
            servicegroup=service_groups,
            moperator=OPERATORS,
            serviceid=[1, 1, 2, 2, 3, 99, None],
            shortcode=SHORTCODES,
        ),
        "a_service": [
            row
            for country in sorted(set(COUNTRIES))
            for row in generate_rows(
                "serviceid", 3, country_code=[country], smskeyword=KEYWORDS
            )
        ],
        "a_sub_schedule": generate_rows(
            "scheduleid",
            90,
            country_code=COUNTRIES,
            servicegroup=service_groups,
            shortcode=SHORTCODES,
            serviceid=[1, 1, 2, 3, -1, None],
            price=TARIFFS,
            frequency=["1", "1,3,5", "1,3,5", " 1 ,3", "1,1", "1,2,", "13", "", None],
            status=["A", "A", "I", None],
            telco=["OP1", "OP1,OP2", "OP1, OP2", "OP1,OP1,", "", None],
            updatedate=[LONG_AGO, MONDAY, MONDAY, None],
        ),
        "b_subscription": generate_rows(
            "subscription_id",
            120,
            msisdn=PHONE_TEXTS,
            status=[
                "active",
                "active",
                "inactive",
                "inactive",
                "Active",
                "active ",
                "A",
                None,
            ],
            create_date_time=random_start_time,
            update_date_time=random_timestamp,
            gateway_id=foreign_keys,
            operator_id=[*range(1, 13), 99, None],
            scenario_service_id=foreign_keys,
            product_distribution_id=foreign_keys,
            tracking_id=TRACKING_IDS,
        ),
        "b_gateway": generate_rows("id", 6, code=["gw1", "Gw2", "gw1", "", None]),
        "b_operator": generate_rows(
            "id", 12, fqn=OPERATORS, country_code=[*COUNTRIES, None]
        ),
        "b_scenario_service": generate_rows("id", 6, service_name=["Club", "", None]),
        "b_product_distribution": generate_rows(
            "id", 6, product_id=foreign_keys, product_identifier_2=KEYWORDS
        ),
        "b_product": generate_rows("id", 6, product_identifier_1=["3000", None]),
        "rule_sheet": generate_rows(
            "rule_order",
            70,
            country_code=[*(country for country in COUNTRIES if country != "ZA"), None],
            gateway=with_blanks_and_wildcards(GATEWAYS),
            operator_code=with_blanks_and_wildcards(OPERATORS),
            service_identifier1=with_blanks_and_wildcards(["3000", "None"]),
            service_identifier2=with_blanks_and_wildcards(KEYWORDS),
            handled_by=["north", "équipe sud", "../up", "x" * 300, "", None],
            billing_frequency=["1", " 3 ", "-1", "weekly", "1234567890", None],
            minimum_expected_transactions=[*THRESHOLDS, "-1", "-1"],
            maximum_expected_transactions=[*THRESHOLDS, " -2", "-1.0"],
            receives_dns=["yes", "no", None],
            notes=NOTES,
        ),
        "pasted_lines": generate_rows(
            "line_id",
            120,
            country_code=[*COUNTRIES, None],
            line=lambda: choice([random_report_line()] * 20 + ["", "b\t", None]),
        ),
        "a_account_history": 2
        * generate_rows(
            "change_id",
            3000,
            country_code=[*COUNTRIES, None],
            accountid=[*range(1, 150), None],
            changed_at=lambda: choice(
                [LONG_AGO, random_timestamp(), random_timestamp(), random_timestamp()]
            ),
            status=["A", "A", "A", "I", "A ", None],
        ),
        "b_subscription_history": generate_rows(
            "change_id",
            400,
            subscription_id=[*range(1, 80), *[7] * 40, 999, None],
            changed_at=random_timestamp,
            status=["active", "active", "active", "inactive", "Active", None],
        ),
        "a_schedule_history": generate_rows(
            "change_id",
            300,
            country_code=[*COUNTRIES, None],
            serviceid=[1, 1, 2, None],
            operator_code=OPERATORS,
            effective_at=random_timestamp,
            billing_days=["1", "1", "1,3", "", None],
            price=TARIFFS,
        ),
        "refund_ledger": generate_rows(
            "entry_id",
            6000,
            refund_trx_id=lambda: choice(
                [None, choice(transactions)["trx_id"], choice(transactions)["trx_id"]]
            ),
            charge_trx_id=[*range(2600), None],
            payout=TARIFFS,
        ),
    }
