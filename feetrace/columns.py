"""Column names, keys and placeholder values shared across the audit."""

COUNTRY = "country_code"

# Columns that a rule in the rule sheet can match on, from least to most specific.
RULE_KEY = ("gateway", "operator_code", "service_identifier1", "service_identifier2")
# Columns that identify a service within a country, in report display and sort order.
SERVICE_FIELDS = ("platform", *RULE_KEY, "frequency")

# Ids are only unique within a country, so every key starts with the country.
SERVICE_KEY = (COUNTRY, *SERVICE_FIELDS)
SUBSCRIPTION_KEY = (COUNTRY, "platform", "accountid")
SCHEDULE_KEY = (COUNTRY, "serviceid", "operator_code")
CONNECTION_KEY = (COUNTRY, "gateway", "operator_code")
ROUTE_KEY = (COUNTRY, *RULE_KEY)
ATTEMPT_KEY = (COUNTRY, "tracking_id", "msisdn", *RULE_KEY, "platform")

ATTEMPT_COUNTS = ("total_transactions", "delivered_transactions")

# The common schema that subscriptions from every platform are mapped to.
SUBSCRIBER_COLUMNS = (
    *SUBSCRIPTION_KEY,
    "msisdn",
    "status",
    "createdate",
    "updatedate",
    "gateway",
    "operator_code",
    "serviceid",
    "service_identifier1",
    "service_identifier2",
    "tracking_id",
)

PLATFORM_A_ALT = "a_alt"
PLATFORM_A_MAIN = "a_main"
PLATFORM_B = "b"
PLATFORMS = (PLATFORM_A_ALT, PLATFORM_A_MAIN, PLATFORM_B)

# Rule sheet columns with the lower and upper bounds on a subscriber's weekly attempts.
MIN_EXPECTED_TRANSACTIONS = "minimum_expected_transactions"
MAX_EXPECTED_TRANSACTIONS = "maximum_expected_transactions"

WILDCARD = "*"  # a rule key that matches any value
NOT_STATED = "?"  # an expectation that is blank or not set by any rule
UNKNOWN = "Unknown"  # an id or identifier missing from the source; compared as a regular string
NO_IDENTIFIER = "None"  # a subscription's missing identifier; it never equals UNKNOWN
NOT_SET = -1  # a missing service id, tariff or billing frequency
MASKED_PHONE = (
    "9990000000000"  # the placeholder that gateways send for a masked phone number
)
