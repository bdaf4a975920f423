-- The rule sheet with its blank cells filled, and its two thresholds also as numbers.
SELECT
    rule_order,
    coalesce(nullif(COLUMNS('country_code|gateway|operator_code|service_identifier'), ''), '*'),
    coalesce(nullif(COLUMNS('handled_by|billing_frequency|expected|receives_dns|notes'), ''), '?'),
    if(
        regexp_full_match(minimum_expected_transactions, '[ 0-9eE.+-]+'),
        try_cast(minimum_expected_transactions AS DOUBLE), NULL
    ) AS minimum,
    if(
        regexp_full_match(maximum_expected_transactions, '[ 0-9eE.+-]+'),
        try_cast(maximum_expected_transactions AS DOUBLE), NULL
    ) AS maximum
FROM rule_sheet
