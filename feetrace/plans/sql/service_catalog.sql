-- Each service with the payload of its best rule.
SELECT
    s.*,
    best.rule_order,
    coalesce(COLUMNS('handled_by|billing_frequency|expected|receives_dns|notes'), '?'),
    coalesce(best.mutes, false) AS muted
FROM active_per_service AS s
NATURAL LEFT JOIN (FROM route_rules WHERE place = 1) AS best
LEFT JOIN filled_rules USING (rule_order)
