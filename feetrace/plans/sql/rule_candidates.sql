-- The rules that fit each service.
SELECT s.* EXCLUDE (active_users), rule_order, score
FROM active_per_service AS s
NATURAL JOIN route_rules
