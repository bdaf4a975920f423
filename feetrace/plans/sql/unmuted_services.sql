-- The services that reports show.
SELECT * EXCLUDE (rule_order, muted) FROM service_catalog WHERE NOT muted
