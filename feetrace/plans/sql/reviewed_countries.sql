-- The countries that the rule sheet names.
SELECT DISTINCT country_code FROM rule_sheet WHERE country_code NOT IN ('', '*')
