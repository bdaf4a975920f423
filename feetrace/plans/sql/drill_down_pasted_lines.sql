-- The linked rows that equal every field of each pasted line.
SELECT line_id, linked.*
FROM (SELECT *, string_split(line, chr(9)) AS field FROM pasted_lines) AS pasted
JOIN linked_attempts AS linked
    ON linked.country_code = pasted.country_code AND platform = field[1]
WHERE (len(field) < 2 OR gateway = field[2])
    AND (len(field) < 3 OR operator_code = field[3])
    AND (len(field) < 4 OR service_identifier1 = field[4])
    AND (len(field) < 5 OR service_identifier2 = field[5])
    AND (
        len(field) < 6
        OR frequency = try_cast(regexp_extract(field[6], '^ *[+-]?[0-9]+ *$') AS INTEGER)
    )
