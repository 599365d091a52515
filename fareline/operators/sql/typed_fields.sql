-- Every field of every data line, read both as an integer and as a double.
-- uses: split_data_lines
SELECT * EXCLUDE (bare),
    [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END FOR x IN bare] AS integers,
    [
        CASE WHEN regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)')
            THEN CAST(x AS DOUBLE) END
        FOR x IN bare
    ] AS doubles
FROM (
    SELECT *, [
        CASE WHEN NOT regexp_matches(x, '(^|[^0-9])_|_([^0-9]|$)')
            THEN translate(regexp_replace(x, '^[\t-\r ]+|[\t-\r ]+$|_', '', 'g'), 'AEFINTY', 'aefinty') END
        FOR x IN fields
    ] AS bare
    FROM split_data_lines
)
