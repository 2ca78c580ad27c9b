-- Every field of every line, read as each type. A field that does not fit a type is null there.
WITH split AS (
    SELECT *, if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'), [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ], NULL) AS texts
    FROM landed_lines
)
SELECT *,
       [if(regexp_full_match(t, '-?[0-9]+'), try_cast(t AS INTEGER), NULL) FOR t IN texts] AS ints,
       [if(regexp_full_match(t, '-?[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN texts] AS bigints,
       [if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'), try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS doubles,
       [if(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(t AS DATE), NULL) FOR t IN texts] AS dates
FROM split
