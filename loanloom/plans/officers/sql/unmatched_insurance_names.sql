-- DuckDB measures edit distance in bytes, so each character in use is first given one byte.
WITH latest AS (SELECT max(read_at) AS read_at FROM sheet_rows WHERE book = 'insurance'),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY n) AS letters, string_agg(chr(n), '' ORDER BY n) AS bytes
    FROM (SELECT letter, (row_number() OVER ())::INT AS n
          FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '.')) AS letter FROM insurance_row))
), lost AS (
    SELECT name, count(*) AS sales_lost, (SELECT translate(name, letters, bytes) FROM alphabet)
               AS code
    FROM sale JOIN latest USING (read_at) WHERE user_id IS NULL GROUP BY name
), candidate AS (
    SELECT name, user_id, (SELECT translate(name, letters, bytes) FROM alphabet) AS code
    FROM directory_entry JOIN latest USING (read_at) WHERE user_id IS NOT NULL
)
SELECT l.name AS typed_name, sales_lost, c.name AS suggested_name, c.user_id AS suggested_user_id,
       levenshtein(l.code, c.code)::INT AS distance
FROM lost l LEFT JOIN candidate c ON levenshtein(l.code, c.code) <= 2
QUALIFY row_number() OVER (PARTITION BY l.name ORDER BY distance, c.name) = 1
