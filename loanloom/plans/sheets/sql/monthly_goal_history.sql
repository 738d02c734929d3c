WITH changed AS (
    SELECT * FROM (SELECT read_at, list(stored[1:11] ORDER BY row_no) AS content
                   FROM monthly_data GROUP BY read_at)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (ORDER BY read_at)
)
SELECT version, generate_subscripts(content, 1)::INT AS line, read_at AS changed_at,
       unnest(content) AS cells
FROM (SELECT *, row_number() OVER (ORDER BY read_at) AS version FROM changed)
