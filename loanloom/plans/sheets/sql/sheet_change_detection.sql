-- Every column but the digest: contents are compared directly.
SELECT book, tab, read_at, len(content) AS row_count,
       content IS DISTINCT FROM lag(content) OVER (PARTITION BY book, tab ORDER BY read_at)
           AS changed
FROM (SELECT book, tab, read_at, list(cells ORDER BY row_no) AS content FROM sheet_rows
    GROUP BY ALL)
