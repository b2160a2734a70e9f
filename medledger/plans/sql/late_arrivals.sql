-- Per site and load: rows loaded and rows modified before the previous load's date.
WITH loads AS (
    SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS prev
    FROM (SELECT DISTINCT loaded_at FROM emr_transactions)
)
SELECT t.datasource, t.loaded_at, count(*) AS rows_loaded,
       count(*) FILTER (WHERE l.prev IS NOT NULL AND t.modifieddate < CAST(timezone('UTC', l.prev) AS DATE)) AS late_rows
FROM emr_transactions t JOIN loads l ON t.loaded_at = l.loaded_at
GROUP BY 1, 2
