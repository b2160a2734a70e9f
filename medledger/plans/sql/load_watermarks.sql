-- Per active incremental source: the highest watermark, rows lacking one and all rows.
WITH stats AS (
    SELECT 'hos-a' AS ds, 'dbo.patients' AS t, 'modifieddate' AS wm, max(CAST(modifieddate AS TIMESTAMPTZ)) AS mx,
           count(*) FILTER (WHERE modifieddate IS NULL) AS nulls, count(*) AS total
    FROM emr_patients_a WHERE datasource = 'hos-a'
    UNION ALL
    SELECT 'hos-b', 'dbo.patients', 'updated_date', max(CAST(updated_date AS TIMESTAMPTZ)),
           count(*) FILTER (WHERE updated_date IS NULL), count(*)
    FROM emr_patients_b WHERE datasource = 'hos-b'
    UNION ALL
    SELECT datasource, 'dbo.encounters', 'modifieddate', max(timezone('UTC', CAST(modifieddate AS TIMESTAMP))),
           count(*) FILTER (WHERE modifieddate IS NULL), count(*)
    FROM emr_encounters GROUP BY datasource
    UNION ALL
    SELECT datasource, 'dbo.transactions', 'modifieddate', max(timezone('UTC', CAST(modifieddate AS TIMESTAMP))),
           count(*) FILTER (WHERE modifieddate IS NULL), count(*)
    FROM emr_transactions GROUP BY datasource
)
SELECT c.datasource, c.tablename, s.mx AS max_watermark, s.nulls AS null_rows, s.total AS total_rows
FROM load_config c JOIN stats s ON s.ds = c.datasource AND s.t = c.tablename AND s.wm = lower(c.watermark)
WHERE c.is_active = 1 AND c.loadtype = 'Incremental'
