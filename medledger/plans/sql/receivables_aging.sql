-- with: fact_transactions
WITH open AS (
    SELECT datasource,
           CASE WHEN servicedate IS NULL THEN NULL
                WHEN DATE '2024-04-01' - servicedate <= 30 THEN '0-30'
                WHEN DATE '2024-04-01' - servicedate <= 60 THEN '31-60'
                WHEN DATE '2024-04-01' - servicedate <= 90 THEN '61-90'
                WHEN DATE '2024-04-01' - servicedate <= 120 THEN '91-120'
                ELSE '121+' END AS bucket,
           coalesce(CAST(amount AS DECIMAL(18,2)), 0) - coalesce(CAST(paidamount AS DECIMAL(18,2)), 0) AS outstanding
    FROM fact_transactions
)
SELECT datasource, bucket, count(*) AS open_items, CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding
FROM open WHERE outstanding > 0 GROUP BY 1, 2
