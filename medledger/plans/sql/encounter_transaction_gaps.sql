-- with: silver_encounters, fact_transactions
WITH enc AS (
    SELECT DISTINCT src_encounterid AS e, datasource AS ds
    FROM silver_encounters WHERE is_current AND NOT is_quarantined
),
idle AS (
    SELECT ds, count(*) AS n FROM enc
    WHERE NOT EXISTS (SELECT 1 FROM fact_transactions f WHERE f.encounterid = enc.e AND f.datasource = enc.ds)
    GROUP BY ds
),
orphan AS (
    SELECT datasource AS ds, count(*) AS n FROM fact_transactions f
    WHERE NOT EXISTS (SELECT 1 FROM enc WHERE enc.e = f.encounterid AND enc.ds = f.datasource)
    GROUP BY 1
)
SELECT coalesce(idle.ds, orphan.ds) AS datasource, coalesce(idle.n, 0) AS encounters_without_transactions,
       coalesce(orphan.n, 0) AS transactions_without_encounter
FROM idle FULL OUTER JOIN orphan ON idle.ds IS NOT DISTINCT FROM orphan.ds
