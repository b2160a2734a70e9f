-- with: silver_encounters, fact_transactions
WITH visits AS (
    SELECT patientid || '-' || datasource AS patient_key, encounterdate, src_encounterid AS e, datasource AS ds
    FROM silver_encounters WHERE is_current AND NOT is_quarantined AND encounterdate IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN encounterdate - lag(encounterdate) OVER w <= 30 THEN 0 ELSE 1 END AS starts
    FROM visits WINDOW w AS (PARTITION BY patient_key ORDER BY encounterdate, e)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY patient_key ORDER BY encounterdate, e) AS episode FROM marked),
money AS (
    SELECT encounterid AS e, datasource AS ds, count(*) AS n,
           sum(coalesce(round(CAST(amount AS DECIMAL(28,10)), 2), 0)) AS billed, sum(coalesce(round(CAST(paidamount AS DECIMAL(28,10)), 2), 0)) AS paid
    FROM fact_transactions GROUP BY 1, 2
)
SELECT patient_key, min(encounterdate) AS episode_start, max(encounterdate) AS episode_end, count(*) AS visit_count,
       coalesce(sum(n), 0)::BIGINT AS transaction_count, coalesce(sum(billed), 0)::DECIMAL(18,2) AS billed, coalesce(sum(paid), 0)::DECIMAL(18,2) AS paid
FROM numbered LEFT JOIN money USING (e, ds)
GROUP BY patient_key, episode
