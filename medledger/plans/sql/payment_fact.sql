-- with: fact_transactions, valid_claims
WITH per_tx AS (
    SELECT transactionid AS tx, emr_datasource AS ds, count(*) AS claim_count,
           CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS payor_paid,
           CAST(sum(coalesce(CAST(deductible AS DECIMAL(18,2)), 0) + coalesce(CAST(coinsurance AS DECIMAL(18,2)), 0)
                    + coalesce(CAST(copay AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS patient_paid,
           min(claimdate) AS claim_date
    FROM valid_claims WHERE emr_datasource IS NOT NULL GROUP BY 1, 2
)
SELECT f.transactionid_key, f.datasource,
       coalesce(CAST(f.amount AS DECIMAL(18,2)), 0) AS charge_amount,
       coalesce(c.claim_count, 0) AS claim_count, c.payor_paid, c.patient_paid,
       CAST(coalesce(CAST(f.amount AS DECIMAL(18,2)), 0) - c.payor_paid - c.patient_paid AS DECIMAL(18,2)) AS adjustment,
       c.claim_date
FROM fact_transactions f LEFT JOIN per_tx c ON f.src_transactionid = c.tx AND f.datasource = c.ds
