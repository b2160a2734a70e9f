-- with: valid_claims
SELECT datasource, payorid, claimstatus, count(*) AS claim_count,
       CAST(sum(coalesce(CAST(claimamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS claimed,
       CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS paid,
       CAST(sum(coalesce(CAST(deductible AS DECIMAL(18,2)), 0) + coalesce(CAST(coinsurance AS DECIMAL(18,2)), 0)
                + coalesce(CAST(copay AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS patient_share,
       CASE WHEN sum(coalesce(CAST(claimamount AS DECIMAL(18,2)), 0)) <> 0
            THEN CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DOUBLE)
                 / CAST(sum(coalesce(CAST(claimamount AS DECIMAL(18,2)), 0)) AS DOUBLE) END AS paid_ratio
FROM valid_claims GROUP BY 1, 2, 3
