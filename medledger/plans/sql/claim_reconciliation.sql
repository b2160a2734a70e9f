-- with: fact_transactions, valid_claims
WITH c AS (
    SELECT claimid_key, transactionid, datasource, emr_datasource,
           CAST(claimamount AS DECIMAL(18,2)) AS claim_amount
    FROM valid_claims WHERE claimid_key IS NOT NULL
),
j AS (
    SELECT c.*, CAST(f.amount AS DECIMAL(18,2)) AS fact_amount, f.transactionid_key IS NOT NULL AS hit
    FROM c LEFT JOIN fact_transactions f
      ON c.transactionid = f.src_transactionid AND c.emr_datasource = f.datasource
),
per AS (
    SELECT claimid_key, transactionid, datasource, claim_amount,
           count(*) FILTER (WHERE hit) AS matches,
           count(*) FILTER (WHERE hit AND (claim_amount IS NULL OR fact_amount IS NULL OR claim_amount <> fact_amount)) AS differing,
           min(fact_amount) FILTER (WHERE hit AND (claim_amount IS NULL OR fact_amount IS NULL OR claim_amount <> fact_amount)) AS fact_amount
    FROM j GROUP BY 1, 2, 3, 4
)
SELECT claimid_key, transactionid, datasource, claim_amount,
       CASE WHEN matches > 0 THEN fact_amount END AS fact_amount,
       CASE WHEN matches = 0 THEN 'no_transaction' ELSE 'amount_mismatch' END AS issue
FROM per WHERE matches = 0 OR differing > 0
