-- with: fact_transactions, valid_claims
SELECT transactionid_key, datasource, servicedate, amount, claimid
FROM fact_transactions f
WHERE NOT EXISTS (SELECT 1 FROM valid_claims c
                  WHERE c.transactionid = f.src_transactionid AND c.emr_datasource = f.datasource)
