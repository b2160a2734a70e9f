-- with: silver_patients, silver_encounters, silver_transactions, silver_claims, silver_cpt_codes, silver_npi
-- Per silver entity and load: versions inserted, versions closed and NULL-key rows added.
WITH events AS (
    SELECT 'patients' AS entity, inserted_date AS load_time, 1 AS ins, 0 AS closed, CAST(patient_key IS NULL AS INT) AS nul FROM silver_patients
    UNION ALL
    SELECT 'patients', modified_date, 0, 1, 0 FROM silver_patients WHERE NOT is_current
    UNION ALL
    SELECT 'encounters' AS entity, audit_insertdate AS load_time, 1 AS ins, 0 AS closed, CAST(encounter_key IS NULL AS INT) AS nul FROM silver_encounters
    UNION ALL
    SELECT 'encounters', audit_modifieddate, 0, 1, 0 FROM silver_encounters WHERE NOT is_current
    UNION ALL
    SELECT 'transactions' AS entity, audit_insertdate AS load_time, 1 AS ins, 0 AS closed, CAST(transactionid_key IS NULL AS INT) AS nul FROM silver_transactions
    UNION ALL
    SELECT 'transactions', audit_modifieddate, 0, 1, 0 FROM silver_transactions WHERE NOT is_current
    UNION ALL
    SELECT 'claims' AS entity, audit_insertdate AS load_time, 1 AS ins, 0 AS closed, CAST(claimid_key IS NULL AS INT) AS nul FROM silver_claims
    UNION ALL
    SELECT 'claims', audit_modifieddate, 0, 1, 0 FROM silver_claims WHERE NOT is_current
    UNION ALL
    SELECT 'cpt_codes' AS entity, audit_insertdate AS load_time, 1 AS ins, 0 AS closed, CAST(cpt_codes IS NULL AS INT) AS nul FROM silver_cpt_codes
    UNION ALL
    SELECT 'cpt_codes', audit_modifieddate, 0, 1, 0 FROM silver_cpt_codes WHERE NOT is_current
    UNION ALL
    SELECT 'npi' AS entity, timezone('UTC', CAST(inserted_date AS TIMESTAMP)) AS load_time, 1 AS ins, 0 AS closed, CAST(npi_id IS NULL AS INT) AS nul FROM silver_npi
    UNION ALL
    SELECT 'npi', timezone('UTC', CAST(updated_date AS TIMESTAMP)), 0, 1, 0 FROM silver_npi WHERE NOT is_current_flag
)
SELECT entity, load_time, sum(ins) AS versions_inserted, sum(closed) AS versions_closed,
       sum(nul) AS null_key_rows_added
FROM events GROUP BY 1, 2
