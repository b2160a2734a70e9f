-- with: gold_dim_patients, gold_dim_providers, gold_dim_departments, gold_dim_cpt_codes, gold_dim_icd_codes, gold_dim_npi
SELECT * FROM (
    SELECT 'dim_patients' AS dimension, patient_key AS key_value, count(*) AS row_count, count(DISTINCT d) AS distinct_rows
    FROM gold_dim_patients d WHERE patient_key IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT 'dim_providers', providerid, count(*), count(DISTINCT d) FROM gold_dim_providers d WHERE providerid IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT 'dim_departments', dept_id, count(*), count(DISTINCT d) FROM gold_dim_departments d WHERE dept_id IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT 'dim_cpt_codes', cpt_codes, count(*), count(DISTINCT d) FROM gold_dim_cpt_codes d WHERE cpt_codes IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT 'dim_icd_codes', icd_code, count(*), count(DISTINCT d) FROM gold_dim_icd_codes d WHERE icd_code IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT 'dim_npi', npi_id, count(*), count(DISTINCT d) FROM gold_dim_npi d WHERE npi_id IS NOT NULL GROUP BY 1, 2
) WHERE row_count > 1
