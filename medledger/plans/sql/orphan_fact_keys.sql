-- with: fact_transactions, gold_dim_patients, gold_dim_providers, gold_dim_departments, gold_dim_icd_codes, gold_dim_cpt_codes
SELECT 'patient' AS relation, count(*) AS orphan_rows, count(DISTINCT fk_patientid) AS orphan_keys
FROM fact_transactions f WHERE NOT EXISTS (SELECT 1 FROM gold_dim_patients d WHERE d.patient_key = f.fk_patientid)
UNION ALL
SELECT 'provider', count(*), count(DISTINCT fk_providerid)
FROM fact_transactions f WHERE NOT EXISTS (SELECT 1 FROM gold_dim_providers d WHERE d.providerid = f.fk_providerid)
UNION ALL
SELECT 'department', count(*), count(DISTINCT fk_deptid)
FROM fact_transactions f WHERE NOT EXISTS (SELECT 1 FROM gold_dim_departments d WHERE d.dept_id = f.fk_deptid)
UNION ALL
SELECT 'icd', count(*), count(DISTINCT icdcode)
FROM fact_transactions f WHERE NOT EXISTS (SELECT 1 FROM gold_dim_icd_codes d WHERE d.icd_code = f.icdcode)
UNION ALL
SELECT 'cpt', count(*), count(DISTINCT procedurecode)
FROM fact_transactions f WHERE NOT EXISTS (SELECT 1 FROM gold_dim_cpt_codes d WHERE d.cpt_codes = f.procedurecode)
