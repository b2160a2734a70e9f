-- Raw rows and rows the quality rules would quarantine, per entity and site.
WITH flagged AS (
    SELECT 'patients' AS entity, datasource, (patientid IS NULL OR dob IS NULL OR firstname IS NULL) AS q FROM emr_patients_a
    UNION ALL SELECT 'patients', datasource, (id IS NULL OR dob IS NULL OR f_name IS NULL) FROM emr_patients_b
    UNION ALL SELECT 'encounters', datasource, (encounterid IS NULL OR patientid IS NULL) FROM emr_encounters
    UNION ALL SELECT 'transactions', datasource,
           (transactionid IS NULL OR encounterid IS NULL OR patientid IS NULL OR visitdate IS NULL) FROM emr_transactions
    UNION ALL SELECT 'claims',
           CASE WHEN contains(file_path, 'hospital1') THEN 'hosa' WHEN contains(file_path, 'hospital2') THEN 'hosb' END,
           (claimid IS NULL OR transactionid IS NULL OR patientid IS NULL
            OR NOT coalesce(regexp_matches(servicedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                            AND TRY_CAST(servicedate AS DATE) IS NOT NULL, FALSE))
           FROM claim_files
    UNION ALL SELECT 'cpt_codes', CAST(NULL AS VARCHAR), (cpt_codes IS NULL OR procedure_code_descriptions IS NULL) FROM cpt_files
    UNION ALL SELECT 'providers', datasource, (providerid IS NULL OR deptid IS NULL) FROM emr_providers
    UNION ALL SELECT 'departments', datasource, (deptid IS NULL OR name IS NULL) FROM emr_departments
)
SELECT entity, datasource, count(*) AS row_count, count(*) FILTER (WHERE q) AS quarantined_count
FROM flagged GROUP BY 1, 2
