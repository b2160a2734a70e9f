-- Rows, distinct rows and exact repeats per raw table.
SELECT *, row_count - distinct_row_count AS duplicate_rows FROM (
SELECT 'emr_patients_a' AS table_name, (SELECT count(*) FROM emr_patients_a) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM emr_patients_a)) AS distinct_row_count
UNION ALL
SELECT 'emr_patients_b' AS table_name, (SELECT count(*) FROM emr_patients_b) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM emr_patients_b)) AS distinct_row_count
UNION ALL
SELECT 'emr_encounters' AS table_name, (SELECT count(*) FROM emr_encounters) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM emr_encounters)) AS distinct_row_count
UNION ALL
SELECT 'emr_transactions' AS table_name, (SELECT count(*) FROM emr_transactions) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM emr_transactions)) AS distinct_row_count
UNION ALL
SELECT 'emr_providers' AS table_name, (SELECT count(*) FROM emr_providers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM emr_providers)) AS distinct_row_count
UNION ALL
SELECT 'emr_departments' AS table_name, (SELECT count(*) FROM emr_departments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM emr_departments)) AS distinct_row_count
UNION ALL
SELECT 'claim_files' AS table_name, (SELECT count(*) FROM claim_files) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM claim_files)) AS distinct_row_count
UNION ALL
SELECT 'cpt_files' AS table_name, (SELECT count(*) FROM cpt_files) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM cpt_files)) AS distinct_row_count
UNION ALL
SELECT 'icd_nodes' AS table_name, (SELECT count(*) FROM icd_nodes) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM icd_nodes)) AS distinct_row_count
UNION ALL
SELECT 'npi_index' AS table_name, (SELECT count(*) FROM npi_index) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM npi_index)) AS distinct_row_count
UNION ALL
SELECT 'npi_details' AS table_name, (SELECT count(*) FROM npi_details) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM npi_details)) AS distinct_row_count
UNION ALL
SELECT 'load_config' AS table_name, (SELECT count(*) FROM load_config) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM load_config)) AS distinct_row_count
)
