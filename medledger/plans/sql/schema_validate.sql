-- Raw claim lines against the silver claim types: NULL and unreadable counts per column.
SELECT 'claimid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE claimid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'transactionid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE transactionid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'patientid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE patientid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'encounterid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE encounterid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'providerid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE providerid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'deptid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE deptid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'servicedate' AS column_name, 'ok' AS status, count(*) FILTER (WHERE servicedate IS NULL) AS null_count, count(*) FILTER (WHERE servicedate IS NOT NULL AND NOT (regexp_matches(trim(servicedate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(trim(servicedate) AS DATE) IS NOT NULL)) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'claimdate' AS column_name, 'ok' AS status, count(*) FILTER (WHERE claimdate IS NULL) AS null_count, count(*) FILTER (WHERE claimdate IS NOT NULL AND NOT (regexp_matches(trim(claimdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(trim(claimdate) AS DATE) IS NOT NULL)) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'payorid' AS column_name, 'ok' AS status, count(*) FILTER (WHERE payorid IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'claimamount' AS column_name, 'ok' AS status, count(*) FILTER (WHERE claimamount IS NULL) AS null_count, count(*) FILTER (WHERE claimamount IS NOT NULL AND NOT regexp_matches(trim(claimamount), '^[+-]?[0-9]+(\.[0-9]+)?$')) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'paidamount' AS column_name, 'ok' AS status, count(*) FILTER (WHERE paidamount IS NULL) AS null_count, count(*) FILTER (WHERE paidamount IS NOT NULL AND NOT regexp_matches(trim(paidamount), '^[+-]?[0-9]+(\.[0-9]+)?$')) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'claimstatus' AS column_name, 'ok' AS status, count(*) FILTER (WHERE claimstatus IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'payortype' AS column_name, 'ok' AS status, count(*) FILTER (WHERE payortype IS NULL) AS null_count, 0 AS uncastable_count FROM claim_files
UNION ALL
SELECT 'deductible' AS column_name, 'ok' AS status, count(*) FILTER (WHERE deductible IS NULL) AS null_count, count(*) FILTER (WHERE deductible IS NOT NULL AND NOT regexp_matches(trim(deductible), '^[+-]?[0-9]+(\.[0-9]+)?$')) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'coinsurance' AS column_name, 'ok' AS status, count(*) FILTER (WHERE coinsurance IS NULL) AS null_count, count(*) FILTER (WHERE coinsurance IS NOT NULL AND NOT regexp_matches(trim(coinsurance), '^[+-]?[0-9]+(\.[0-9]+)?$')) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'copay' AS column_name, 'ok' AS status, count(*) FILTER (WHERE copay IS NULL) AS null_count, count(*) FILTER (WHERE copay IS NOT NULL AND NOT regexp_matches(trim(copay), '^[+-]?[0-9]+(\.[0-9]+)?$')) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'insertdate' AS column_name, 'ok' AS status, count(*) FILTER (WHERE insertdate IS NULL) AS null_count, count(*) FILTER (WHERE insertdate IS NOT NULL AND NOT (regexp_matches(trim(insertdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(trim(insertdate) AS DATE) IS NOT NULL)) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'modifieddate' AS column_name, 'ok' AS status, count(*) FILTER (WHERE modifieddate IS NULL) AS null_count, count(*) FILTER (WHERE modifieddate IS NOT NULL AND NOT (regexp_matches(trim(modifieddate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(trim(modifieddate) AS DATE) IS NOT NULL)) AS uncastable_count FROM claim_files
UNION ALL
SELECT 'file_path', 'extra', count(*) FILTER (WHERE file_path IS NULL), 0 FROM claim_files
