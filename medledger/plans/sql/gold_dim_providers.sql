-- with: silver_providers
SELECT provider_id AS providerid, first_name AS firstname, last_name AS lastname,
       dept_id || '-' || datasource AS deptid, npi, datasource
FROM silver_providers WHERE NOT is_quarantined
