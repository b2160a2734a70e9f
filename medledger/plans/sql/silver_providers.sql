-- Providers of both sites, snake-case names, flagged, exact repeats removed.
SELECT DISTINCT providerid AS provider_id, firstname AS first_name, lastname AS last_name,
       specialization, deptid AS dept_id, npi, datasource,
       (providerid IS NULL OR deptid IS NULL) AS is_quarantined
FROM emr_providers
