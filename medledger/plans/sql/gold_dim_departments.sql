-- with: silver_departments
SELECT DISTINCT dept_id, src_dept_id, name, datasource
FROM silver_departments WHERE NOT is_quarantined
