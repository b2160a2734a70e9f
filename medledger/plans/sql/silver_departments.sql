-- Departments of both sites with site-qualified keys; repeats kept.
SELECT deptid || '-' || datasource AS dept_id, deptid AS src_dept_id, name, datasource,
       (deptid IS NULL OR name IS NULL) AS is_quarantined
FROM emr_departments
