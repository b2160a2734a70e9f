-- with: fact_transactions, gold_dim_departments
WITH per AS (
    SELECT fk_deptid, count(*) AS transaction_count, count(DISTINCT fk_patientid) AS distinct_patients,
           CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS billed,
           CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS paid
    FROM fact_transactions GROUP BY 1
),
d AS (
    SELECT dept_id AS k,
           CASE WHEN count(name) = count(*) AND min(name) = max(name) THEN min(name) END AS department_name
    FROM gold_dim_departments WHERE dept_id IS NOT NULL GROUP BY 1
)
SELECT per.fk_deptid, d.department_name, transaction_count, distinct_patients, billed, paid
FROM per LEFT JOIN d ON per.fk_deptid = d.k
