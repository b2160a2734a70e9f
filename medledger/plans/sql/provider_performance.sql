-- with: fact_transactions, gold_dim_providers, gold_dim_departments
WITH per AS (
    SELECT fk_providerid, count(*) AS transaction_count, count(DISTINCT fk_patientid) AS distinct_patients,
           CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS billed,
           CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS paid
    FROM fact_transactions GROUP BY 1
),
v AS (
    SELECT providerid AS k,
           CASE WHEN count(firstname) = count(*) AND min(firstname) = max(firstname) THEN min(firstname) END AS firstname,
           CASE WHEN count(lastname) = count(*) AND min(lastname) = max(lastname) THEN min(lastname) END AS lastname,
           CASE WHEN count(deptid) = count(*) AND min(deptid) = max(deptid) THEN min(deptid) END AS home
    FROM gold_dim_providers WHERE providerid IS NOT NULL GROUP BY 1
),
d AS (
    SELECT dept_id AS k,
           CASE WHEN count(name) = count(*) AND min(name) = max(name) THEN min(name) END AS department_name
    FROM gold_dim_departments WHERE dept_id IS NOT NULL GROUP BY 1
)
SELECT per.fk_providerid, v.firstname, v.lastname, d.department_name, transaction_count, distinct_patients,
       billed, paid, CASE WHEN billed <> 0 THEN CAST(paid AS DOUBLE) / CAST(billed AS DOUBLE) END AS paid_ratio
FROM per LEFT JOIN v ON per.fk_providerid = v.k LEFT JOIN d ON v.home = d.k
