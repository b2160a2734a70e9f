-- with: fact_transactions, gold_dim_patients
WITH per AS (
    SELECT fk_patientid, count(*) AS transaction_count,
           CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS billed,
           CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS paid,
           min(servicedate) AS first_service_date, max(servicedate) AS last_service_date
    FROM fact_transactions GROUP BY 1
),
p AS (
    SELECT patient_key AS k,
           CASE WHEN count(firstname) = count(*) AND min(firstname) = max(firstname) THEN min(firstname) END AS firstname,
           CASE WHEN count(lastname) = count(*) AND min(lastname) = max(lastname) THEN min(lastname) END AS lastname
    FROM gold_dim_patients WHERE patient_key IS NOT NULL GROUP BY 1
)
SELECT per.fk_patientid, p.firstname, p.lastname, transaction_count, billed, paid,
       CAST(billed - paid AS DECIMAL(18,2)) AS balance, first_service_date, last_service_date
FROM per LEFT JOIN p ON per.fk_patientid = p.k
