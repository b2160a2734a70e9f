-- with: fact_transactions, gold_dim_patients, gold_dim_providers, gold_dim_departments, gold_dim_icd_codes, gold_dim_cpt_codes
-- Each fact row once with dimension attributes; an attribute on which the
-- matching dimension rows disagree is NULL.
WITH p AS (
    SELECT patient_key AS k,
           CASE WHEN count(firstname) = count(*) AND min(firstname) = max(firstname) THEN min(firstname) END AS patient_firstname,
           CASE WHEN count(lastname) = count(*) AND min(lastname) = max(lastname) THEN min(lastname) END AS patient_lastname,
           CASE WHEN count(gender) = count(*) AND min(gender) = max(gender) THEN min(gender) END AS patient_gender,
           CASE WHEN count(dob) = count(*) AND min(dob) = max(dob) THEN min(dob) END AS patient_dob
    FROM gold_dim_patients WHERE patient_key IS NOT NULL GROUP BY 1
),
v AS (
    SELECT providerid AS k,
           CASE WHEN count(firstname) = count(*) AND min(firstname) = max(firstname) THEN min(firstname) END AS provider_firstname,
           CASE WHEN count(lastname) = count(*) AND min(lastname) = max(lastname) THEN min(lastname) END AS provider_lastname,
           CASE WHEN count(npi) = count(*) AND min(npi) = max(npi) THEN min(npi) END AS provider_npi
    FROM gold_dim_providers WHERE providerid IS NOT NULL GROUP BY 1
),
d AS (
    SELECT dept_id AS k,
           CASE WHEN count(name) = count(*) AND min(name) = max(name) THEN min(name) END AS department_name
    FROM gold_dim_departments WHERE dept_id IS NOT NULL GROUP BY 1
),
i AS (
    SELECT icd_code AS k,
           CASE WHEN count(code_description) = count(*) AND min(code_description) = max(code_description)
                THEN min(code_description) END AS icd_description
    FROM gold_dim_icd_codes WHERE icd_code IS NOT NULL GROUP BY 1
),
c AS (
    SELECT cpt_codes AS k,
           CASE WHEN count(procedure_code_descriptions) = count(*)
                 AND min(procedure_code_descriptions) = max(procedure_code_descriptions)
                THEN min(procedure_code_descriptions) END AS cpt_description,
           CASE WHEN count(procedure_code_category) = count(*)
                 AND min(procedure_code_category) = max(procedure_code_category)
                THEN min(procedure_code_category) END AS cpt_category
    FROM gold_dim_cpt_codes WHERE cpt_codes IS NOT NULL GROUP BY 1
)
SELECT f.transactionid_key, f.datasource, f.servicedate, f.amount, f.paidamount,
       p.patient_firstname, p.patient_lastname, p.patient_gender, p.patient_dob,
       v.provider_firstname, v.provider_lastname, v.provider_npi, d.department_name,
       i.icd_description, c.cpt_description, c.cpt_category
FROM fact_transactions f
LEFT JOIN p ON f.fk_patientid = p.k
LEFT JOIN v ON f.fk_providerid = v.k
LEFT JOIN d ON f.fk_deptid = d.k
LEFT JOIN i ON f.icdcode = i.k
LEFT JOIN c ON f.procedurecode = c.k
