-- with: gold_dim_patients
-- Patient records with the key that all records of one person share.
WITH records AS (
    SELECT patient_key, datasource, dob, regexp_replace(ssn, '[^0-9]', '', 'g') AS digits FROM gold_dim_patients
)
SELECT r.patient_key, coalesce(min(o.patient_key), r.patient_key) AS person_key,
       greatest(count(o.patient_key), 1) AS record_count, greatest(count(DISTINCT o.datasource), 1) AS site_count
FROM records r LEFT JOIN records o ON r.digits = o.digits AND r.dob = o.dob AND length(r.digits) = 9
GROUP BY r.patient_key
