-- with: silver_transactions, silver_patients
-- Current, valid transactions with the patient version in force when they were loaded.
SELECT t.transactionid_key, t.patientid || '-' || t.datasource AS fk_patientid, t.audit_insertdate AS recorded_at,
       p.firstname, p.lastname, p.gender, p.dob, NOT p.is_current AS superseded
FROM silver_transactions t
LEFT JOIN silver_patients p ON p.patient_key = t.patientid || '-' || t.datasource
     AND p.inserted_date <= t.audit_insertdate AND (p.is_current OR p.modified_date > t.audit_insertdate)
WHERE t.is_current AND NOT t.is_quarantined
