-- with: silver_patients
SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob,
       address, datasource
FROM silver_patients WHERE is_current AND NOT is_quarantined
