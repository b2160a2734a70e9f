-- Silver patients history (both sites).
-- Type-2 history replayed over all loads: per load a key keeps its largest
-- row, a version starts when a key's row differs from its previous load,
-- and closes at the next version's load. NULL-key rows are kept once per
-- distinct content, stamped with their first load.
WITH conformed AS (
    SELECT patientid || '-' || datasource AS patient_key, patientid AS src_patientid,
           firstname, lastname, middlename, ssn, phonenumber, gender, dob, address,
           modifieddate AS src_modifieddate, datasource,
           (patientid IS NULL OR dob IS NULL OR firstname IS NULL) AS is_quarantined,
           loaded_at AS as_of
    FROM (
        SELECT patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address,
               modifieddate, datasource, loaded_at FROM emr_patients_a
        UNION ALL
        SELECT id, f_name, l_name, m_name, ssn, phonenumber, gender, dob, address,
               updated_date, datasource, loaded_at FROM emr_patients_b
    )
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patient_key, as_of ORDER BY src_modifieddate DESC NULLS LAST, patient_key DESC NULLS LAST, src_patientid DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, middlename DESC NULLS LAST, ssn DESC NULLS LAST, phonenumber DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST, address DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
    FROM conformed WHERE patient_key IS NOT NULL
),
per_load AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, (lag(as_of) OVER w IS NULL OR src_patientid IS DISTINCT FROM lag(src_patientid) OVER w OR firstname IS DISTINCT FROM lag(firstname) OVER w OR lastname IS DISTINCT FROM lag(lastname) OVER w OR middlename IS DISTINCT FROM lag(middlename) OVER w OR ssn IS DISTINCT FROM lag(ssn) OVER w OR phonenumber IS DISTINCT FROM lag(phonenumber) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w OR address IS DISTINCT FROM lag(address) OVER w OR src_modifieddate IS DISTINCT FROM lag(src_modifieddate) OVER w OR datasource IS DISTINCT FROM lag(datasource) OVER w OR is_quarantined IS DISTINCT FROM lag(is_quarantined) OVER w) AS is_new
    FROM per_load
    WINDOW w AS (PARTITION BY patient_key ORDER BY as_of)
),
versions AS (
    SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, src_modifieddate, datasource, is_quarantined,
           as_of AS inserted_date,
           coalesce(lead(as_of) OVER w, as_of) AS modified_date,
           lead(as_of) OVER w IS NULL AS is_current
    FROM flagged WHERE is_new
    WINDOW w AS (PARTITION BY patient_key ORDER BY as_of)
),
null_keys AS (
    SELECT patient_key, src_patientid, firstname, lastname, middlename, ssn, phonenumber, gender, dob, address, src_modifieddate, datasource, is_quarantined, min(as_of) AS inserted_date, min(as_of) AS modified_date, TRUE AS is_current
    FROM conformed WHERE patient_key IS NULL
    GROUP BY ALL
)
SELECT * FROM versions
UNION ALL
SELECT * FROM null_keys
