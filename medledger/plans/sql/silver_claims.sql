-- Silver claims history; a load is one month of files.
-- Type-2 history replayed over all loads: per load a key keeps its largest
-- row, a version starts when a key's row differs from its previous load,
-- and closes at the next version's load. NULL-key rows are kept once per
-- distinct content, stamped with their first load.
WITH conformed AS (
    SELECT claimid || '-' || datasource AS claimid_key, claimid AS src_claimid, transactionid,
           patientid, encounterid, providerid, deptid, service_date, CASE WHEN regexp_matches(claimdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(claimdate AS DATE) END AS claimdate,
           payorid, CASE WHEN regexp_matches(claimamount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(claimamount AS DOUBLE) END AS claimamount, CASE WHEN regexp_matches(paidamount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(paidamount AS DOUBLE) END AS paidamount,
           claimstatus, payortype, CASE WHEN regexp_matches(deductible, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(deductible AS DOUBLE) END AS deductible,
           CASE WHEN regexp_matches(coinsurance, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(coinsurance AS DOUBLE) END AS coinsurance, CASE WHEN regexp_matches(copay, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(copay AS DOUBLE) END AS copay,
           CASE WHEN regexp_matches(insertdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(insertdate AS DATE) END AS src_insertdate, CASE WHEN regexp_matches(modifieddate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(modifieddate AS DATE) END AS src_modifieddate, datasource,
           (claimid IS NULL OR transactionid IS NULL OR patientid IS NULL OR service_date IS NULL) AS is_quarantined,
           timezone('UTC', CAST(make_date(CAST(regexp_extract(file_path, '_([0-9]{4})_([0-9]{2})\.csv$', 1) AS INT),
                                          CAST(regexp_extract(file_path, '_([0-9]{4})_([0-9]{2})\.csv$', 2) AS INT), 1)
                                + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 2 HOUR) AS as_of
    FROM (
        SELECT *, CASE WHEN regexp_matches(servicedate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(servicedate AS DATE) END AS service_date,
               CASE WHEN contains(file_path, 'hospital1') THEN 'hosa'
                    WHEN contains(file_path, 'hospital2') THEN 'hosb' END AS datasource
        FROM claim_files
    )
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY claimid_key, as_of ORDER BY src_modifieddate DESC NULLS LAST, claimid_key DESC NULLS LAST, src_claimid DESC NULLS LAST, transactionid DESC NULLS LAST, patientid DESC NULLS LAST, encounterid DESC NULLS LAST, providerid DESC NULLS LAST, deptid DESC NULLS LAST, service_date DESC NULLS LAST, claimdate DESC NULLS LAST, payorid DESC NULLS LAST, claimamount DESC NULLS LAST, paidamount DESC NULLS LAST, claimstatus DESC NULLS LAST, payortype DESC NULLS LAST, deductible DESC NULLS LAST, coinsurance DESC NULLS LAST, copay DESC NULLS LAST, src_insertdate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
    FROM conformed WHERE claimid_key IS NOT NULL
),
per_load AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, (lag(as_of) OVER w IS NULL OR src_claimid IS DISTINCT FROM lag(src_claimid) OVER w OR transactionid IS DISTINCT FROM lag(transactionid) OVER w OR patientid IS DISTINCT FROM lag(patientid) OVER w OR encounterid IS DISTINCT FROM lag(encounterid) OVER w OR providerid IS DISTINCT FROM lag(providerid) OVER w OR deptid IS DISTINCT FROM lag(deptid) OVER w OR service_date IS DISTINCT FROM lag(service_date) OVER w OR claimdate IS DISTINCT FROM lag(claimdate) OVER w OR payorid IS DISTINCT FROM lag(payorid) OVER w OR claimamount IS DISTINCT FROM lag(claimamount) OVER w OR paidamount IS DISTINCT FROM lag(paidamount) OVER w OR claimstatus IS DISTINCT FROM lag(claimstatus) OVER w OR payortype IS DISTINCT FROM lag(payortype) OVER w OR deductible IS DISTINCT FROM lag(deductible) OVER w OR coinsurance IS DISTINCT FROM lag(coinsurance) OVER w OR copay IS DISTINCT FROM lag(copay) OVER w OR src_insertdate IS DISTINCT FROM lag(src_insertdate) OVER w OR src_modifieddate IS DISTINCT FROM lag(src_modifieddate) OVER w OR datasource IS DISTINCT FROM lag(datasource) OVER w OR is_quarantined IS DISTINCT FROM lag(is_quarantined) OVER w) AS is_new
    FROM per_load
    WINDOW w AS (PARTITION BY claimid_key ORDER BY as_of)
),
versions AS (
    SELECT claimid_key, src_claimid, transactionid, patientid, encounterid, providerid, deptid, service_date, claimdate, payorid, claimamount, paidamount, claimstatus, payortype, deductible, coinsurance, copay, src_insertdate, src_modifieddate, datasource, is_quarantined,
           as_of AS audit_insertdate,
           coalesce(lead(as_of) OVER w, as_of) AS audit_modifieddate,
           lead(as_of) OVER w IS NULL AS is_current
    FROM flagged WHERE is_new
    WINDOW w AS (PARTITION BY claimid_key ORDER BY as_of)
),
null_keys AS (
    SELECT claimid_key, src_claimid, transactionid, patientid, encounterid, providerid, deptid, service_date, claimdate, payorid, claimamount, paidamount, claimstatus, payortype, deductible, coinsurance, copay, src_insertdate, src_modifieddate, datasource, is_quarantined, min(as_of) AS audit_insertdate, min(as_of) AS audit_modifieddate, TRUE AS is_current
    FROM conformed WHERE claimid_key IS NULL
    GROUP BY ALL
)
SELECT * FROM versions
UNION ALL
SELECT * FROM null_keys
