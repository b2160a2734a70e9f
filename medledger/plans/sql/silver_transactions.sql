-- Silver transactions history.
-- Type-2 history replayed over all loads: per load a key keeps its largest
-- row, a version starts when a key's row differs from its previous load,
-- and closes at the next version's load. NULL-key rows are kept once per
-- distinct content, stamped with their first load.
WITH conformed AS (
    SELECT transactionid || '-' || datasource AS transactionid_key,
           transactionid AS src_transactionid, encounterid, patientid, providerid, deptid,
           visitdate, servicedate, paiddate, visittype, amount, amounttype, paidamount, claimid,
           payorid, CAST(procedurecode AS VARCHAR) AS procedurecode, icdcode, lineofbusiness,
           medicaidid, medicareid, insertdate AS src_insertdate, modifieddate AS src_modifieddate,
           datasource,
           (transactionid IS NULL OR encounterid IS NULL OR patientid IS NULL OR visitdate IS NULL) AS is_quarantined,
           loaded_at AS as_of
    FROM emr_transactions
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transactionid_key, as_of ORDER BY src_modifieddate DESC NULLS LAST, transactionid_key DESC NULLS LAST, src_transactionid DESC NULLS LAST, encounterid DESC NULLS LAST, patientid DESC NULLS LAST, providerid DESC NULLS LAST, deptid DESC NULLS LAST, visitdate DESC NULLS LAST, servicedate DESC NULLS LAST, paiddate DESC NULLS LAST, visittype DESC NULLS LAST, amount DESC NULLS LAST, amounttype DESC NULLS LAST, paidamount DESC NULLS LAST, claimid DESC NULLS LAST, payorid DESC NULLS LAST, procedurecode DESC NULLS LAST, icdcode DESC NULLS LAST, lineofbusiness DESC NULLS LAST, medicaidid DESC NULLS LAST, medicareid DESC NULLS LAST, src_insertdate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
    FROM conformed WHERE transactionid_key IS NOT NULL
),
per_load AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, (lag(as_of) OVER w IS NULL OR src_transactionid IS DISTINCT FROM lag(src_transactionid) OVER w OR encounterid IS DISTINCT FROM lag(encounterid) OVER w OR patientid IS DISTINCT FROM lag(patientid) OVER w OR providerid IS DISTINCT FROM lag(providerid) OVER w OR deptid IS DISTINCT FROM lag(deptid) OVER w OR visitdate IS DISTINCT FROM lag(visitdate) OVER w OR servicedate IS DISTINCT FROM lag(servicedate) OVER w OR paiddate IS DISTINCT FROM lag(paiddate) OVER w OR visittype IS DISTINCT FROM lag(visittype) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w OR amounttype IS DISTINCT FROM lag(amounttype) OVER w OR paidamount IS DISTINCT FROM lag(paidamount) OVER w OR claimid IS DISTINCT FROM lag(claimid) OVER w OR payorid IS DISTINCT FROM lag(payorid) OVER w OR procedurecode IS DISTINCT FROM lag(procedurecode) OVER w OR icdcode IS DISTINCT FROM lag(icdcode) OVER w OR lineofbusiness IS DISTINCT FROM lag(lineofbusiness) OVER w OR medicaidid IS DISTINCT FROM lag(medicaidid) OVER w OR medicareid IS DISTINCT FROM lag(medicareid) OVER w OR src_insertdate IS DISTINCT FROM lag(src_insertdate) OVER w OR src_modifieddate IS DISTINCT FROM lag(src_modifieddate) OVER w OR datasource IS DISTINCT FROM lag(datasource) OVER w OR is_quarantined IS DISTINCT FROM lag(is_quarantined) OVER w) AS is_new
    FROM per_load
    WINDOW w AS (PARTITION BY transactionid_key ORDER BY as_of)
),
versions AS (
    SELECT transactionid_key, src_transactionid, encounterid, patientid, providerid, deptid, visitdate, servicedate, paiddate, visittype, amount, amounttype, paidamount, claimid, payorid, procedurecode, icdcode, lineofbusiness, medicaidid, medicareid, src_insertdate, src_modifieddate, datasource, is_quarantined,
           as_of AS audit_insertdate,
           coalesce(lead(as_of) OVER w, as_of) AS audit_modifieddate,
           lead(as_of) OVER w IS NULL AS is_current
    FROM flagged WHERE is_new
    WINDOW w AS (PARTITION BY transactionid_key ORDER BY as_of)
),
null_keys AS (
    SELECT transactionid_key, src_transactionid, encounterid, patientid, providerid, deptid, visitdate, servicedate, paiddate, visittype, amount, amounttype, paidamount, claimid, payorid, procedurecode, icdcode, lineofbusiness, medicaidid, medicareid, src_insertdate, src_modifieddate, datasource, is_quarantined, min(as_of) AS audit_insertdate, min(as_of) AS audit_modifieddate, TRUE AS is_current
    FROM conformed WHERE transactionid_key IS NULL
    GROUP BY ALL
)
SELECT * FROM versions
UNION ALL
SELECT * FROM null_keys
