-- with: silver_transactions
-- Keys with several versions, and the sorted names of columns that changed
-- between consecutive versions.
WITH ordered AS (
    SELECT *, row_number() OVER w AS rn, lag(amount) OVER w AS prev_0, lag(amounttype) OVER w AS prev_1, lag(claimid) OVER w AS prev_2, lag(datasource) OVER w AS prev_3, lag(deptid) OVER w AS prev_4, lag(encounterid) OVER w AS prev_5, lag(icdcode) OVER w AS prev_6, lag(is_quarantined) OVER w AS prev_7, lag(lineofbusiness) OVER w AS prev_8, lag(medicaidid) OVER w AS prev_9, lag(medicareid) OVER w AS prev_10, lag(paidamount) OVER w AS prev_11, lag(paiddate) OVER w AS prev_12, lag(patientid) OVER w AS prev_13, lag(payorid) OVER w AS prev_14, lag(procedurecode) OVER w AS prev_15, lag(providerid) OVER w AS prev_16, lag(servicedate) OVER w AS prev_17, lag(src_insertdate) OVER w AS prev_18, lag(src_modifieddate) OVER w AS prev_19, lag(src_transactionid) OVER w AS prev_20, lag(visitdate) OVER w AS prev_21, lag(visittype) OVER w AS prev_22
    FROM silver_transactions WHERE transactionid_key IS NOT NULL
    WINDOW w AS (PARTITION BY transactionid_key ORDER BY audit_insertdate)
),
per AS (
    SELECT transactionid_key, count(*) AS version_count,
           bool_or(rn > 1 AND amount IS DISTINCT FROM prev_0) AS c_0,
           bool_or(rn > 1 AND amounttype IS DISTINCT FROM prev_1) AS c_1,
           bool_or(rn > 1 AND claimid IS DISTINCT FROM prev_2) AS c_2,
           bool_or(rn > 1 AND datasource IS DISTINCT FROM prev_3) AS c_3,
           bool_or(rn > 1 AND deptid IS DISTINCT FROM prev_4) AS c_4,
           bool_or(rn > 1 AND encounterid IS DISTINCT FROM prev_5) AS c_5,
           bool_or(rn > 1 AND icdcode IS DISTINCT FROM prev_6) AS c_6,
           bool_or(rn > 1 AND is_quarantined IS DISTINCT FROM prev_7) AS c_7,
           bool_or(rn > 1 AND lineofbusiness IS DISTINCT FROM prev_8) AS c_8,
           bool_or(rn > 1 AND medicaidid IS DISTINCT FROM prev_9) AS c_9,
           bool_or(rn > 1 AND medicareid IS DISTINCT FROM prev_10) AS c_10,
           bool_or(rn > 1 AND paidamount IS DISTINCT FROM prev_11) AS c_11,
           bool_or(rn > 1 AND paiddate IS DISTINCT FROM prev_12) AS c_12,
           bool_or(rn > 1 AND patientid IS DISTINCT FROM prev_13) AS c_13,
           bool_or(rn > 1 AND payorid IS DISTINCT FROM prev_14) AS c_14,
           bool_or(rn > 1 AND procedurecode IS DISTINCT FROM prev_15) AS c_15,
           bool_or(rn > 1 AND providerid IS DISTINCT FROM prev_16) AS c_16,
           bool_or(rn > 1 AND servicedate IS DISTINCT FROM prev_17) AS c_17,
           bool_or(rn > 1 AND src_insertdate IS DISTINCT FROM prev_18) AS c_18,
           bool_or(rn > 1 AND src_modifieddate IS DISTINCT FROM prev_19) AS c_19,
           bool_or(rn > 1 AND src_transactionid IS DISTINCT FROM prev_20) AS c_20,
           bool_or(rn > 1 AND visitdate IS DISTINCT FROM prev_21) AS c_21,
           bool_or(rn > 1 AND visittype IS DISTINCT FROM prev_22) AS c_22
    FROM ordered GROUP BY 1
)
SELECT transactionid_key, version_count,
       list_filter([CASE WHEN c_0 THEN 'amount' END, CASE WHEN c_1 THEN 'amounttype' END, CASE WHEN c_2 THEN 'claimid' END, CASE WHEN c_3 THEN 'datasource' END, CASE WHEN c_4 THEN 'deptid' END, CASE WHEN c_5 THEN 'encounterid' END, CASE WHEN c_6 THEN 'icdcode' END, CASE WHEN c_7 THEN 'is_quarantined' END, CASE WHEN c_8 THEN 'lineofbusiness' END, CASE WHEN c_9 THEN 'medicaidid' END, CASE WHEN c_10 THEN 'medicareid' END, CASE WHEN c_11 THEN 'paidamount' END, CASE WHEN c_12 THEN 'paiddate' END, CASE WHEN c_13 THEN 'patientid' END, CASE WHEN c_14 THEN 'payorid' END, CASE WHEN c_15 THEN 'procedurecode' END, CASE WHEN c_16 THEN 'providerid' END, CASE WHEN c_17 THEN 'servicedate' END, CASE WHEN c_18 THEN 'src_insertdate' END, CASE WHEN c_19 THEN 'src_modifieddate' END, CASE WHEN c_20 THEN 'src_transactionid' END, CASE WHEN c_21 THEN 'visitdate' END, CASE WHEN c_22 THEN 'visittype' END], lambda x: x IS NOT NULL) AS changed_columns
FROM per WHERE version_count >= 2
