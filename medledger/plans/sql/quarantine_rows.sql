SELECT transactionid, encounterid, patientid, datasource, loaded_at, modifieddate,
       list_filter([CASE WHEN transactionid IS NULL THEN 'transactionid' END,
                    CASE WHEN encounterid IS NULL THEN 'encounterid' END,
                    CASE WHEN patientid IS NULL THEN 'patientid' END,
                    CASE WHEN visitdate IS NULL THEN 'visitdate' END], lambda x: x IS NOT NULL) AS missing_columns
FROM emr_transactions
WHERE transactionid IS NULL OR encounterid IS NULL OR patientid IS NULL OR visitdate IS NULL
