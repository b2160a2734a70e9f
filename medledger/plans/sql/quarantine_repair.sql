-- with: silver_encounters, silver_transactions
WITH joined AS (
    SELECT t.transactionid_key, t.encounterid, t.amount, t.patientid AS own_patient, t.visitdate AS own_date,
           coalesce(t.patientid, e.patientid) AS patientid, coalesce(t.visitdate, e.encounterdate) AS visitdate
    FROM silver_transactions t
    LEFT JOIN silver_encounters e ON e.src_encounterid = t.encounterid AND e.datasource = t.datasource AND e.is_current AND NOT e.is_quarantined
    WHERE t.is_current AND t.is_quarantined AND t.transactionid_key IS NOT NULL
)
SELECT transactionid_key, encounterid, patientid, visitdate,
       list_filter([CASE WHEN own_patient IS NULL AND patientid IS NOT NULL THEN 'patientid' END,
                    CASE WHEN own_date IS NULL AND visitdate IS NOT NULL THEN 'visitdate' END], lambda x: x IS NOT NULL) AS filled_columns,
       encounterid IS NOT NULL AND patientid IS NOT NULL AND visitdate IS NOT NULL AS recovered, amount
FROM joined
