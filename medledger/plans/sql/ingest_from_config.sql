-- The load log after one configured run on an empty log at 2024-04-01 02:00 UTC.
WITH plan AS (
    SELECT datasource, tablename, watermark, substr(tablename, instr(tablename, '.') + 1) AS t
    FROM load_config WHERE is_active = 1
)
SELECT datasource AS data_source, tablename,
       CASE t WHEN 'patients' THEN CASE datasource
                    WHEN 'hos-a' THEN (SELECT count(*) FROM emr_patients_a s WHERE s.datasource = p.datasource)
                    WHEN 'hos-b' THEN (SELECT count(*) FROM emr_patients_b s WHERE s.datasource = p.datasource) END
              WHEN 'encounters' THEN (SELECT count(*) FROM emr_encounters s WHERE s.datasource = p.datasource)
              WHEN 'transactions' THEN (SELECT count(*) FROM emr_transactions s WHERE s.datasource = p.datasource)
              WHEN 'providers' THEN (SELECT count(*) FROM emr_providers s WHERE s.datasource = p.datasource)
              WHEN 'departments' THEN (SELECT count(*) FROM emr_departments s WHERE s.datasource = p.datasource)
       END AS numberofrowscopied,
       watermark AS watermarkcolumnname,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS loaddate
FROM plan p
WHERE t IN ('encounters', 'transactions', 'providers', 'departments')
   OR (t = 'patients' AND datasource IN ('hos-a', 'hos-b'))
