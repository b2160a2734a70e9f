-- The load log after configured runs at 2024-03-01 and 2024-04-01, 02:00 UTC, on one log.
WITH plan AS (
    SELECT datasource, tablename, watermark, loadtype, substr(tablename, instr(tablename, '.') + 1) AS t
    FROM load_config WHERE is_active = 1
),
first_run AS (
    SELECT datasource AS data_source, tablename,
           CASE t WHEN 'patients' THEN CASE datasource
                        WHEN 'hos-a' THEN (SELECT count(*) FROM emr_patients_a s WHERE s.datasource = p.datasource)
                        WHEN 'hos-b' THEN (SELECT count(*) FROM emr_patients_b s WHERE s.datasource = p.datasource) END
                  WHEN 'encounters' THEN (SELECT count(*) FROM emr_encounters s WHERE s.datasource = p.datasource)
                  WHEN 'transactions' THEN (SELECT count(*) FROM emr_transactions s WHERE s.datasource = p.datasource)
                  WHEN 'providers' THEN (SELECT count(*) FROM emr_providers s WHERE s.datasource = p.datasource)
                  WHEN 'departments' THEN (SELECT count(*) FROM emr_departments s WHERE s.datasource = p.datasource)
           END AS numberofrowscopied,
           watermark AS watermarkcolumnname, TIMESTAMPTZ '2024-03-01 02:00:00+00' AS loaddate
    FROM plan p
    WHERE t IN ('encounters', 'transactions', 'providers', 'departments')
       OR (t = 'patients' AND datasource IN ('hos-a', 'hos-b'))
),
second_run AS (
    SELECT datasource AS data_source, tablename,
           CASE WHEN loadtype = 'Full' THEN
                CASE t WHEN 'providers' THEN (SELECT count(*) FROM emr_providers s WHERE s.datasource = p.datasource)
                       WHEN 'departments' THEN (SELECT count(*) FROM emr_departments s WHERE s.datasource = p.datasource)
                       WHEN 'encounters' THEN (SELECT count(*) FROM emr_encounters s WHERE s.datasource = p.datasource)
                       WHEN 'transactions' THEN (SELECT count(*) FROM emr_transactions s WHERE s.datasource = p.datasource) END
           ELSE
                CASE t WHEN 'patients' THEN CASE datasource
                            WHEN 'hos-a' THEN (SELECT count(*) FROM emr_patients_a s WHERE s.datasource = p.datasource
                                               AND (s.modifieddate IS NULL OR s.modifieddate >= TIMESTAMPTZ '2024-03-01 02:00:00+00'))
                            WHEN 'hos-b' THEN (SELECT count(*) FROM emr_patients_b s WHERE s.datasource = p.datasource
                                               AND (s.updated_date IS NULL OR s.updated_date >= TIMESTAMPTZ '2024-03-01 02:00:00+00')) END
                       WHEN 'encounters' THEN (SELECT count(*) FROM emr_encounters s WHERE s.datasource = p.datasource
                                               AND (s.modifieddate IS NULL OR s.modifieddate >= DATE '2024-03-01'))
                       WHEN 'transactions' THEN (SELECT count(*) FROM emr_transactions s WHERE s.datasource = p.datasource
                                               AND (s.modifieddate IS NULL OR s.modifieddate >= DATE '2024-03-01')) END
           END AS numberofrowscopied,
           watermark AS watermarkcolumnname, TIMESTAMPTZ '2024-04-01 02:00:00+00' AS loaddate
    FROM plan p
    WHERE t IN ('encounters', 'transactions', 'providers', 'departments')
       OR (t = 'patients' AND datasource IN ('hos-a', 'hos-b'))
)
SELECT * FROM first_run UNION ALL SELECT * FROM second_run
