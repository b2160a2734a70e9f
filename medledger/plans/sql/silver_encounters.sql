-- Silver encounters history.
-- Type-2 history replayed over all loads: per load a key keeps its largest
-- row, a version starts when a key's row differs from its previous load,
-- and closes at the next version's load. NULL-key rows are kept once per
-- distinct content, stamped with their first load.
WITH conformed AS (
    SELECT encounterid || '-' || datasource AS encounter_key, encounterid AS src_encounterid,
           patientid, encounterdate, encountertype, providerid, departmentid,
           CAST(procedurecode AS VARCHAR) AS procedurecode,
           inserteddate AS src_inserteddate, modifieddate AS src_modifieddate, datasource,
           (encounterid IS NULL OR patientid IS NULL) AS is_quarantined,
           loaded_at AS as_of
    FROM emr_encounters
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY encounter_key, as_of ORDER BY src_modifieddate DESC NULLS LAST, encounter_key DESC NULLS LAST, src_encounterid DESC NULLS LAST, patientid DESC NULLS LAST, encounterdate DESC NULLS LAST, encountertype DESC NULLS LAST, providerid DESC NULLS LAST, departmentid DESC NULLS LAST, procedurecode DESC NULLS LAST, src_inserteddate DESC NULLS LAST, datasource DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
    FROM conformed WHERE encounter_key IS NOT NULL
),
per_load AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, (lag(as_of) OVER w IS NULL OR src_encounterid IS DISTINCT FROM lag(src_encounterid) OVER w OR patientid IS DISTINCT FROM lag(patientid) OVER w OR encounterdate IS DISTINCT FROM lag(encounterdate) OVER w OR encountertype IS DISTINCT FROM lag(encountertype) OVER w OR providerid IS DISTINCT FROM lag(providerid) OVER w OR departmentid IS DISTINCT FROM lag(departmentid) OVER w OR procedurecode IS DISTINCT FROM lag(procedurecode) OVER w OR src_inserteddate IS DISTINCT FROM lag(src_inserteddate) OVER w OR src_modifieddate IS DISTINCT FROM lag(src_modifieddate) OVER w OR datasource IS DISTINCT FROM lag(datasource) OVER w OR is_quarantined IS DISTINCT FROM lag(is_quarantined) OVER w) AS is_new
    FROM per_load
    WINDOW w AS (PARTITION BY encounter_key ORDER BY as_of)
),
versions AS (
    SELECT encounter_key, src_encounterid, patientid, encounterdate, encountertype, providerid, departmentid, procedurecode, src_inserteddate, src_modifieddate, datasource, is_quarantined,
           as_of AS audit_insertdate,
           coalesce(lead(as_of) OVER w, as_of) AS audit_modifieddate,
           lead(as_of) OVER w IS NULL AS is_current
    FROM flagged WHERE is_new
    WINDOW w AS (PARTITION BY encounter_key ORDER BY as_of)
),
null_keys AS (
    SELECT encounter_key, src_encounterid, patientid, encounterdate, encountertype, providerid, departmentid, procedurecode, src_inserteddate, src_modifieddate, datasource, is_quarantined, min(as_of) AS audit_insertdate, min(as_of) AS audit_modifieddate, TRUE AS is_current
    FROM conformed WHERE encounter_key IS NULL
    GROUP BY ALL
)
SELECT * FROM versions
UNION ALL
SELECT * FROM null_keys
