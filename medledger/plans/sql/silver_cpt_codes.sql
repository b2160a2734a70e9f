-- Silver procedure code history; a load is one dated file.
-- Type-2 history replayed over all loads: per load a key keeps its largest
-- row, a version starts when a key's row differs from its previous load,
-- and closes at the next version's load. NULL-key rows are kept once per
-- distinct content, stamped with their first load.
WITH conformed AS (
    SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status,
           (cpt_codes IS NULL OR procedure_code_descriptions IS NULL) AS is_quarantined,
           timezone('UTC', CAST(make_date(CAST(regexp_extract(file_path, '_([0-9]{4})_([0-9]{2})\.csv$', 1) AS INT),
                               CAST(regexp_extract(file_path, '_([0-9]{4})_([0-9]{2})\.csv$', 2) AS INT), 1) AS TIMESTAMP)) AS as_of
    FROM cpt_files
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cpt_codes, as_of ORDER BY cpt_codes DESC NULLS LAST, procedure_code_category DESC NULLS LAST, procedure_code_descriptions DESC NULLS LAST, code_status DESC NULLS LAST, is_quarantined DESC NULLS LAST) AS rn
    FROM conformed WHERE cpt_codes IS NOT NULL
),
per_load AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, (lag(as_of) OVER w IS NULL OR procedure_code_category IS DISTINCT FROM lag(procedure_code_category) OVER w OR procedure_code_descriptions IS DISTINCT FROM lag(procedure_code_descriptions) OVER w OR code_status IS DISTINCT FROM lag(code_status) OVER w OR is_quarantined IS DISTINCT FROM lag(is_quarantined) OVER w) AS is_new
    FROM per_load
    WINDOW w AS (PARTITION BY cpt_codes ORDER BY as_of)
),
versions AS (
    SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined,
           as_of AS audit_insertdate,
           coalesce(lead(as_of) OVER w, as_of) AS audit_modifieddate,
           lead(as_of) OVER w IS NULL AS is_current
    FROM flagged WHERE is_new
    WINDOW w AS (PARTITION BY cpt_codes ORDER BY as_of)
),
null_keys AS (
    SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status, is_quarantined, min(as_of) AS audit_insertdate, min(as_of) AS audit_modifieddate, TRUE AS is_current
    FROM conformed WHERE cpt_codes IS NULL
    GROUP BY ALL
)
SELECT * FROM versions
UNION ALL
SELECT * FROM null_keys
