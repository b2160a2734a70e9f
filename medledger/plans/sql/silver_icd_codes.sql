-- with: icd_leaves
-- Type-1 upsert of leaf codes over fetches: the last description wins, the
-- insert date is the first fetch's and the update date the last change's.
WITH per_fetch AS (
    SELECT code AS icd_code, fetched_at, max(title) AS code_description
    FROM icd_leaves GROUP BY ALL
),
flagged AS (
    SELECT *, (lag(fetched_at) OVER w IS NULL
               OR code_description IS DISTINCT FROM lag(code_description) OVER w) AS changed
    FROM per_fetch
    WINDOW w AS (PARTITION BY icd_code ORDER BY fetched_at)
)
SELECT icd_code, 'ICD-10' AS icd_code_type, arg_max(code_description, fetched_at) AS code_description,
       min(CAST(timezone('UTC', fetched_at) AS DATE)) AS inserted_date,
       max(CASE WHEN changed THEN CAST(timezone('UTC', fetched_at) AS DATE) END) AS updated_date,
       TRUE AS is_current_flag
FROM flagged GROUP BY icd_code
