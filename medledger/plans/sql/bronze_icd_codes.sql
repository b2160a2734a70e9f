-- with: icd_leaves
-- Leaf codes of every fetch, stamped with the fetch's UTC date.
SELECT code AS icd_code, 'ICD-10' AS icd_code_type, title AS code_description,
       CAST(timezone('UTC', fetched_at) AS DATE) AS inserted_date, CAST(timezone('UTC', fetched_at) AS DATE) AS updated_date,
       TRUE AS is_current_flag
FROM icd_leaves
