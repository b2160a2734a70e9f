-- with: icd_leaves
-- Leaves of the latest fetch with their depth and coded ancestors.
SELECT code AS icd_code, CAST(depth AS INTEGER) AS depth,
       CASE WHEN len(ancestor_codes) = 0 THEN NULL ELSE ancestor_codes[-1] END AS parent_code,
       ancestor_codes
FROM icd_leaves
WHERE fetched_at = (SELECT max(fetched_at) FROM icd_nodes)
