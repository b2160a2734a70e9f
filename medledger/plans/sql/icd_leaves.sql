-- Every fetch's code tree walked from its root: one row per path to each
-- reached leaf (no child list), with depth and the codes above it.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT ON (fetched_at, url) fetched_at, url, child, code, title."@value" AS title
    FROM icd_nodes
    ORDER BY fetched_at, url, child DESC NULLS LAST, code DESC NULLS LAST, title."@value" DESC NULLS LAST
),
walk(fetched_at, url, depth, ancestor_codes) AS (
    SELECT fetched_at, url, 0, CAST([] AS VARCHAR[]) FROM nodes WHERE url LIKE '%/icd/r10/root'
    UNION ALL
    SELECT w.fetched_at, unnest(n.child), w.depth + 1,
           CASE WHEN n.code IS NULL THEN w.ancestor_codes ELSE list_append(w.ancestor_codes, n.code) END
    FROM walk w JOIN nodes n ON n.fetched_at = w.fetched_at AND n.url = w.url
    WHERE n.child IS NOT NULL
)
SELECT w.fetched_at, n.code, n.title, w.depth, w.ancestor_codes
FROM walk w JOIN nodes n ON n.fetched_at = w.fetched_at AND n.url = w.url
WHERE n.child IS NULL AND n.code IS NOT NULL AND n.title IS NOT NULL
