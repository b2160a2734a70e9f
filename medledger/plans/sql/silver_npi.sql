-- with: registry_rows
-- Silver provider registry history; a load is one fetch, stamped with its date.
-- Type-2 history replayed over all loads: per load a key keeps its largest
-- row, a version starts when a key's row differs from its previous load,
-- and closes at the next version's load. NULL-key rows are kept once per
-- distinct content, stamped with their first load.
WITH conformed AS (
    SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, fetched_at AS as_of
    FROM registry_rows
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY npi_id, as_of ORDER BY last_updated DESC NULLS LAST, npi_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, position DESC NULLS LAST, organisation_name DESC NULLS LAST) AS rn
    FROM conformed WHERE npi_id IS NOT NULL
),
per_load AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT *, (lag(as_of) OVER w IS NULL OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR position IS DISTINCT FROM lag(position) OVER w OR organisation_name IS DISTINCT FROM lag(organisation_name) OVER w OR last_updated IS DISTINCT FROM lag(last_updated) OVER w) AS is_new
    FROM per_load
    WINDOW w AS (PARTITION BY npi_id ORDER BY as_of)
),
versions AS (
    SELECT npi_id, first_name, last_name, position, organisation_name, last_updated,
           CAST(timezone('UTC', as_of) AS DATE) AS inserted_date,
           CAST(timezone('UTC', coalesce(lead(as_of) OVER w, as_of)) AS DATE) AS updated_date,
           lead(as_of) OVER w IS NULL AS is_current_flag
    FROM flagged WHERE is_new
    WINDOW w AS (PARTITION BY npi_id ORDER BY as_of)
),
null_keys AS (
    SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, CAST(timezone('UTC', min(as_of)) AS DATE) AS inserted_date, CAST(timezone('UTC', min(as_of)) AS DATE) AS updated_date, TRUE AS is_current_flag
    FROM conformed WHERE npi_id IS NULL
    GROUP BY ALL
)
SELECT * FROM versions
UNION ALL
SELECT * FROM null_keys
