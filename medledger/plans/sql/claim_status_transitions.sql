-- with: silver_claims
-- Status moves between consecutive versions of a claim, counted per payor.
WITH moves AS (
    SELECT payorid, lag(claimstatus) OVER w AS from_status, claimstatus AS to_status,
           lag(audit_insertdate) OVER w IS NOT NULL AS has_prev
    FROM silver_claims WHERE claimid_key IS NOT NULL
    WINDOW w AS (PARTITION BY claimid_key ORDER BY audit_insertdate)
)
SELECT payorid, from_status, to_status, count(*) AS transitions
FROM moves WHERE has_prev AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2, 3
