-- with: valid_claims
SELECT payorid, count(*) AS claim_count,
       count(*) FILTER (WHERE lower(trim(claimstatus)) IN ('denied', 'rejected')) AS denied_count,
       CAST(count(*) FILTER (WHERE lower(trim(claimstatus)) IN ('denied', 'rejected')) AS DOUBLE) / count(*) AS denial_rate
FROM valid_claims GROUP BY 1
