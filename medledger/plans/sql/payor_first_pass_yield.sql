-- with: silver_claims
-- Per payor and claim month: current valid claims, paid ones, and ones paid without any
-- denied or rejected version.
WITH per_claim AS (
    SELECT claimid_key,
           bool_or(lower(trim(claimstatus)) IN ('denied', 'rejected')) AS denied,
           any_value(payorid) FILTER (WHERE is_current AND NOT is_quarantined) AS payorid,
           any_value(claimdate) FILTER (WHERE is_current AND NOT is_quarantined) AS claimdate,
           any_value(lower(trim(claimstatus))) FILTER (WHERE is_current AND NOT is_quarantined) AS status,
           count(*) FILTER (WHERE is_current AND NOT is_quarantined) AS valid_now
    FROM silver_claims WHERE claimid_key IS NOT NULL GROUP BY 1
)
SELECT payorid, CAST(date_trunc('month', claimdate) AS DATE) AS claim_month, count(*) AS claims,
       count(*) FILTER (WHERE status = 'paid') AS paid_claims,
       count(*) FILTER (WHERE status = 'paid' AND NOT coalesce(denied, FALSE)) AS first_pass_claims,
       CAST(count(*) FILTER (WHERE status = 'paid' AND NOT coalesce(denied, FALSE)) AS DOUBLE) / count(*)
           AS first_pass_rate
FROM per_claim WHERE valid_now > 0 GROUP BY 1, 2
