-- with: silver_claims
-- Current, valid claims with the EMR site their tag stands for.
SELECT *, CASE datasource WHEN 'hosa' THEN 'hos-a' WHEN 'hosb' THEN 'hos-b' END AS emr_datasource
FROM silver_claims WHERE is_current AND NOT is_quarantined
