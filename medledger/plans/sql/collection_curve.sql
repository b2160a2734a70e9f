-- with: fact_transactions
-- Collected money by months after service, per site and service month.
WITH amounts AS (
    SELECT datasource, CAST(date_trunc('month', servicedate) AS DATE) AS service_month,
           date_diff('month', date_trunc('month', servicedate), date_trunc('month', paiddate)) AS months_after,
           coalesce(CAST(amount AS DECIMAL(18,2)), 0) AS amount, coalesce(CAST(paidamount AS DECIMAL(18,2)), 0) AS paidamount
    FROM fact_transactions WHERE servicedate IS NOT NULL
),
billed AS (SELECT datasource, service_month, sum(amount) AS billed FROM amounts GROUP BY ALL),
paid AS (SELECT datasource, service_month, months_after, sum(paidamount) AS paid FROM amounts WHERE months_after IS NOT NULL GROUP BY ALL),
so_far AS (
    SELECT p.datasource, p.service_month, p.months_after, p.paid, sum(e.paid) AS cumulative_paid
    FROM paid p JOIN paid e ON e.datasource = p.datasource AND e.service_month = p.service_month AND e.months_after <= p.months_after
    GROUP BY ALL
)
SELECT datasource, service_month, months_after, billed, paid, cumulative_paid,
       CASE WHEN billed <> 0 THEN CAST(cumulative_paid AS DOUBLE) / CAST(billed AS DOUBLE) END AS collected_share
FROM so_far JOIN billed USING (datasource, service_month)
