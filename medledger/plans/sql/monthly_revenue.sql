-- with: fact_transactions
SELECT datasource, CAST(date_trunc('month', servicedate) AS DATE) AS service_month, count(*) AS transaction_count,
       CAST(sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS billed,
       CAST(sum(coalesce(CAST(paidamount AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS paid
FROM fact_transactions GROUP BY 1, 2
