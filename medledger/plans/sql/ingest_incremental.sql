SELECT * FROM emr_transactions
WHERE datasource = 'hos-b' AND (modifieddate >= DATE '2024-03-01' OR modifieddate IS NULL)
