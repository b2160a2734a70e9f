SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date FROM emr_transactions
