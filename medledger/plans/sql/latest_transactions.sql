-- Newest version per (transaction, site): latest modified date (NULL lowest), then latest
-- load, then the largest remaining values of the row in column order.
SELECT transactionid, datasource, modifieddate, paidamount, paiddate, loaded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transactionid, datasource
        ORDER BY modifieddate DESC NULLS LAST, loaded_at DESC NULLS LAST,
                 encounterid DESC NULLS LAST, patientid DESC NULLS LAST, providerid DESC NULLS LAST,
                 deptid DESC NULLS LAST, visitdate DESC NULLS LAST, servicedate DESC NULLS LAST,
                 paiddate DESC NULLS LAST, visittype DESC NULLS LAST, amount DESC NULLS LAST,
                 amounttype DESC NULLS LAST, paidamount DESC NULLS LAST, claimid DESC NULLS LAST,
                 payorid DESC NULLS LAST, procedurecode DESC NULLS LAST, icdcode DESC NULLS LAST,
                 lineofbusiness DESC NULLS LAST, medicaidid DESC NULLS LAST, medicareid DESC NULLS LAST,
                 insertdate DESC NULLS LAST) AS rn
    FROM emr_transactions
    WHERE transactionid IS NOT NULL AND datasource IS NOT NULL
) WHERE rn = 1
