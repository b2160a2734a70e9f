-- Claim lines as text, tagged by the hospital named in their file path.
SELECT claimid, transactionid, patientid, encounterid, providerid, deptid, servicedate, claimdate,
       payorid, claimamount, paidamount, claimstatus, payortype, deductible, coinsurance, copay,
       insertdate, modifieddate,
       CASE WHEN contains(file_path, 'hospital1') THEN 'hosa'
            WHEN contains(file_path, 'hospital2') THEN 'hosb' END AS datasource
FROM claim_files
