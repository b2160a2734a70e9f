SELECT a.patientid, a.n AS rows_a, b.n AS rows_b
FROM (SELECT patientid, count(*) AS n FROM emr_patients_a WHERE patientid IS NOT NULL GROUP BY 1) a
JOIN (SELECT id, count(*) AS n FROM emr_patients_b WHERE id IS NOT NULL GROUP BY 1) b ON a.patientid = b.id
