-- with: silver_patients
-- Patient versions in force on 2024-02-15 00:00 UTC.
SELECT * EXCLUDE (modified_date, is_current) FROM silver_patients
WHERE inserted_date <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND (is_current OR modified_date > TIMESTAMPTZ '2024-02-15 00:00:00+00')
