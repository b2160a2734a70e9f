-- with: silver_icd_codes
SELECT DISTINCT icd_code, icd_code_type, code_description,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS refreshed_at
FROM silver_icd_codes WHERE is_current_flag
