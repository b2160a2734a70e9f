-- with: silver_cpt_codes
SELECT cpt_codes, procedure_code_category, procedure_code_descriptions, code_status,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS refreshed_at
FROM silver_cpt_codes WHERE is_current AND NOT is_quarantined
