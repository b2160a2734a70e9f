-- with: silver_npi
SELECT npi_id, first_name, last_name, position, organisation_name, last_updated,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS refreshed_at
FROM silver_npi WHERE is_current_flag
