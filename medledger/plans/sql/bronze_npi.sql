-- with: registry_rows
SELECT npi_id, first_name, last_name, position, organisation_name, last_updated, refreshed_at
FROM registry_rows
