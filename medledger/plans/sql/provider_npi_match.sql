SELECT DISTINCT p.providerid, p.npi,
       EXISTS (SELECT 1 FROM npi_index i WHERE regexp_full_match(i.number, '[0-9]+')
                                          AND TRY_CAST(i.number AS BIGINT) = p.npi) AS in_index,
       EXISTS (SELECT 1 FROM npi_details r WHERE regexp_full_match(r.number, '[0-9]+')
                                            AND TRY_CAST(r.number AS BIGINT) = p.npi) AS has_record
FROM emr_providers p WHERE p.npi IS NOT NULL
