-- Flattened registry records of every indexed number, one row per fetch.
    SELECT number AS npi_id,
           CASE WHEN enumeration_type = 'NPI-1' THEN CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'first_name')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'first_name')[-1].value END
                ELSE CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'authorized_official_first_name')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'authorized_official_first_name')[-1].value END END AS first_name,
           CASE WHEN enumeration_type = 'NPI-1' THEN CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'last_name')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'last_name')[-1].value END
                ELSE CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'authorized_official_last_name')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'authorized_official_last_name')[-1].value END END AS last_name,
           CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'authorized_official_title_or_position')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'authorized_official_title_or_position')[-1].value END AS position,
           CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'organization_name')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'organization_name')[-1].value END AS organisation_name,
           CASE WHEN coalesce(len(list_filter(basic, lambda e: e.key = 'last_updated')), 0) = 0 THEN '' ELSE list_filter(basic, lambda e: e.key = 'last_updated')[-1].value END AS last_updated,
           CAST(timezone('UTC', fetched_at) AS DATE) AS refreshed_at,
           fetched_at
    FROM npi_details
    WHERE number IN (SELECT number FROM npi_index)
