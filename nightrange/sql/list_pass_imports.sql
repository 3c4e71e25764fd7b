SELECT import_guid, imported_by, min(created_on) AS date_time,
       array_to_string(list_sort(list(DISTINCT pos)), '; ') AS positions, CAST(count(*) AS BIGINT) AS records
FROM (
    SELECT b.import_guid, b.created_on,
           CASE WHEN p.first_name IS NULL THEN p.surname ELSE p.surname || ', ' || p.first_name END AS imported_by,
-- include: latlon
           AS pos
    FROM bat_passes b JOIN users u ON u.id = b.created_by_id JOIN people p ON p.id = u.person_id
    WHERE b.import_guid IS NOT NULL AND b.external_key IS NOT NULL
) x GROUP BY 1, 2
