SELECT n.import_guid,
       CASE WHEN p.first_name IS NULL THEN p.surname ELSE p.surname || ', ' || p.first_name END AS imported_by,
       min(n.created_on) AS date_time,
       nullif(array_to_string(list_sort(list(DISTINCT n.location_name) FILTER (WHERE n.location_name IS NOT NULL)), '; '), '')
           AS location_names,
       CAST(count(*) AS BIGINT) AS records
FROM bat_nights n JOIN users u ON u.id = n.created_by_id JOIN people p ON p.id = u.person_id
WHERE n.import_guid IS NOT NULL AND n.external_key IS NOT NULL AND NOT n.autogenerated
GROUP BY 1, 2
