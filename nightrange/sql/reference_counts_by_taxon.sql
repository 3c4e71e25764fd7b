SELECT external_key, CAST(count(*) AS BIGINT) AS filtercount FROM bat_nights
WHERE external_key IN (SELECT external_key FROM taxa WHERE preferred AND taxon_list_id = 1)
  AND pass_definition_id IN (1101)
  AND easting IS NOT NULL AND northing IS NOT NULL
  AND (CAST(easting AS DOUBLE) - 451230) ^ 2 + (CAST(northing AS DOUBLE) - 487770) ^ 2 < 100000.0 ^ 2
  AND day_of_year BETWEEN 150 AND 230
GROUP BY external_key
