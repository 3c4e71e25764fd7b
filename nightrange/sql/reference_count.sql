SELECT CAST(count(*) AS BIGINT) AS filtercount FROM bat_nights
WHERE external_key = 'BTXK000007310296' AND pass_definition_id = 1101
  AND easting IS NOT NULL AND northing IS NOT NULL
  AND (CAST(easting AS DOUBLE) - 451230) ^ 2 + (CAST(northing AS DOUBLE) - 487770) ^ 2 < 100000.0 ^ 2
  AND day_of_year BETWEEN dayofyear(DATE '2024-07-15') - 30 AND dayofyear(DATE '2024-07-15') + 30
