SELECT import_guid,
       min(dayofyear(date_start)) AS doy_from, max(dayofyear(date_start)) AS doy_to,
       avg(CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN easting END) AS x_avg,
       avg(CASE WHEN easting IS NOT NULL AND northing IS NOT NULL THEN northing END) AS y_avg,
       min(temperature_c) AS temperature_c_low, max(temperature_c) AS temperature_c_high,
       min(wind_speed_mph) AS wind_speed_mph_low, max(wind_speed_mph) AS wind_speed_mph_high,
       coalesce(list_sort(list(DISTINCT external_key) FILTER (WHERE NOT autogenerated AND external_key IS NOT NULL)), []) AS taxon_keys,
       list_sort(list(DISTINCT pass_definition_id) FILTER (WHERE pass_definition_id IS NOT NULL)) AS pass_definition_ids
FROM bat_nights WHERE import_guid IS NOT NULL
GROUP BY import_guid
