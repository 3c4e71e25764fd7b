SELECT id FROM bat_nights WHERE easting IS NOT NULL AND northing IS NOT NULL
  AND (CAST(easting AS DOUBLE) - 451230) ^ 2 + (CAST(northing AS DOUBLE) - 487770) ^ 2 < 100000.0 ^ 2
