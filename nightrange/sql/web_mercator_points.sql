SELECT id,
       CASE WHEN lat > -90 AND lat < 90 AND lon BETWEEN -180 AND 180 THEN 6378137.0 * radians(lon) END AS x,
       CASE WHEN lat > -90 AND lat < 90 AND lon BETWEEN -180 AND 180
            THEN 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM bat_passes
