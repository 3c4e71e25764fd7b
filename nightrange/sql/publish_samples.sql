WITH pub AS (
    SELECT * FROM bat_nights
    WHERE occurrence_id IS NULL AND NOT autogenerated AND sensitivity IN (1, 2) AND passes IS NOT NULL
      AND (sensitivity = 1 OR (easting IS NOT NULL AND northing IS NOT NULL))
), blurred AS (
    SELECT CASE WHEN sensitivity = 2 THEN
               substr('ABCDEFGHJKLMNOPQRSTUVWXYZ',
                      CAST((19 - northing // 100000) - ((19 - northing // 100000) % 5) + (easting // 100000 + 10) // 5 AS INT) + 1, 1)
            || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ',
                      CAST(((19 - northing // 100000) * 5) % 25 + (easting // 100000) % 5 AS INT) + 1, 1)
            || CAST((easting % 100000) // 10000 AS VARCHAR) || CAST((northing % 100000) // 10000 AS VARCHAR)
            ELSE entered_sref END AS sref,
           CASE WHEN sensitivity = 2 THEN 'OSGB' ELSE entered_sref_system END AS sref_system,
           date_start, group_id,
           CASE WHEN sensitivity = 2 THEN NULL ELSE location_name END AS location_name,
           sensitivity
    FROM pub
)
SELECT nullif(coalesce(sref, ''), '') AS sref, nullif(coalesce(sref_system, ''), '') AS sref_system, date_start,
       group_id, nullif(coalesce(location_name, ''), '') AS location_name, sensitivity,
       CASE WHEN sensitivity = 2 THEN 10000 END AS privacy_precision, 'D' AS date_type, 'C' AS record_status,
       CAST(count(*) AS BIGINT) AS nights
FROM blurred
GROUP BY coalesce(sref, ''), coalesce(sref_system, ''), date_start, group_id, coalesce(location_name, ''), sensitivity
