gridded AS (
    SELECT b.*,
        CASE WHEN upper(trim(entered_sref_system)) = 'OSGB' THEN replace(entered_sref, ' ', '')
             WHEN easting IS NULL OR northing IS NULL OR easting < 0 OR easting >= 700000
                  OR northing < 0 OR northing >= 1300000 THEN NULL
             ELSE substr('ABCDEFGHJKLMNOPQRSTUVWXYZ',
                         CAST((19 - northing // 100000) - ((19 - northing // 100000) % 5) + (easting // 100000 + 10) // 5 AS INT) + 1, 1)
               || substr('ABCDEFGHJKLMNOPQRSTUVWXYZ',
                         CAST(((19 - northing // 100000) * 5) % 25 + (easting // 100000) % 5 AS INT) + 1, 1)
               || lpad(CAST(easting % 100000 AS VARCHAR), 5, '0') || lpad(CAST(northing % 100000 AS VARCHAR), 5, '0')
        END AS grid_ref
    FROM bat_nights b
),
