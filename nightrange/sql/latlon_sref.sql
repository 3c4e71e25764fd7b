SELECT id,
-- include: latlon
    AS sref, '4326' AS sref_system
FROM bat_passes
