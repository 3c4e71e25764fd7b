SELECT id,
-- include: night
    AS night, dayofyear(
-- include: night
    ) AS day_of_year
FROM bat_passes
