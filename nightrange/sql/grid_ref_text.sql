WITH
-- include: gridref
x AS (SELECT 1)
SELECT id, grid_ref FROM gridded
