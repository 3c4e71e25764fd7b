WITH
-- include: lineage
x AS (SELECT 1)
SELECT id, 0 AS depth, taxon AS ancestor_id FROM lineage
UNION ALL SELECT id, 1, parent FROM lineage WHERE parent IS NOT NULL
UNION ALL SELECT id, 2, grandparent FROM lineage WHERE grandparent IS NOT NULL
