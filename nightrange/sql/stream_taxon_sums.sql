WITH
-- include: summed
SELECT id, CAST(passes_summed AS BIGINT) AS passes_summed FROM summed
