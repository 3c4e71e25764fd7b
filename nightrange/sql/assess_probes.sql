WITH
-- include: summed
, keyed AS (
    SELECT s.*, coalesce(s.external_key, t.external_key) AS taxon_key
    FROM summed s LEFT JOIN taxa t ON t.id = s.taxa_taxon_list_id
), pr AS (
    SELECT p.*, dayofyear(p.date_start) AS d,
           (p.use_temperature AND p.temperature_c IS NULL) OR (p.use_wind AND p.wind_speed_mph IS NULL) AS invalid
    FROM probes p
), c AS (
    SELECT pr.probe_id,
           count(k.taxon_key) AS size,
           count(k.taxon_key) FILTER (WHERE k.passes_summed < pr.passes) AS lower
    FROM pr LEFT JOIN keyed k
      ON NOT pr.invalid AND k.taxon_key = pr.external_key AND k.pass_definition_id = pr.pass_definition_id
     AND (pr.radius_km IS NULL OR (k.easting IS NOT NULL AND k.northing IS NOT NULL AND pr.easting IS NOT NULL
          AND (CAST(k.easting AS DOUBLE) - pr.easting) ^ 2 + (CAST(k.northing AS DOUBLE) - pr.northing) ^ 2
              < (pr.radius_km * 1000.0) ^ 2))
     AND (NOT pr.use_season OR (k.day_of_year IS NOT NULL AND CASE
            WHEN pr.d < 30 THEN k.day_of_year <= pr.d + 30 OR k.day_of_year >= pr.d + 335
            WHEN pr.d > 335 THEN k.day_of_year >= pr.d - 30 OR k.day_of_year <= pr.d - 335
            ELSE k.day_of_year BETWEEN pr.d - 30 AND pr.d + 30 END))
     AND (NOT pr.use_temperature OR k.temperature_c BETWEEN pr.temperature_c - 2 AND pr.temperature_c + 2)
     AND (NOT pr.use_wind OR k.wind_speed_mph BETWEEN pr.wind_speed_mph - 2 AND pr.wind_speed_mph + 2)
     AND (pr.detector_make_id IS NULL OR k.detector_make_id = pr.detector_make_id)
    GROUP BY pr.probe_id
), r AS (
    SELECT pr.probe_id, pr.invalid, c.size, c.lower,
           CASE WHEN NOT pr.invalid AND c.size > 0 THEN CAST(round_even(100.0 * c.lower / c.size, 0) AS INT) END AS pct
    FROM pr JOIN c USING (probe_id)
)
SELECT probe_id,
       CASE WHEN invalid THEN NULL ELSE CAST(size AS BIGINT) END AS cohort_size,
       pct AS percentile,
       CASE WHEN pct IS NULL THEN NULL WHEN pct < 20 THEN 'low' WHEN pct < 40 THEN 'low/moderate'
            WHEN pct < 60 THEN 'moderate' WHEN pct < 80 THEN 'moderate/high' ELSE 'high' END AS band,
       CASE WHEN pct IS NULL THEN NULL
            WHEN pct % 100 BETWEEN 11 AND 13 THEN pct || 'th'
            WHEN pct % 10 = 1 THEN pct || 'st' WHEN pct % 10 = 2 THEN pct || 'nd'
            WHEN pct % 10 = 3 THEN pct || 'rd' ELSE pct || 'th' END AS ordinal,
       CASE WHEN invalid THEN 'invalid' WHEN size = 0 THEN 'empty' WHEN size < 1000 THEN 'small' ELSE 'ok' END AS status
FROM r
