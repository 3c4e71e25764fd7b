WITH timed AS (
    SELECT import_guid, detector_identity, preferred_taxon AS species, number_of_bats,
        CAST((hour(CAST(pass_time AS TIME)) + 12) % 24 AS INTEGER) AS hour,
-- include: night
        AS night
    FROM bat_passes LEFT JOIN taxa ON taxa.id = taxa_taxon_list_id
), hours AS (
    SELECT import_guid, detector_identity, species, hour, count(*) AS passes,
        CAST(sum(number_of_bats) AS BIGINT) AS bats, count(DISTINCT night) AS nights
    FROM timed GROUP BY ALL
)
SELECT *, bats / nullif(sum(bats) OVER (PARTITION BY import_guid, detector_identity, species), 0) AS share FROM hours
