WITH target AS (
    SELECT import_guid FROM bat_passes WHERE detector_identity = 'STN-NORTHMOOR-01' ORDER BY id LIMIT 1
)
SELECT p.id, t.preferred_taxon AS species, p.number_of_bats, p.detector_identity, p.date_start AS date,
       p.pass_time AS time, p.lat, p.lon
FROM bat_passes p JOIN taxa t ON t.id = p.taxa_taxon_list_id
WHERE p.import_guid = (SELECT import_guid FROM target)
