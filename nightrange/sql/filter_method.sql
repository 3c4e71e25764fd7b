SELECT id, detector_make_id, pass_definition_id FROM bat_nights
WHERE detector_make_id = 1201 AND pass_definition_id IN (1101, 1102)
