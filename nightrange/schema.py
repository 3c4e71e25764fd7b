"""Column groups and composite keys shared by the fact tables."""

from __future__ import annotations

# The 14 survey-condition columns carried by passes and nights.
COND = [
    "pass_definition_id",
    "detector_make_id",
    "detector_model",
    "detector_height_m",
    "roost_within_25m",
    "activity_elevated_by_roost",
    "roost_species",
    "linear_feature_adjacent_id",
    "linear_feature_25m_id",
    "anthropogenic_feature_adjacent_id",
    "anthropogenic_feature_25m_id",
    "temperature_c",
    "rainfall_id",
    "wind_speed_mph",
]

# Analysis metadata added to both fact tables.
META = ["method_of_classification", "analysis_software_used", "site_name"]

# Condition columns that reference terms, with the vocabulary each one uses.
TERM_COLUMNS = {
    "pass_definition_id": "pass_definition",
    "detector_make_id": "detector_make",
    "linear_feature_adjacent_id": "linear_feature",
    "linear_feature_25m_id": "linear_feature",
    "anthropogenic_feature_adjacent_id": "anthropogenic_feature",
    "anthropogenic_feature_25m_id": "anthropogenic_feature",
    "rainfall_id": "rainfall",
}

# Passes roll up into one night per this key (NULLs group together).
ROLLUP_KEY = (
    [
        "taxa_taxon_list_id",
        "external_key",
        "lat",
        "lon",
        "sensitivity",
        "night",
        "detector_identity",
        "group_id",
        "created_by_id",
        "updated_by_id",
        "import_guid",
    ]
    + COND
    + META
)

# One sample-level night: re-uploads in other imports and metadata merge.
SAMPLE_KEY = COND + [
    "location_name",
    "entered_sref",
    "entered_sref_system",
    "easting",
    "northing",
    "date_start",
    "taxa_taxon_list_id",
    "autogenerated",
]

# Distinct nights counted for the range size reported beside import scores.
SIZE_KEY = SAMPLE_KEY + META

# One import-level night: repeated uploads inside one import merge.
IMPORT_KEY = SIZE_KEY + ["import_guid"]

# Nights listed as one record of a sample in the sample listing.
LIST_KEY = COND + ["location_name", "entered_sref", "entered_sref_system", "date_start", "external_key"]

# Text columns: where a key says "NULL equals ''", these are the ones coalesced.
TEXT_COLUMNS = {
    "detector_model",
    "roost_species",
    "location_name",
    "entered_sref",
    "entered_sref_system",
    "external_key",
    "notes",
    "import_guid",
    "method_of_classification",
    "analysis_software_used",
    "site_name",
    "detector_identity",
}

# Sensitivity codes.
PUBLIC, BLURRED, PRIVATE = 1, 2, 3

# User that owns rows made by the preparation run.
SYSTEM_USER_ID = 1
