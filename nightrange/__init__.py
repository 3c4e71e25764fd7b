"""nightrange: bat-activity reference ranges on Spark.

Uploaded detector passes and nightly totals are validated, rolled up into
nights, placed on the British National Grid, summed up the taxonomy and then
scored by percentile against comparable nights (the "reference range").
Every step is a function from DataFrames to DataFrames; nothing is collected
to the driver except bounded parameters.
"""

__version__ = "0.1.0"
