"""Reading delimited survey files into raw upload lines.

Surveyors name and order their columns as they like, so every file is read by its own header.
``column_map`` gives, for each field that the validators expect (``species``, ``location``,
``date`` ...), the header or headers under which files may hold it; ``fixed`` gives import-wide
values typed once on the upload form (reference system, sensitivity, pass definition ...).
Every field stays text; validation happens in ``nightrange.operators.ingest``.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import uuid
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a nightly-total upload line, in order.
NIGHT_FIELDS = ["species", "location", "spatial_reference_system", "sensitivity", "date", "passes_per_night",
                "definition_of_pass", "detector_make", "detector_model", "detector_height", "within_25m_of_roost",
                "activity_elevated_by_roost", "roost_species", "linear_feature_adjacent", "linear_feature_25m",
                "anthropogenic_feature_adjacent", "anthropogenic_feature_25m", "sunset_temp_c", "rainfall",
                "sunset_wind_mph", "notes"]

# Fields of a pass upload line, in order.
PASS_FIELDS = ["species", "lat", "lon", "number_of_bats", "date", "time", "detector_identity", "sensitivity",
               "definition_of_pass", "detector_make", "detector_model", "detector_height", "within_25m_of_roost",
               "activity_elevated_by_roost", "roost_species", "linear_feature_adjacent", "linear_feature_25m",
               "anthropogenic_feature_adjacent", "anthropogenic_feature_25m", "sunset_temp_c", "rainfall",
               "sunset_wind_mph", "method_of_classification", "analysis_software_used", "site_name"]


# What each line says of its upload, with the types of these columns.
STAMPS = {"import_guid": "string", "line_no": "int", "uploaded_by": "long", "uploaded_at": "timestamp_ntz"}


def _found(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``, whose folders are listed by a few tasks for each core instead of one for each folder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    finally:
        spark.conf.set(setting, before)


def read_files(spark: SparkSession, path: str, fields: Sequence[str], column_map: Mapping[str, str | Sequence[str]] | None = None,
               delimiter: str = ",") -> DataFrame:
    """The lines of all delimited files under ``path``: ``file``, ``record`` (the header is 1) and ``fields`` as text.

    A field without an entry in ``column_map`` has its own name as header. Headers match
    whatever their case and the space around them; of several columns for one field, the
    first counts. Columns of other names are ignored and missing ones are NULL, as is an empty
    value without quotes. Blank lines are skipped. One task reads a file as a whole, since
    quoted text may hold line breaks.
    """
    wanted = {}
    for field in fields:
        names = (column_map or {}).get(field, field)
        wanted.update({name.strip().lower(): field for name in ([names] if isinstance(names, str) else names)})
    columns = ["file", "record", *fields]

    def lines(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
        csv.field_size_limit(1 << 30)
        text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline="")
        records = csv.reader(text, delimiter=delimiter, quoting=csv.QUOTE_NOTNULL)
        places = {}
        for place, header in enumerate(next(records, [])):
            places.setdefault(wanted.get((header or "").strip().lower()), place)
        order = [places.get(f, 1 << 30) for f in fields]
        for number, record in enumerate(filter(None, records), 2):
            yield number, [record[i] if i < len(record) else None for i in order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("record", pa.int32()), *((f, pa.string()) for f in fields)])
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for number, values in lines(content.as_py()):
                    rows.append((file, number, *values))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = _found(spark, path).select("path", "content")
    # Spark gives a task 32 small files at most, and starting it takes as long as reading them.
    tasks = files.rdd.getNumPartitions()
    files = files.coalesce(max(-(-tasks // 8), min(tasks, spark.sparkContext.defaultParallelism), 1))
    return files.mapInArrow(run, ", ".join(f"`{c}` {'int' if c == 'record' else 'string'}" for c in columns))


def read_stamped_files(spark: SparkSession, path: str, fields: Sequence[str],
                       column_map: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Survey files whose lines state their import, number, uploader and time, in the layout of the raw upload tables.

    A file that names no import is one of its own, called by a digest of its path, and its
    lines are numbered as they stand.
    """
    raw = read_files(spark, path, [*STAMPS, *fields], column_map)
    raw = raw.withColumns({"import_guid": F.coalesce("import_guid", F.md5("file")), "line_no": F.coalesce("line_no", "record")})
    return raw.select("import_guid", F.trim("line_no").try_cast("int").alias("line_no"), *fields,
                      *[F.trim(c).try_cast(STAMPS[c]).alias(c) for c in ("uploaded_by", "uploaded_at")])


def read_upload(spark: SparkSession, path: str, fields: list[str], column_map: dict[str, str] | None = None,
                fixed: dict[str, str] | None = None, import_guid: str | None = None, uploaded_by: int = 1,
                uploaded_at: dt.datetime | None = None) -> DataFrame:
    """One upload as raw lines: every field text, stamped with import and uploader."""
    given = {field: F.lit(str(value)) for field, value in (fixed or {}).items()}
    stamp = uploaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return read_files(spark, path, fields, column_map).select(
        F.lit(import_guid or str(uuid.uuid4())).alias("import_guid"), F.col("record").alias("line_no"),
        *[given.get(field, F.col(field)).alias(field) for field in fields],
        F.lit(int(uploaded_by)).cast("long").alias("uploaded_by"),
        F.lit(stamp).cast("timestamp_ntz").alias("uploaded_at"),
    )


def import_nights(spark: SparkSession, path: str, column_map: dict[str, str] | None = None,
                  fixed: dict[str, str] | None = None, **stamp) -> DataFrame:
    """A nightly-total CSV upload in the layout of ``night_uploads``."""
    return read_upload(spark, path, NIGHT_FIELDS, column_map, fixed, **stamp)


def import_passes(spark: SparkSession, path: str, column_map: dict[str, str] | None = None,
                  fixed: dict[str, str] | None = None, **stamp) -> DataFrame:
    """A pass CSV upload in the layout of ``pass_uploads``."""
    return read_upload(spark, path, PASS_FIELDS, column_map, fixed, **stamp)
