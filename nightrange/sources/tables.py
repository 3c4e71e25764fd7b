"""Reading the stored tables and writing snapshots, reports and exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nightrange.schema import COND

TABLES = (
    "bat_passes",
    "bat_nights",
    "night_uploads",
    "pass_uploads",
    "taxa",
    "terms",
    "users",
    "people",
    "map_squares",
    "probes",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame (Parquet, columns pruned lazily)."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).nights``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        alias = {"passes": "bat_passes", "nights": "bat_nights"}.get(name, name)
        if alias not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, alias)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match ``pattern``, in order."""
    fs, jpath = _fs(spark, pattern)
    return sorted(str(found.getPath()) for found in fs.globStatus(jpath) or [])


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed."""
    return [path.removesuffix("/_SUCCESS") for path in folders(spark, f"{pattern}/_SUCCESS")]


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` under ``path`` unless an earlier attempt committed it; True when it wrote.

    Each attempt has a folder of its own, and a committed one leaves ``_SUCCESS``. What a
    stopped attempt left behind is neither added to nor read (see ``read_batches``), so a
    replayed stream batch counts once.
    """
    if committed(df.sparkSession, f"{path}/attempt=*"):
        return False
    df.write.mode("errorifexists").parquet(f"{path}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All committed batches (``batch_id=N``) that ``write_once`` wrote under ``folder``; None without any."""
    paths = committed(spark, f"{folder}/batch_id=*/attempt=*")
    return spark.read.option("basePath", folder).parquet(*paths).drop("attempt") if paths else None


def append_new(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table at ``path``, but for ids that it holds already: a repeated run adds nothing."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("id"), "id", "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def save_table(nights: DataFrame, path: str, max_records: int = 5_000_000) -> DataFrame:
    """Write a nights table laid out for cohort filters and read it back.

    Partitioned by pass definition (every cohort filters on it) and range
    partitioned and sorted by day of year and taxon inside it, so Parquet
    min/max statistics let season and taxon filters skip files and row
    groups. Range partitioning samples the keys, so a dominant pass definition
    or season is split over many tasks; ``max_records`` caps each file.
    ``path`` must be new: a snapshot never replaces the table it was computed from.
    """
    spark = nights.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; write each snapshot to a new path")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        nights.repartitionByRange(parts, "pass_definition_id", "day_of_year", "taxa_taxon_list_id")
        .sortWithinPartitions("pass_definition_id", "day_of_year", "taxa_taxon_list_id")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records)
        .partitionBy("pass_definition_id")
        .parquet(path)
    )
    return spark.read.schema(nights.schema).parquet(path).select(*nights.columns)


def export_report(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write a report as one delimited text file set with a header line.

    The set has one part file per task (each starting with the header), in
    ``sort_by`` order across parts, so no single task writes the whole report.
    Values holding the delimiter, quotes or line breaks are quoted; NULL is an
    empty field and an empty string is written as ``""``.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back as text columns; empty text comes back as NULL."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def night_columns() -> list[str]:
    """Stored nights column order."""
    return [
        "id", "taxa_taxon_list_id", "external_key", "entered_sref", "entered_sref_system",
        "easting", "northing", "geom", "sensitivity", "date_start", "day_of_year", "passes",
        *COND, "notes", "occurrence_id", "group_id", "created_on", "created_by_id",
        "updated_on", "updated_by_id", "import_guid", "autogenerated", "location_name",
        "method_of_classification", "analysis_software_used", "site_name",
    ]


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared working folder and read it back.

    Cuts the lineage (a lost executor recomputes from the staged files, not
    from the start), is computed once, and later reads prune columns.
    """
    from nightrange.session import fresh_path

    path = fresh_path(df.sparkSession, f"stage/{name}")
    df.write.mode("errorifexists").parquet(path)
    fs, jpath = _fs(df.sparkSession, path)
    fs.deleteOnExit(jpath)  # a staged table serves this session only
    return df.sparkSession.read.parquet(path)
