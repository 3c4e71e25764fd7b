"""Streams fed several files in turn end where the batch jobs end."""

import os
import tempfile

import pytest

from nightrange import jobs
from nightrange.operators import ingest, taxonomy
from nightrange.streaming import streams


def _split(spark, src_dir, table, key, parts=3):
    """Copy a table as several files, in key order, so each arrives in its own micro-batch."""
    out = tempfile.mkdtemp(prefix=f"{table}-src-")
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    df.repartitionByRange(parts, key).write.parquet(os.path.join(out, "files"))
    for name in sorted(os.listdir(os.path.join(out, "files"))):
        if name.endswith(".parquet"):
            os.link(os.path.join(out, "files", name), os.path.join(out, f"{table}_{name}"))
    return out, df


def test_pass_ingest_stream_equals_batch_and_restarts(spark, small_dir):
    t = jobs.Tables(spark, small_dir)
    src, raw = _split(spark, small_dir, "pass_uploads", "line_no")
    # Repeat one file so lines arrive twice in later batches.
    first = sorted(f for f in os.listdir(src) if f.startswith("pass_uploads_"))[0]
    os.link(os.path.join(src, first), os.path.join(src, "pass_uploads_zz_repeat.parquet"))
    out = tempfile.mkdtemp(prefix="ingest-") + "/o"
    got = streams.stream_pass_ingest(spark, src, out, t.taxa, t.terms, pattern="pass_uploads_*.parquet")
    again = streams.stream_pass_ingest(spark, src, out, t.taxa, t.terms, pattern="pass_uploads_*.parquet")
    want = ingest.validate_pass_uploads(raw, t.taxa, t.terms).filter("valid").select(*ingest.PASS_UPLOAD_COLUMNS)
    cols = ["import_guid", "line_no", "taxa_taxon_list_id", "lat", "lon", "number_of_bats", "date_start", "pass_time"]
    for df in (got, again):
        assert df.select(*cols).exceptAll(want.select(*cols)).count() == 0
        assert want.select(*cols).exceptAll(df.select(*cols)).count() == 0


def test_taxon_sums_stream_equals_batch(spark, small_dir):
    t = jobs.Tables(spark, small_dir)
    src, nights = _split(spark, small_dir, "bat_nights", "id")
    out = tempfile.mkdtemp(prefix="sums-") + "/o"
    got = streams.stream_taxon_sums(spark, src, out, t.taxa, pattern="bat_nights_*.parquet")
    want = taxonomy.sum_taxon_passes(nights, t.taxa).select("id", "passes_summed")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("job", ["stream_import_settlement", "stream_nightly_totals", "stream_pass_ingest", "stream_taxon_sums"])
def test_tables_stored_as_folders(spark, small_dir, tmp_path, job):
    for table in ("bat_passes", "bat_nights", "pass_uploads", "taxa", "terms"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got, want = (getattr(jobs, job)(spark, folder) for folder in (str(tmp_path), small_dir))
    assert want.count() == got.count() > 0 and got.exceptAll(want).count() == 0
