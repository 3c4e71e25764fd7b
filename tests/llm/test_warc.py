import base64
import gzip
import hashlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from rows import stored

from nightrange.llm import jobs, warc


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_archives_hold_every_page(spark, folder, request):
    folder = request.getfixturevalue(folder)
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in stored(spark, folder, "pages")]
    largest = defaultdict(int)
    for i, body in pages:
        largest[body] = max(largest[body], i)
    expected = {i: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), *(("response", None) if largest[b] == i else ("revisit", largest[b])))
                for i, b in pages}
    rows = jobs.archive_pages(spark, folder).collect()
    assert len(rows) == len(pages)
    assert {r["page_id"]: tuple(r)[1:] for r in rows} == expected


def test_files_are_the_same_each_time_and_roll(spark, tmp_path):
    rows = [(i % 50, f"http://example.com/{i} x", f"<p>{i % 37}</p>" * (i % 9)) for i in range(200)]
    rows += [(None, None, None), (None, "u", "<p>only here</p>"), (7, None, ""), (7, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for name, parts in (("a", 3), ("b", 5)):
        warc.write_archives(pages.repartition(parts), f"{tmp_path}/{name}", shards=4, file_bytes=5000)
        files.append({p.name: p.read_bytes() for p in Path(f"{tmp_path}/{name}").glob("*.gz")})
        assert not list(Path(f"{tmp_path}/{name}").glob(".writing*"))
    assert files[0] == files[1] and len(files[0]) > 4
    read = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert Counter((r["page_id"], r["payload_bytes"]) for r in read) == Counter((i, len(h or "")) for i, _, h in rows)
    full = [bytes(r["payload"]) for r in read if r["record_type"] == "response"]
    assert sorted(full) == sorted({(h or "").encode() for _, _, h in rows})
    assert gzip.decompress(next(iter(files[0].values()))).startswith(b"WARC/1.1\r\n")


def test_small_payloads_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/small", revisit_from=3)
    assert {r["record_type"] for r in warc.read_archives(spark, f"{tmp_path}/small").collect()} == {"response"}
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
