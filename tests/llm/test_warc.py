"""Test WARC archive round trips, on-disk format and handling of failed writes."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ledgerhound.llm.warc import read_warc, write_warc
from tests.building import table, collect_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"file_bytes": 5_000, "range_bytes": 40_000}


def make_pages(spark, count: int = 120):
    rows = [
        (i, f"https://example.org/{i * 37 % 101}", generate_text(i, 100))
        for i in range(count)
    ]
    return table(spark, rows, PAGES_SCHEMA)


def read_archives(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_files_are_sorted_size_limited_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest_df = write_warc(
        make_pages(spark), str(tmp_path / "one"), **SMALL_FILE_OPTIONS
    )
    write_warc(
        make_pages(spark).repartition(5),
        str(tmp_path / "with space"),
        **SMALL_FILE_OPTIONS,
    )
    files = read_archives(tmp_path / "one")
    assert files == read_archives(tmp_path / "with space")
    assert (
        len({name[:10] for name in files}) > 1
        and max(map(len, files.values())) <= 5_000
    )
    assert collect_tuples(manifest_df.select("file", "bytes", "sha256")) == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    urls = re.findall(
        rb"WARC-Target-URI: (\S+)", gzip.decompress(b"".join(files.values()))
    )
    assert len(urls) == 120 and urls == sorted(urls)


def test_large_duplicates_become_revisit_records_referencing_max_page_id(
    spark, tmp_path
):
    large, small = "é" * 500, "e" * 999
    rows = [
        (i, f"https://example.org/{9 - i}", html)
        for i, html in enumerate([large, small] * 2)
    ]
    write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    assert collect_tuples(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes")
    ) == [
        (0, "revisit", 2, 1000),
        (1, "response", None, 999),
        (2, "response", None, 1000),
        (3, "response", None, 999),
    ]
    content = gzip.decompress(b"".join(read_archives(tmp_path).values()))
    (original_id,) = re.findall(rb"WARC-Refers-To: (\S+)", content)
    assert (
        b"WARC-Record-ID: " + original_id in content
        and content.count(large.encode()) == 1
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [(page_id, None, html) for page_id, html in make_edge_case_rows()]
    # Synthetic page that attempts to inject extra headers and records.
    rows.append((99, "https://example.org/ä\r\nPage-ID: 1", "\r\n\r\nWARC/1.1\r\n\r\n"))
    write_warc(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)),
        str(tmp_path),
        **SMALL_FILE_OPTIONS,
    )
    records = read_warc(spark, str(tmp_path)).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    assert {row.url for row in records} == {
        None,
        "https://example.org/%C3%A4%0D%0APage-ID:%201",
    }


def test_read_requires_commit_and_committed_archive_is_not_overwritten(spark, tmp_path):
    (tmp_path / "part-00000-00000.warc.gz").write_bytes(
        b"left by a made-up failed attempt"
    )
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert write_warc(make_pages(spark, 0), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark), str(tmp_path))


def test_read_detects_corrupted_payload(spark, tmp_path):
    write_warc(make_pages(spark, 3), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b" the ", b" teh "))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()
