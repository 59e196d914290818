"""Test WARC round trips, file format, reruns and corruption handling."""

import gzip
import hashlib
import random
import re

import pytest
from pyspark.errors import AnalysisException, PythonException

from postlake import filesystem
from postlake.llm.warc import read_warc, write_warc
from tests.comparing import assert_rows
from tests.llm.builders import random_prose

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"max_file_bytes": 6_000, "shard_bytes": 30_000}


@pytest.fixture
def pages(spark):
    rng = random.Random(5)
    bodies = [random_prose(rng, 20) for _ in range(40)]
    rows = [(n, f"https://example.org/{n}", rng.choice(bodies)) for n in range(-20, 60)]
    return spark.createDataFrame(rng.sample(rows, len(rows)), PAGE_SCHEMA)


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_cases_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    # Mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (1, "u", large, "revisit", 10),
        (9, "u", large, "revisit", 10),
        (10, "u", large, "response", None),
        (10, "u", large, "revisit", 10),
        (None, "u", large, "revisit", 10),
        (2, None, small, "response", None),
        (3, fake_boundary, small, "response", None),
        (4, "", None, "response", None),
        (5, "é ü", "", "response", None),
        (0, "u", fake_boundary * 100_000, "response", None),
        (-1, "u", fake_boundary * 100_000, "revisit", 0),
    ]
    df = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    write_warc(df.selectExpr("*", "1 key", "2 shard", "3 payload"), str(tmp_path))
    records = read_warc(spark, str(tmp_path))
    expected = [
        (
            page_id,
            record_type,
            ref_id,
            len(body),
            hashlib.sha1(body).hexdigest(),
            body if ref_id is None else None,
        )
        for page_id, _, html, record_type, ref_id in cases
        for body in [(html or "").encode()]
    ]
    assert_rows(records.drop("url", "record_id", "refers_to_record", "file"), expected)
    by_id = {row.record_id: row for row in records.drop("payload").collect()}
    assert len(by_id) == len(cases)
    referenced = [
        by_id[row.refers_to_record] for row in by_id.values() if row.refers_to_record
    ]
    assert {row.page_id for row in referenced} == {0, 10}
    assert {row.record_type for row in referenced} == {"response"}


def test_files_are_sorted_rolled_by_size_and_deterministic(pages, tmp_path):
    manifest = write_warc(pages, str(tmp_path / "a"), **SMALL_FILE_OPTIONS).collect()
    write_warc(pages.repartition(3), str(tmp_path / "b"), **SMALL_FILE_OPTIONS)
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    assert len(files) > len({name.partition("-")[0] for name in files}) > 2
    assert max(map(len, files.values())) <= SMALL_FILE_OPTIONS["max_file_bytes"]
    entries = {row.file: (row.n_bytes, row.sha256) for row in manifest}
    assert entries == {
        name: (len(b), hashlib.sha256(b).hexdigest()) for name, b in files.items()
    }
    assert sum(row.n_records for row in manifest) == 80

    decompressed = b"".join(map(gzip.decompress, files.values()))
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert list(map(int, re.findall(rb"\nPage-ID: (\S+)", decompressed))) == list(
        range(-20, 60)
    )


def test_archive_is_visible_only_after_commit(spark, pages, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "move", lambda *_: 1 / 0)
        write_warc(pages, str(tmp_path), **SMALL_FILE_OPTIONS)
    with pytest.raises(AnalysisException):
        read_warc(spark, str(tmp_path))

    write_warc(pages.filter("page_id < 0"), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 20
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_read_raises_on_corrupt_file(spark, pages, tmp_path):
    path = tmp_path / write_warc(pages, str(tmp_path)).first().file
    # Deliberately corrupt the end of the file.
    path.write_bytes(path.read_bytes()[:-900] + bytes(900))
    with pytest.raises(PythonException):
        read_warc(spark, str(tmp_path)).count()


def test_empty_table(spark, tmp_path):
    assert_rows(write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)), [])
    assert_rows(read_warc(spark, str(tmp_path)), [])
