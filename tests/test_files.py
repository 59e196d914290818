"""Test round trips through the binary and text file sources and sinks."""

from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.sql.functions import from_json

from postlake import archive
from postlake.objectstore import ObjectStore
from postlake.plans import steps
from postlake.reports.quality import build_file_inventory, scan_image_files
from postlake.schemas import POST
from postlake.sinks.objects import append_line_files, write_line_files, write_objects
from postlake.sinks.post_files import write_delimited
from postlake.sources.datasets import load
from postlake.sources.post_files import read_json_lines
from postlake.sources.text_files import (
    read_lines,
    read_numbered_lines,
    read_whole_files,
)
from tests.builders import (
    make_file_lines,
    make_dataframe,
    post,
    read_files,
    write_files,
)
from tests.comparing import assert_rows, collect_sorted_rows


def test_directory_inventory_matches_table_scan(spark, awkward_dir, tmp_path):
    files = load(spark, awkward_dir, "image_files")
    root = tmp_path / "a b%20#c"
    write_objects(files, str(root))
    assert read_files(root) == dict(
        collect_sorted_rows(files.select("file_path", "body"))
    )
    assert_rows(
        build_file_inventory(spark, str(root)),
        collect_sorted_rows(scan_image_files(spark, awkward_dir)),
    )


def test_objects_are_overwritten_only_when_replace_is_enabled(spark, tmp_path):
    write_files(tmp_path, {"a": "old"})
    objects = make_dataframe(
        spark, "image_files", [{"file_path": name, "body": b"new"} for name in "ab"]
    )
    write_objects(objects, str(tmp_path), replace=False)
    assert read_files(tmp_path) == {"a": b"old", "b": b"new"}
    write_objects(objects, str(tmp_path))
    assert read_files(tmp_path) == {"a": b"new", "b": b"new"}


def test_interrupted_write_leaves_no_file(tmp_path):
    def failing_chunks():
        yield b"half"
        raise InterruptedError

    store = ObjectStore(f"file:{tmp_path}")
    with pytest.raises(InterruptedError):
        store.write("a", failing_chunks())
    with pytest.raises(ValueError, match="leads out"):
        store.write("../a", [b""])
    assert read_files(tmp_path) == {}


def test_remote_object_store_round_trip(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    filesystems = {"s3://bucket/a%20b": (remote_fs, "bucket/a b")}
    monkeypatch.setattr(fs, "FileSystem", SimpleNamespace(from_uri=filesystems.get))
    store = ObjectStore("s3a://bucket/a b")
    keys = [f"images/{number}" for number in range(200)]
    list(store.map(lambda key: store.write(key, [key.encode()]), keys))
    assert [body.decode() for body in store.map(store.read, keys)] == keys
    assert dict(store.children("images")) == dict.fromkeys(keys, False)


def test_large_manifest_is_single_file_and_rerun_leaves_no_stale_data(spark, tmp_path):
    for n_lines in (100_005, 10):
        lines = spark.range(1, n_lines + 1)
        lines = lines.selectExpr(
            "'m.csv' file_name", "id line_no", "string(id) line_text"
        )
        write_line_files(lines, str(tmp_path))
        text = "".join(f"{number + 1}\n" for number in range(n_lines))
        assert read_files(tmp_path) == {"m.csv": text.encode()}


def test_archive_listing_uses_index_and_restores_long_ids(spark, tmp_path, monkeypatch):
    archive_dir = write_files(tmp_path, {"images/old.jpg": "cat"})
    long_id = "é" * 300
    archive.store_images(
        spark.createDataFrame([(long_id, b"dog")], ["id", "body"]), archive_dir
    )
    monkeypatch.setattr(archive, "list_objects", None)
    archive.store_images(
        spark.createDataFrame([("a/b", b"")], ["id", "body"]), archive_dir
    )
    expected = [("old", b"cat"), (long_id, b"dog"), ("a/b", b"")]
    assert_rows(archive.read_archive(spark, archive_dir), expected)
    assert_rows(
        archive.list_archive(spark, archive_dir).select("id"),
        [row[:1] for row in expected],
    )


def test_line_numbers_are_preserved_across_parts_and_splits(spark, tmp_path):
    long_file = [f"line {n}" * (n % 3) for n in range(250)]
    lines = make_file_lines({"b/long.csv": long_file, "c d+.csv": ["x"]})
    reversed_lines = make_dataframe(spark, "manifest_lines", lines[::-1])
    write_line_files(reversed_lines, str(tmp_path), lines_per_part=20)
    assert set(read_files(tmp_path)) == {"b/long.csv", "c d+.csv"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert_rows(read_numbered_lines(spark, str(tmp_path)), lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_append_adds_lines_after_existing_content(spark, tmp_path):
    first_batch = {"a": ["1", "2"], "_b": ["x"], "c": ["-"]}
    second_batch = {"a": ["3"], "_b": ["y"], "d": ["+"]}
    for files in (first_batch, second_batch):
        append_line_files(
            make_dataframe(spark, "manifest_lines", make_file_lines(files)),
            str(tmp_path / "out"),
        )
    expected = {"a": b"1\n2\n3\n", "%5Fb": b"x\ny\n", "c": b"-\n", "d": b"+\n"}
    assert read_files(tmp_path / "out") == expected


def test_file_names_are_relative_for_directory_file_and_glob_paths(spark, tmp_path):
    write_files(tmp_path, {"b1/x.json": "one\ntwo"})
    assert_rows(read_whole_files(spark, str(tmp_path)), [("b1/x.json", "one\ntwo")])
    for path, name in {"b1/x.json": "x.json", "b*/*.json": "b1/x.json"}.items():
        assert_rows(
            read_lines(spark, f"{tmp_path}/{path}"), [(name, "one"), (name, "two")]
        )


def test_strict_reader_raises_on_malformed_json(spark, tmp_path):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_json_lines(spark, write_files(tmp_path, {"x.json": "{"})).collect()


def test_delimited_export_has_a_header_and_standard_quoting(spark, tmp_path):
    posts = make_dataframe(
        spark, "posts", [post(title='a|"b"', content=" c\r", upvotes=None)]
    )
    write_delimited(posts.coalesce(1), str(tmp_path))
    assert next(tmp_path.glob("*.csv")).read_bytes() == (
        b"subreddit|type|title|upvotes|num_comments|content|author|date\n"
        b'r/pics|link|"a|""b"""||2|" c\r"|u1|1710000000\n'
    )


def test_posts_json_round_trip(spark, awkward_dir):
    serialized = steps.posts_to_json(spark, awkward_dir)
    deserialized = serialized.select(from_json("payload", POST).alias("p"))
    assert_rows(
        deserialized.select("p.*"),
        collect_sorted_rows(load(spark, awkward_dir, "posts")),
    )
