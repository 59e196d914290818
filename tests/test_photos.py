"""Tests that the photo reader matches Spark's image data source without its per-file overhead."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrameReader

from postlake.objectstore import INCOMING_FOLDER, ObjectStore
from postlake.sources.photos import read_photos
from tests.builders import write_files

CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _make_png(
    seed: int, colour_type=2, width=7, depth=8, filters=(0, 1, 2, 3, 4), extra=()
) -> bytes:
    """Encode a PNG of random scanlines, cycling through the given filter types."""
    rng = np.random.default_rng(seed)
    row_bytes = width * CHANNELS[colour_type] * depth // 8
    scanlines = [
        bytes([filter_type]) + rng.bytes(row_bytes) for filter_type in filters * 3
    ]
    data = zlib.compress(b"".join(scanlines))
    header = b"IHDR" + struct.pack(
        ">IIBBBBB", width, len(scanlines), depth, colour_type, 0, 0, 0
    )
    chunks = [header, *extra, b"IDAT" + data[:9], b"IDAT" + data[9:], b"IEND"]
    framed = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


@pytest.fixture
def load_sizes(monkeypatch):
    """Record the number of input files in each ``DataFrameReader.load`` call."""
    file_counts = []
    original_load = DataFrameReader.load

    def load_and_count_files(*args, **kwargs):
        df = original_load(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_and_count_files)
    return file_counts


def test_decoded_images_match_spark_image_source(spark, tmp_path):
    files = {
        f"{colour_type}-{filter_type}": _make_png(
            filter_type, colour_type, width=60, filters=(filter_type, 4, filter_type)
        )
        for colour_type in (0, 2, 4, 6)
        for filter_type in range(5)
    }
    files |= {
        "narrow": _make_png(0, width=1),
        "large": _make_png(0, width=900),
        "deep": _make_png(0, depth=16),
        "bits": _make_png(0, 0, width=8, depth=1),
        "palette": _make_png(0, 3, extra=[b"PLTE" + bytes(range(256)) * 3]),
        "transparent": _make_png(0, extra=[b"tRNS" + bytes(6)]),
        # Synthetic corrupt files.
        "cut": _make_png(0)[:90],
        "no-end": _make_png(0)[:-12],
        "checksum": _make_png(0)[:-1] + b"?",
        "filter": _make_png(0, filters=(5,)),
        "page": "<html>",
    }
    image_dir = write_files(tmp_path, files)
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    for image_format in ("jpg", "gif", "bmp", "tiff", "wbmp"):
        source = image_io.read(
            java_file(image_dir, "bits" if image_format == "wbmp" else "2-0")
        )
        assert image_io.write(source, image_format, java_file(image_dir, image_format))

    expected_df = (
        spark.read.format("image")
        .load(image_dir)
        .select("_metadata.file_name", "image")
    )
    actual = sorted(
        (name, image[1:]) for name, image in read_photos(spark, image_dir).collect()
    )
    assert len(actual) == len(files) + 5
    assert actual == sorted((name, image[1:]) for name, image in expected_df.collect())


def test_thumbnails_and_non_image_files_bypass_spark_image_source(
    spark, tmp_path, load_sizes
):
    files = {
        f"{colour_type}.png": _make_png(colour_type, colour_type)
        for colour_type in (0, 2, 4, 6)
    } | {"page.jpg": "<html>"}
    photos = read_photos(spark, write_files(tmp_path, files)).collect()
    assert sorted(row.image.height for row in photos) == [-1, 15, 15, 15, 15]
    assert load_sizes == []


def test_image_source_fallback_reads_each_file_once_in_bounded_batches(
    spark, tmp_path, load_sizes
):
    names = [
        *"abcdefghijklmnop",
        "_a/b",
        ".c",
        "d[1]*",
        "e:f",
        "g %20+é",
        "h=1/i",
        "j\\k",
    ]
    widths = {name: width for width, name in enumerate(names, 1)}
    files = {
        name: _make_png(0, width=width, depth=16) for name, width in widths.items()
    }
    photos = read_photos(
        spark, write_files(tmp_path, files), files_per_load=8
    ).collect()
    assert sorted((row.file_path, row.image.width) for row in photos) == sorted(
        widths.items()
    )
    assert sum(load_sizes) == len(files)
    assert max(load_sizes) <= 12


def test_writers_stage_files_in_different_directories(tmp_path):
    for i in range(20):
        ObjectStore(f"file:{tmp_path}").write(str(i), [b"body"])
    staging_paths = list((tmp_path / INCOMING_FOLDER).rglob("*"))
    assert len(staging_paths) > 1
    assert all(path.is_dir() for path in staging_paths)
