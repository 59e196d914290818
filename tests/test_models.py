"""Tests for image models and inference jobs."""

import struct
import zlib

import numpy as np
import pytest

from postlake.models.interface import python_classifier
from postlake.models.onnx import OnnxModel
from postlake.models.pixels import quadrant_means
from postlake.plans.labelling import run_photo_labelling, run_predict
from postlake.schemas import STRING, record
from postlake.sinks.tables import read_table
from tests.builders import (
    UNREADABLE_BODIES,
    make_dataframe,
    make_model_rows,
    picture,
    write_files,
)
from tests.comparing import assert_rows


def test_quadrant_means_assigns_middle_row_and_column_to_top_and_left():
    red = np.arange(9).reshape(3, 3)
    body = (
        b"P6\n3 3\n255\n"
        + np.dstack([red, red * 0, red * 0 + 255]).astype(np.uint8).tobytes()
    )
    features, readable_mask = quadrant_means([None, body, *UNREADABLE_BODIES])
    assert readable_mask.nonzero()[0].tolist() == [1]
    assert features[1] * 255 == pytest.approx(
        [2, 0, 255, 3.5, 0, 255, 6.5, 0, 255, 8, 0, 255]
    )


def test_identical_images_get_identical_scores(spark):
    files = [{"file_path": str(i), "body": picture(i % 7)} for i in range(500)]
    models_df = make_dataframe(spark, "image_models", make_model_rows())
    result_df = run_predict(
        spark, make_dataframe(spark, "image_files", files), "custom_v1", models_df
    )
    assert result_df.select("label", "score").distinct().count() == 7


def test_unknown_model_raises_before_reading_files(spark):
    with pytest.raises(ValueError, match="no model named 'v9'"):
        run_predict(
            spark,
            "/no/such/folder",
            "v9",
            make_dataframe(spark, "image_models", make_model_rows()),
        )


def test_custom_model_classifies_a_directory_or_a_single_file(spark, tmp_path):
    def classify(bodies):
        return [(None, float(len(body))) if body else None for body in bodies]

    image_dir = write_files(tmp_path, {"_a/.b c": "abc", "empty": ""})
    classifier = python_classifier(lambda: classify)
    expected = [("_a/.b c", "", 3.0), ("empty", None, None)]
    assert_rows(run_predict(spark, image_dir, classifier), expected)
    assert_rows(
        run_predict(spark, f"{image_dir}/_a/.b c", classifier), [(".b c", "", 3.0)]
    )


def _make_png(colour: tuple[int, ...], size: int) -> bytes:
    """Encode a solid-colour square as a greyscale, RGB or RGBA PNG."""
    colour_type = {1: 0, 3: 2, 4: 6}[len(colour)]
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", size, size, 8, colour_type, 0, 0, 0),
        b"IDAT" + zlib.compress((b"\0" + bytes(colour) * size) * size),
        b"IEND",
    ]
    framed = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def _make_channel_mean_model() -> bytes:
    """Hand-encode the protobuf for an ONNX model whose logits are the three channel means."""

    def encode_field(field_number: int, *parts: bytes) -> bytes:
        return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    float_tensor = encode_field(2, encode_field(1, b"\x08\x01"))
    graph = encode_field(
        7,
        encode_field(
            1,
            encode_field(1, b"x"),
            encode_field(2, b"m"),
            encode_field(4, b"GlobalAveragePool"),
        ),
        encode_field(
            1, encode_field(1, b"m"), encode_field(2, b"y"), encode_field(4, b"Flatten")
        ),
        encode_field(11, encode_field(1, b"x"), float_tensor),
        encode_field(12, encode_field(1, b"y"), float_tensor),
    )
    ir_version = b"\x08\x08"
    opset_import = encode_field(8, b"\x10\x0d")
    return ir_version + graph + opset_import


def test_onnx_model_labels_png_and_jpeg_photos(spark, tmp_path):
    photos = {
        "large red.png": _make_png((255, 0, 0), 50),
        "_more/small green.png": _make_png((0, 255, 0, 255), 3),
        "blue.png": _make_png((0, 0, 255), 16),
        ".white.png": _make_png((255,), 9),
        "page.jpg": "<html>",
        "empty.jpg": "",
    }
    image_dir = write_files(tmp_path / "photos", photos)
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    blue_image = image_io.read(java_file(image_dir, "blue.png"))
    image_io.write(blue_image, "jpg", java_file(image_dir, "blue.jpg"))
    write_files(tmp_path, {"model.onnx": _make_channel_mean_model()})
    class_names = ["red", "green", "blue"]
    model = OnnxModel(
        f"file:{tmp_path}/model.onnx", class_names, side=8, min_score=0.35
    )

    unreadable_path = f"{tmp_path}/unreadable"
    labels_df = run_photo_labelling(
        spark, image_dir, model, f"{tmp_path}/labels", unreadable_path
    )
    unreadable_df = read_table(spark, unreadable_path, record(file_path=STRING))
    assert_rows(unreadable_df, [("page.jpg",), ("empty.jpg",)])
    # After ImageNet normalisation, blue is the highest channel in a white image.
    expected = dict(zip(photos, ("red", "green", "blue", "blue"))) | {
        "blue.jpg": "blue"
    }
    assert_rows(labels_df.select("file_path", "description"), expected.items())
