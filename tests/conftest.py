"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from postlake.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries a failed task once and uses a non-UTC time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared space"),
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def like_a_cluster(spark):
    """Disable auto broadcast joins and partition coalescing to mimic plans for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir():
    """The sample dataset at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small edge-case dataset of nulls, duplicates, ties and names with special characters."""
    return builders.write_dataset(
        tmp_path_factory.mktemp("awkward"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset that is empty except for its models and configured communities."""
    static_tables = {
        "image_models": builders.make_model_rows(),
        "communities": builders.COMMUNITIES,
    }
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), static_tables)
