"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["crime_reports", "hex_zones", "display_labels", "feed_lines"]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("quartier-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="quartier-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_dir() / "sf0.01")


def table_dirs() -> list[str]:
    """sf0.001 and, when present, the copy with nulls, repeats and odd keys."""
    dirs = [data_dir() / "sf0.001"]
    odd = data_dir() / "odd"
    if odd.exists():
        dirs.append(odd)
    return [str(d) for d in dirs]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
