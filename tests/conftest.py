"""Shared fixtures: one local Spark session, raw-table folders built from
small hand-made rows, and the folder of generated test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

from raw_tables import write_tables

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="rillflow-tests-")
    s = (SparkSession.builder.master("local[4]").appName("rillflow-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path):
    def make(**tables):
        return write_tables(tmp_path / "tables", **tables)
    return make
