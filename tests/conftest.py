"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from feed_builder import CREATED, feed
from pitwall.schemas import TABLES
from pitwall.session import build_session


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    """Writes a feed and stored rows as a data folder; rows fill only the columns they name."""

    def write(responses, **stored):
        feed(spark, responses).write.parquet(f"{tmp_path}/responses.parquet")
        for table, rows in stored.items():
            spec = TABLES[table]
            full = [
                dict.fromkeys(spec.stored_schema.fieldNames())
                | {"created_at": CREATED, "updated_at": CREATED}
                | row
                for row in rows
            ]
            spark.createDataFrame(full, spec.stored_schema).write.parquet(
                f"{tmp_path}/{spec.folder}.parquet"
            )
        return str(tmp_path)

    return write
