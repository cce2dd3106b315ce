"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import write_input_file
from tests.messy import messy_tables
from touchline.session import (
    MAX_BROADCAST_ROWS_CONF,
    MAX_GROUP_ROWS_CONF,
    create_session,
)
from touchline.sources.lake import Lake


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        # Use a zone far from UTC with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    for table_name, rows in messy_tables().items():
        write_input_file(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def limits(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Lower the row limits for one test so that small inputs exercise the hot-key code paths."""

    def set_limits(group_rows: int, broadcast_rows: int | None = None) -> None:
        spark.conf.set(MAX_GROUP_ROWS_CONF, str(group_rows))
        if broadcast_rows is not None:
            spark.conf.set(MAX_BROADCAST_ROWS_CONF, str(broadcast_rows))

    yield set_limits
    spark.conf.unset(MAX_GROUP_ROWS_CONF)
    spark.conf.unset(MAX_BROADCAST_ROWS_CONF)
