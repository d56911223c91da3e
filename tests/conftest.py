"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import LARGE_DATA_CONF, make_df, session_settings, write_dataset
from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.session import get_or_create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, so favor fast JIT compilation over optimized code.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    spark_conf = {
        "spark.default.parallelism": "4",
        "spark.driver.extraJavaOptions": java_options,
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_or_create_session("local[8,2]", spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def dimensions(spark: SparkSession) -> Dimensions:
    """Build synthetic dimensions: customers 1 and 2, stores 10 and 20, and sellers 100 to 102."""
    customers = [
        {
            "customer_id": 1,
            "first_name": "Ada",
            "last_name": "Vale",
            "address": "Home Lane",
        },
        {"customer_id": 2, "first_name": "Bo"},
    ]
    stores = [{"id": key, "address": "Market Street"} for key in (10, 20)]
    team = [
        {
            "id": key,
            "first_name": "Seller",
            "last_name": str(key),
            "address": "Staff Road",
        }
        for key in (100, 101, 102)
    ]
    return Dimensions(
        make_df(spark, schemas.CUSTOMER_SCHEMA, customers),
        make_df(spark, schemas.STORE_SCHEMA, stores),
        make_df(spark, schemas.SALES_TEAM_SCHEMA, team),
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield
