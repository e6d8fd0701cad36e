import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postings_mart.operators import (
    components,
    locations,
    lookup,
    profiles,
    skill_demand,
    skills,
)
from postings_mart.session import start_session
from postings_mart.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def as_if_large(spark) -> Iterator[SparkSession]:
    """Yield a session that forces large-table code paths on small inputs and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "ROWS_PER_SALT", 5)
        patch.setattr(skills, "MAX_INLINE_TERMS", 2)
        patch.setattr(locations, "MAX_INLINE_AREAS", 2)
        patch.setattr(skill_demand, "SKILLS_PER_TILE", 2)
        patch.setattr(profiles, "PROFILES_PER_SCAN", 4)
        patch.setattr(components, "BATCHES_PER_CHUNK", 2)
        yield session


@pytest.fixture(scope="session")
def given_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
