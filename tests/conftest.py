import os
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from swipelens.session import BROADCAST_BYTES, MIN_SLICE_ROWS, build_session, settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "swipelens-tests",
        **{
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def cluster_sized(spark):
    """Force the large-data code paths (sliced groups and salted joins) on small inputs."""
    conf_overrides = {
        MIN_SLICE_ROWS: 4,
        BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the column names of each table that Spark writes during the test."""
    written_columns = []

    def make_spy(write_method):
        def spy(writer, *args, **kwargs):
            written_columns.append(writer._df.columns)
            write_method(writer, *args, **kwargs)

        return spy

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
        )
    return written_columns


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
