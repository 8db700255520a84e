"""Shared fixtures. The TEST_DATA_DIR environment variable points to the sample tables."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.config import DEFAULT_SPARK_SETTINGS
from tallyloom.plans.joins import BROADCAST_SETTING
from tallyloom.plans.pairs import BLOCK_ROWS_SETTING
from tallyloom.sources.tables import SCHEMAS
from tests.support import settings

# Force the large-scale code paths on small inputs: disable broadcast joins and split groups into tiles.
LARGE_SCALE_CONF = {
    BROADCAST_SETTING: 0,
    BLOCK_ROWS_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SPARK_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so run the tests in one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from tuples, given a standard table name or a DDL schema."""

    def create_df(schema, data):
        struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
        records = [dict(zip(struct.names, row, strict=True)) for row in data]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture(scope="session")
def lines(table):
    """Build a ``line_no, line`` DataFrame from strings."""
    return lambda *texts: table("line_no bigint, line string", enumerate(texts, 1))


@pytest.fixture
def as_if_on_cluster(spark, monkeypatch):
    """Simulate a new cluster session with its checkpoint directory on a shared mount."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr("tallyloom.plans.lineage._proven_mounts", set(), raising=False)


@pytest.fixture(params=["small", "as if huge"])
def any_scale(request, spark):
    """Run a test once with the default settings and once with settings that force the large-scale plans."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as if huge" else {}):
        yield
