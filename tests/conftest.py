import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import made_up

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with a few thousand rows each."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of sample tables large enough to expose approximation error."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark):
    """Builds a DataFrame from rows and a schema such as ``"x double, y double"``."""
    return lambda rows, schema: spark.createDataFrame(
        made_up.arrow_table(rows, schema), schema
    )


@pytest.fixture(scope="session")
def lines_of(table):
    """Factory that builds a DataFrame with ``line_id`` (starting at 1) and ``line`` columns."""
    return lambda lines: table(
        list(enumerate(lines, start=1)), "line_id bigint, line string"
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write in a test, including scratch tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans
